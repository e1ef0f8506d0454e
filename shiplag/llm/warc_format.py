"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_MAX_LINE_BYTES = 1 << 24
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when a record cannot be decompressed, has invalid framing or fails digest verification."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record with its gzip member's offset and length in the compressed file. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @cached_property
    def message(self) -> tuple[dict[str, str], bytes]:
        """The HTTP headers and payload. The headers are empty if the block is not an HTTP message."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return {}, self.block
        raw_headers, _, payload = self.block.partition(_BLANK_LINE)
        return _fields(raw_headers.split(b"\r\n")[1:]), payload


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's verified records in order, holding only one in memory at a time."""
    offset, unused_data = 0, b""
    while unused_data := unused_data or stream.read(_READ_BYTES):
        member = _GzipMemberReader(stream, unused_data)
        try:
            headers, block = _parse_record(io.BufferedReader(member))
            record = WarcRecord(offset, member.compressed_bytes, headers, block)
            _verify_digests(record)
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(
                f"The record at byte {offset} is corrupt: {error}"
            ) from error
        yield record
        offset = offset + record.length
        unused_data = member.unused


class _GzipMemberReader(io.RawIOBase):
    """A reader that lazily decompresses a single gzip member and signals EOF when the member ends."""

    def __init__(self, stream: BinaryIO, initial_data: bytes):
        self._stream = stream
        self._input = initial_data
        self._fed = len(initial_data)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def unused(self) -> bytes:
        return self._inflater.unused_data

    @property
    def compressed_bytes(self) -> int:
        return self._fed - len(self.unused)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            data = self._inflater.decompress(self._input, len(buffer))
            self._input = self._inflater.unconsumed_tail
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not self._inflater.eof:
                self._input = self._stream.read(_READ_BYTES)
                self._fed += len(self._input)
                if not self._input:
                    raise ValueError("the file ends inside it")
        return 0


def _parse_record(member: io.BufferedReader) -> tuple[dict[str, str], bytes]:
    if not member.readline(_MAX_LINE_BYTES).startswith(b"WARC/"):
        raise ValueError("it does not start with a WARC version")
    headers = _fields(
        iter(lambda: member.readline(_MAX_LINE_BYTES).rstrip(b"\r\n"), b"")
    )
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("it has no Content-Length")

    # Content-Length is untrusted, so read in chunks instead of allocating the declared size up front.
    remaining_bytes = int(headers["content-length"])
    chunks = []
    while remaining_bytes and (chunk := member.read(min(remaining_bytes, 1 << 20))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise ValueError("its gzip member does not end where Content-Length says")
    return headers, b"".join(chunks)


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers into a dict by lowercase name, unfolding continuation lines and comma-joining repeated fields."""
    fields, name = {}, None
    for line in (raw_line.decode(errors="replace") for raw_line in lines):
        if name is not None and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _verify_digests(record: WarcRecord) -> None:
    """Verify the block and payload digests, if present.

    Skip the payload digest for revisit, segmented and truncated records, since it covers bytes that
    are not stored in the record.
    """
    headers = record.headers
    digest_inputs = {"warc-block-digest": record.block}
    if (
        headers.get("warc-type") != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        digest_inputs["warc-payload-digest"] = record.message[1]
    for name in digest_inputs.keys() & headers.keys():
        algorithm, _, expected = headers[name].partition(":")
        digest = hashlib.new(
            algorithm.lower().replace("-", ""), digest_inputs[name]
        ).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise ValueError(f"it does not match its {name}")
