"""Write pages to deduplicated WARC files and read WARC files in parallel.

The `Page-ID` extension header identifies a record's page. A revisit record references its response
through `WARC-Refers-To` and `Refers-To-Page-ID`, and stores the HTTP headers without the payload.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.functions.columns import named
from shiplag.llm import storage
from shiplag.llm.joins import join_skew_aware
from shiplag.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    compress_record,
    read_records,
    sha1_base32,
)
from shiplag.llm.workers import (
    Columns,
    rows_to_column_batches,
    map_partitions,
    slice_batches,
    text_bytes,
)

UNKNOWN_URL = "about:blank"

# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F\s]")
_RECORD_SCHEMA = (
    "path string, offset bigint, length bigint, headers map<string, string>, http_headers map<string, string>, "
    "payload binary"
)
_TYPICAL_HEADER_BYTES = 1024


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row and one archive per partition, deduplicating payloads.

    For duplicate payloads of at least `min_revisit_bytes`, all rows with the highest integer ID are
    written as responses and the rest as revisits. Null IDs rank lowest. Null HTML becomes an empty
    payload, and a null URL becomes `UNKNOWN_URL`. Other columns are ignored.

    `output_dir` must be an unused directory on shared storage. The `_manifest` Parquet table lists
    the archives and is committed after them. Empty input produces no archives.
    """
    storage.require_empty_folder(pages_df.sparkSession, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_bytes(html_column)
    hashed_df = pages_df.select(
        named(id_column).cast("bigint").alias("page_id"),
        F.make_valid_utf8(named(url_column).cast("string")).alias("url"),
        payload.alias("text"),
        F.sha2(payload, 256).alias("sha256"),
    )
    duplicates_df = (
        hashed_df.filter(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    records_df = join_skew_aware(
        hashed_df, duplicates_df, "sha256", "copies", F.struct("page_id", "url")
    ).drop("copies")

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
        record_count = 0
        bytes_written = 0
        with storage.create_atomically(output_dir, file_name) as stream:
            for batch in slice_batches(chain([first_batch], batches)):
                bytes_written += sum(
                    stream.write(_encode_page_record(warc_date, **page))
                    for page in batch.to_pylist()
                )
                record_count += len(batch)
        yield [file_name], [record_count], [bytes_written]

    manifest_df = map_partitions(
        records_df, write_archive, "file string, records bigint, bytes bigint"
    )
    manifest_df.write.parquet(f"{output_dir}/_manifest")


def _encode_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    text: bytes,
    sha256: str,
    response_id: int | None,
) -> bytes:
    is_revisit = response_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, sha256),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), url or UNKNOWN_URL
        ),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(text)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(text)
    )
    if not is_revisit:
        return compress_record(headers, http_headers + text)
    refers_to = {
        "WARC-Refers-To": _record_id(response_id, sha256),
        "Refers-To-Page-ID": response_id,
    }
    return compress_record(
        {**headers, "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE, **refers_to},
        http_headers,
    )


def _record_id(page_id: int | None, sha256: str) -> str:
    """Build a deterministic record ID so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{sha256}').urn}>"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all `*.warc.gz` records from a file, directory or glob. Each file is streamed by a single task.

    Each row contains `path`, the gzip member's `offset` and `length`, the WARC and HTTP headers, the
    stored `payload`, `record_type`, `url`, `page_id`, `refers_to`, `payload_digest` and `payload_bytes`.
    For revisits, the last two describe the referenced payload. Missing headers produce nulls. Invalid
    compression, framing or digests fail the job with an error that includes the file and offset.
    """
    paths_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .select("path")
    )
    records_df = map_partitions(paths_df, _read_archives, _RECORD_SCHEMA)
    headers = F.col("headers")
    content_length = F.col("http_headers")["content-length"].try_cast("bigint")
    payload_bytes = F.when(headers["warc-type"] == "revisit", content_length).otherwise(
        F.octet_length("payload")
    )
    return records_df.select(
        "*",
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["page-id"].try_cast("bigint").alias("page_id"),
        headers["refers-to-page-id"].try_cast("bigint").alias("refers_to"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        payload_bytes.alias("payload_bytes"),
    )


def _read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with storage.open_stream(path) as stream:
            try:
                rows = (_record_to_row(path, record) for record in read_records(stream))
                yield from rows_to_column_batches(
                    rows, lambda row: len(row[-1]) + _TYPICAL_HEADER_BYTES
                )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


def _record_to_row(path: str, record: WarcRecord) -> tuple:
    return path, record.offset, record.length, record.headers, *record.message
