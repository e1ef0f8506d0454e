import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from shiplag.llm.warc import read_warc, write_warc
from shiplag.llm.warc_format import (
    CorruptArchiveError,
    compress_record,
    read_records,
    sha1_base32,
)
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"

# A handwritten test record that mimics the output of a third-party tool.
THIRD_PARTY_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\nNote: three\r\n"
    b"WARC-Block-Digest: sha256:%s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
) % hashlib.sha256(b"hello").hexdigest().encode()


class ShortReadStream(io.BytesIO):
    def read(self, size=-1):
        return super().read(7)


@pytest.mark.parametrize("stream_type", [io.BytesIO, ShortReadStream])
def test_gzip_members_are_framed_by_length_regardless_of_read_size(stream_type):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        random.Random(1).randbytes(50_000),
        bytes(3_000_000),
    ]
    members = [
        *(compress_record({"WARC-Type": "resource"}, block) for block in blocks),
        gzip.compress(THIRD_PARTY_RECORD),
    ]
    archive = b"".join(members)

    records = list(read_records(stream_type(archive)))

    assert [record.block for record in records] == [*blocks, b"hello"]
    assert [
        archive[record.offset : record.offset + record.length] for record in records
    ] == members
    assert records[-1].headers["note"] == "one two, three"


# Each archive is intentionally corrupted.
@pytest.mark.parametrize(
    ("reason", "member"),
    [
        ("ends inside", gzip.compress(THIRD_PARTY_RECORD)[:-3]),
        ("header check", THIRD_PARTY_RECORD),
        ("WARC version", gzip.compress(b"<html>")),
        (
            "no Content-Length",
            gzip.compress(THIRD_PARTY_RECORD.replace(b"Length: 5", b"Length: -5")),
        ),
        (
            "where Content-Length says",
            gzip.compress(
                THIRD_PARTY_RECORD.replace(b"Length: 5", b"Length: 999999999999")
            ),
        ),
        ("where Content-Length says", gzip.compress(THIRD_PARTY_RECORD * 2)),
        (
            "warc-block-digest",
            gzip.compress(THIRD_PARTY_RECORD.replace(b"hello", b"jello")),
        ),
        (
            "warc-payload-digest",
            compress_record({"WARC-Payload-Digest": f"sha1:{sha1_base32(b'a')}"}, b"b"),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corruption_error_includes_byte_offset(reason, member):
    valid_member = gzip.compress(THIRD_PARTY_RECORD)
    with pytest.raises(
        CorruptArchiveError, match=f"byte {len(valid_member)} .*{reason}"
    ):
        list(read_records(io.BytesIO(valid_member + member)))


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_page = generate_text(1, 500_000)
    output_dir = str(tmp_path / "with space")
    rows = [
        (1, "http://a/x y\r\nFake: 1", "né"),
        (7, None, "né"),
        (7, None, "né"),
        (None, "http://c", "né"),
    ]
    rows += [(2, "http://d", None), (3, "http://e", ""), (None, "http://f", long_page)]
    write_warc(with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)), output_dir)

    records = read_warc(spark, output_dir).collect()

    assert_same_rows(
        [
            (
                r.page_id,
                r.url,
                r.record_type,
                r.refers_to,
                r.payload_bytes,
                r.payload.decode(),
            )
            for r in records
        ],
        [
            (1, "http://a/x%20y%0D%0AFake:%201", "revisit", 7, 3, ""),
            *[(7, "about:blank", "response", None, 3, "né")] * 2,
            (None, "http://c", "revisit", 7, 3, ""),
            (2, "http://d", "revisit", 3, 0, ""),
            (3, "http://e", "response", None, 0, ""),
            (None, "http://f", "response", None, len(long_page), long_page),
        ],
    )
    response_digests = {
        r.headers["warc-record-id"]: r.payload_digest
        for r in records
        if r.record_type == "response"
    }
    assert all(
        response_digests[r.headers["warc-refers-to"]] == r.payload_digest
        for r in records
        if r.refers_to
    )
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGE_SCHEMA, rows[:1]), output_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, salted_joins
):
    rows = [(page_id, None, "x" * min(page_id // 2, 9)) for page_id in range(40)]
    write_warc(make_df(spark, PAGE_SCHEMA, rows), str(tmp_path), min_revisit_bytes=2)
    response_ids = [
        None if page_id < 4 else 39 if page_id >= 18 else page_id | 1
        for page_id in range(40)
    ]
    expected = [
        (page_id, None if response_id == page_id else response_id)
        for page_id, response_id in enumerate(response_ids)
    ]
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("page_id", "refers_to"), expected
    )


def test_empty_input_produces_no_records_and_corruption_error_includes_filename(
    spark, tmp_path
):
    write_warc(make_df(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_RECORD)[:30])
    with pytest.raises(PythonException, match="cut.warc.gz: The record at byte 0"):
        read_warc(spark, str(tmp_path)).collect()
