import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiplag.llm import pretokens, queries
from shiplag.llm.pretokens import CachedTokenizer
from shiplag.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    find_frequent_pretokens,
)
from shiplag.llm.token_records import (
    CorruptRecordError,
    TokenSequence,
    encode_record,
    read_record,
    read_index,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir

# Fragments that exercise the boundaries of the pre-tokenization rules.
EDGE_CASE_FRAGMENTS = [
    *"aZ1.'\n\t\r\x0b\x1c\x00\x7f\x85\xa0\u1680\u2003\u2028\u3000é€日²٣😀\u0301",
    *[
        "  ",
        " ",
        " ",
        "'s",
        "'ll",
        "re",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "the",
        "42",
    ],
]


@pytest.fixture(scope="module")
def tokenizer():
    return CachedTokenizer.load(queries.tokenizer_path())


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_pretoken_encoding_matches_reference_tokenizer(tokenizer, library_ids, texts):
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == list(
        map(library_ids, texts)
    )


def test_encoding_matches_reference_tokenizer_for_code_points_up_to_cjk_blocks(
    tokenizer, library_ids
):
    texts = [
        f"a{char}b {char}1{char}.{char}'s \n{char}" for char in map(chr, range(0x3100))
    ]
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == list(
        map(library_ids, texts)
    )


def test_cache_overflow_does_not_change_token_ids(library_ids, monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_ENTRIES", 20)
    tokenizer = CachedTokenizer.load(queries.tokenizer_path())
    for text in [generate_text(seed, 30, vocabulary=60) for seed in range(20)]:
        assert tokenizer.encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_encoding_matches_reference_tokenizer_with_different_pretokenizer():
    path = str(Path(queries.tokenizer_path()).with_name("word_bpe_49k.json"))
    texts = ["It's  NOT byte-level, 2024!", "", "  ", "é <|endoftext|>x"]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        ids.tolist() for ids in CachedTokenizer.load(path).encode(pa.array(texts))
    ] == expected


@given(
    st.dictionaries(st.binary(min_size=1, max_size=15), st.integers(0, 15)),
    st.lists(st.binary(max_size=20)),
)
def test_token_count_table_matches_dict_lookup(token_counts, extra_keys):
    lookup = TokenCountTable(
        pa.array(token_counts, pa.binary()), np.array(list(token_counts.values()))
    ).lookup
    keys = [*token_counts, *extra_keys, *(key + b"\0" for key in token_counts)]
    assert lookup(pa.array(keys, pa.binary())).tolist() == [
        token_counts.get(key, -1) for key in keys
    ]


def test_frequent_pretokens_are_found_across_partitions(spark):
    texts_df = documents(
        spark,
        [(doc_id, f"{generate_text(doc_id, 5)} common common") for doc_id in range(60)],
    ).select("text")
    broadcast_tokenizer = spark.sparkContext.broadcast(
        CachedTokenizer.load(queries.tokenizer_path())
    )
    frequent_pretokens = find_frequent_pretokens(
        texts_df, broadcast_tokenizer, limit=10
    ).to_pylist()
    assert len(frequent_pretokens) <= 10 and {b" common", b" w"} <= set(
        frequent_pretokens
    )


def test_edge_case_token_counts_match_reference_tokenizer_without_shuffle(
    spark, library_ids
):
    rows = make_edge_case_texts()
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        queries.tokenizer_path(),
        table_size=50,
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(library_ids(text))) for doc_id, text in rows],
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_invalid_utf8_counts_as_replacement_character(spark, library_ids):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.range(1).select(F.lit(b"caf\xe9 noir").cast("string").alias("text"))
    assert count_tokens(docs_df, queries.tokenizer_path()).first().n_tokens == len(
        library_ids("caf� noir")
    )


def test_corpus_token_counts_and_records_match_reference_tokenizer(spark, library_ids):
    input_dir = data_dir("sf0.001")
    docs = sorted(
        queries.read_table(spark, input_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sequences = [[*library_ids(text), 2] for _, text in docs]
    lengths = list(map(len, sequences))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in sequences]
    expected_records = zip(
        [doc.doc_id for doc in docs], accumulate(lengths, initial=0), lengths, checksums
    )
    assert_same_rows(queries.token_records(spark, input_dir), expected_records)
    assert_same_rows(
        queries.token_counts(spark, input_dir),
        [
            (doc_id, len(text.encode()), len(ids) - 1, len(ids) > 513)
            for (doc_id, text), ids in zip(docs, sequences)
        ],
    )


def test_edge_case_rows_round_trip_with_sequential_and_shuffled_reads(
    spark, tmp_path, library_ids, many_partitions
):
    rows = [*make_edge_case_texts(), *((i, generate_text(i, 9)) for i in range(30))]
    output_dir = str(tmp_path)
    write_token_records(
        with_conflicting_columns(documents(spark, rows)),
        output_dir,
        queries.tokenizer_path(),
        end_id=70_000,
    )
    expected = [
        (doc_id, np.array([*library_ids(text), 70_000], "<u4").tobytes())
        for doc_id, text in rows
    ]

    records = sorted(
        read_token_records(spark, output_dir).collect(), key=lambda record: record.start
    )
    assert_same_rows(
        [(record.doc_id, bytes(record.token_ids)) for record in records], expected
    )
    assert [record.doc_id for record in records] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [record.start for record in records[1:]] == list(
        accumulate(record.n_tokens for record in records[:-1])
    )
    shard_partitions = set(
        read_token_records(spark, output_dir)
        .select("path", F.spark_partition_id())
        .collect()
    )
    assert (
        len(shard_partitions)
        == len({partition_id for _, partition_id in shard_partitions})
        == len({record.path for record in records})
        > 1
    )

    first_read, same_seed_read, other_seed_read = [
        read_shuffled(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    ]
    assert first_read == same_seed_read != other_seed_read
    assert_same_rows([(doc_id, bytes(ids)) for doc_id, ids in first_read], expected)
    with pytest.raises(FileExistsError):
        write_token_records(
            documents(spark, rows[:1]), output_dir, queries.tokenizer_path(), end_id=2
        )


def test_empty_input_produces_no_counts_or_records(spark, tmp_path):
    assert count_tokens(documents(spark, []), queries.tokenizer_path()).collect() == []
    write_token_records(
        documents(spark, []), str(tmp_path), queries.tokenizer_path(), end_id=2
    )
    assert (
        read_index(spark, str(tmp_path)).count()
        == read_token_records(spark, str(tmp_path)).count()
        == 0
    )


def test_detects_record_corruption_or_truncation_at_any_offset():
    record = encode_record(TokenSequence(7, np.array([1, 50_000, 2])))
    assert len(record) == 8 + 4 + 10 + 3 * 2 + 4
    assert read_record(io.BytesIO(record)).token_ids.tolist() == [1, 50_000, 2]
    for offset in range(len(record)):
        # Intentionally corrupt the record by truncating it or flipping a bit.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 16]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))


def test_read_fails_when_shard_does_not_match_index(spark, tmp_path):
    write_token_records(
        documents(spark, [(1, "one")]),
        str(tmp_path),
        queries.tokenizer_path(),
        end_id=2,
    )
    (shard,) = tmp_path.glob("*.records")
    shard.write_bytes(shard.read_bytes() * 2)
    with pytest.raises(PythonException, match="goes on after the 1 records"):
        read_token_records(spark, str(tmp_path)).collect()
