from collections import Counter

import pytest

from shiplag.llm.mixing import SourceMixer, assign_round_robin_weights
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df

WEIGHTS_SCHEMA = "source string, weight double"


def make_source_documents(words_per_source):
    """Generate enough ten-word documents to reach each source's word count."""
    sources = [
        source
        for source, num_words in words_per_source.items()
        for _ in range(num_words // 10)
    ]
    return [
        (doc_id, generate_text(doc_id, 10).replace(" ", " \n"), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs_df = documents(
        spark,
        [(0, "", None, source) for source in [None, "b", "é", "B", "a10", "a9", "b"]],
    )
    expected = [
        ("B", 1.0),
        ("a10", 2.0),
        ("a9", 3.0),
        ("b", 1.0),
        ("é", 2.0),
        (None, 3.0),
    ]
    assert_same_rows(assign_round_robin_weights(docs_df, [1, 2, 3]), expected)


def test_redistributes_excess_and_truncates_each_source_to_exact_budget(
    spark, many_partitions
):
    rows = make_source_documents(
        {"big": 1000, "capped later": 140, "tiny": 10, None: 200, "unweighted": 50}
    )
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [
            ("big", 2.0),
            ("capped later", 2.0),
            ("tiny", 3.0),
            (None, 1.0),
            ("absent", 9.0),
        ],
    )
    mixer = SourceMixer(documents(spark, rows), weights_df)

    allocations = mixer.shares().collect()
    targets = {
        "big": 950 * 2 / 3,
        "capped later": 420,
        "tiny": 30,
        None: 950 / 3,
        "unweighted": 0,
    }
    assert {row.source: row.target for row in allocations} == pytest.approx(targets)
    for source, target in targets.items():
        word_counts = [row.taken for row in allocations if row.source == source]
        assert sum(word_counts) == round(target)
        assert (
            max(word_counts) - min(word_counts) <= 10
            and sum(count % 10 > 0 for count in word_counts) <= 1
        )

    output_word_counts = Counter()
    for row in mixer.documents().collect():
        assert rows[row.doc_id][1].startswith(row.text)
        output_word_counts[row.doc_id] += len(split_words(row.text))
    assert output_word_counts == {
        row.doc_id: row.taken for row in allocations if row.taken
    }


def test_sampling_depends_on_seed_but_not_partitioning_or_join_strategy(spark, request):
    rows = make_source_documents({f"source {i}": 100 for i in range(8)})
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [(f"source {i}", 1.0) for i in range(8)]
    )

    def collect_allocations(docs_df, seed):
        return dict(
            SourceMixer(docs_df, weights_df, volume=0.5, seed=seed)
            .shares()
            .select("doc_id", "taken")
            .collect()
        )

    baseline = collect_allocations(documents(spark, rows, partitions=1), seed=1)
    assert sum(baseline.values()) == 400 and baseline != collect_allocations(
        documents(spark, rows), seed=2
    )
    request.getfixturevalue("salted_joins")
    assert baseline == collect_allocations(
        documents(spark, rows[::-1], partitions=5), seed=1
    )


def test_allocations_cover_all_edge_case_rows(spark):
    rows = [(doc_id, text, None, "odd") for doc_id, text in make_edge_case_texts()]
    rows += [(1, "one two three four five", None, "repeated")] * 4 + [
        (2, None, None, "wordless")
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    total_words = sum(len(split_words(row[1])) for row in rows)
    mixer = SourceMixer(
        docs_df,
        make_df(
            spark,
            WEIGHTS_SCHEMA,
            [("odd", total_words - 30.0), ("repeated", 30.0), ("wordless", 5.0)],
        ),
    )

    allocations = (
        mixer.shares().select("doc_id", "source", "size", "taken", "key").collect()
    )
    assert_same_rows(
        [row[:3] for row in allocations],
        [(row[0], row[3], len(split_words(row[1]))) for row in rows],
    )
    assert (
        sum(row.taken for row in allocations if row.source == "odd") == total_words - 30
    )
    assert [(row.taken, row.key) for row in allocations if row.source != "odd"] == [
        (7, "extra")
    ] * 4 + [(0, "extra")]
    assert mixer.documents().columns == docs_df.columns
    assert (
        sum(len(split_words(row.text)) for row in mixer.documents().collect())
        == total_words - 2
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    mixer = SourceMixer(docs_df, assign_round_robin_weights(docs_df, [1]))
    assert mixer.shares().collect() == mixer.documents().collect() == []
