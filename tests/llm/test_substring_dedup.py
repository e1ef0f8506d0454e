from collections import Counter

import pytest

from shiplag.llm import parcels
from shiplag.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(rows, window):
    doc_words = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (6, 4), (11, 2)])
def test_dedup_matches_brute_force_on_repetitive_random_text(spark, window, vocabulary):
    rows = [(i, generate_text(i, i, vocabulary)) for i in range(60)]
    actual_df = remove_repeated_passages(documents(spark, rows, partitions=8), window)
    assert_same_rows(
        actual_df.drop("repeats"), brute_force_substring_dedup(rows, window)
    )


def test_dedup_matches_brute_force_with_two_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", 1)
    rows = [(i, generate_text(i, i, 4)) for i in range(60)]
    actual_df = remove_repeated_passages(documents(spark, rows, partitions=8), window=6)
    assert_same_rows(actual_df.drop("repeats"), brute_force_substring_dedup(rows, 6))


def test_finds_duplicate_passages_at_every_alignment_and_handles_edge_cases(spark):
    rows = [(1000, "again " * 36), (1001, "short " * 35), *make_edge_case_texts()]
    for length in (34, 35):
        for variant in (0, 1):
            for offset in range(19):
                doc_id = 100 * length + 2 * offset + variant
                passage = generate_text(10_000 + 100 * length + offset, length).replace(
                    " ", "\n " if variant else " "
                )
                rows.append(
                    (
                        doc_id,
                        f"{generate_text(doc_id, offset * (1 + 6 * variant))} {passage} {generate_text(-doc_id, variant * 5)}",
                    )
                )

    actual = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows, partitions=8))
    ).collect()

    assert_same_rows(
        [(row.doc_id, row.n_words, row.n_removed, row.kept_text) for row in actual],
        brute_force_substring_dedup(rows, 35),
    )
    spans_by_id = {row.doc_id: row.repeats for row in actual}
    assert (
        spans_by_id[3504],
        spans_by_id[3404],
        spans_by_id[1000],
        spans_by_id[1001],
    ) == ([(2, 37)], [], [(0, 36)], [])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
