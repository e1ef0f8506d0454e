import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shiplag.llm import queries
from shiplag.llm.gray_index import GrayIndex, with_gray_rank
from shiplag.llm.simhash import NearDuplicates, find_hamming_edges, simhash
from tests.llm.corpora import (
    make_edge_case_texts,
    brute_force_components,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, data_dir, make_df


def brute_force_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_roots(fingerprints, max_distance):
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )
    return brute_force_components(fingerprints, edges)


def brute_force_groups(rows):
    fingerprints = [brute_force_simhash(text) for _, text in rows]
    roots = brute_force_roots(fingerprints, 2)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if roots[other] == roots[fingerprint] and row[0] is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def generate_fingerprint_clusters(count):
    """Generate random walks flipping 1-3 bits per step, so many Hamming distances are at or just above the threshold."""
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1, 1 << 63, 3 << 62]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(rng.choice([0, 58]), 64), rng.randint(1, 3))
        )
        fingerprints.append(
            rng.getrandbits(64) if rng.random() < 0.2 else fingerprints[-1] ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one  TWO",
        "a b c d",
        "a a a a b",
        "É é\u00a0x y z",
        generate_text(1, 40_000),
    ],
    ids=len,
)
def test_simhash_matches_brute_force(text):
    assert simhash(text.encode(), 3) == brute_force_simhash(text)


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    values_df = spark.range(256).select(F.shiftleft("id", 56).alias("value"))
    ordered = [
        row.value % 2**64
        for row in with_gray_rank(values_df, "value", "rank").orderBy("rank").collect()
    ]
    assert {(left ^ right).bit_count() for left, right in pairwise(ordered)} == {1}


@pytest.mark.parametrize(
    ("count", "max_distance"), [(4, 2), (77, 0), (1500, 2), (300, 64)]
)
def test_gray_index_returns_exactly_the_fingerprints_within_max_distance(
    count, max_distance
):
    fingerprints = generate_fingerprint_clusters(count)
    actual = [
        pair
        for batch in GrayIndex(fingerprints).search(fingerprints, max_distance)
        for pair in zip(*batch)
    ]
    query_indices, match_indices = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    assert sorted(actual) == list(zip(fingerprints[query_indices], match_indices))


def test_hamming_edges_preserve_connectivity_across_partitions(spark, session_setting):
    session_setting("spark.sql.shuffle.partitions", "23")
    fingerprints = generate_fingerprint_clusters(1200).view(np.int64).tolist()
    edges = find_hamming_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), 2
    ).collect()
    assert brute_force_components(fingerprints, edges) == brute_force_roots(
        fingerprints, 2
    )


def test_corpus_near_duplicate_groups_match_brute_force(spark):
    rows = (
        queries.read_table(spark, data_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(rows)
    ]
    assert_same_rows(queries.simhash_dedup(spark, data_dir("sf0.01")), expected)


def test_keeps_one_row_per_group_with_transitive_matches_hot_key_and_edge_cases(
    spark, salted_joins
):
    words = generate_text(7, 3200).split()
    rows = [
        (50 - step, " ".join(words[3 * step : 3 * step + 3000])) for step in range(40)
    ]
    rows += [(100 + i, "the same words") for i in range(25)] + make_edge_case_texts()
    docs_df = with_conflicting_columns(documents(spark, rows))
    near_duplicates = NearDuplicates(docs_df)
    expected = list(brute_force_groups(rows))
    assert (expected[0][1] ^ expected[39][1]).bit_count() > 2 and expected[0][
        2
    ] == expected[39][2]

    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in near_duplicates.components().collect()
    ]
    assert_same_rows(actual, expected)
    assert near_duplicates.survivors().columns == docs_df.columns
    # Document IDs are not unique, so two groups can share the same minimum ID.
    roots = brute_force_roots([fingerprint for _, fingerprint, _ in expected], 2)
    representatives = {
        roots[fingerprint]: (group_id, "extra") for _, fingerprint, group_id in expected
    }
    assert_same_rows(
        near_duplicates.survivors().select("doc_id", "fingerprint"),
        representatives.values(),
    )


def test_empty_input_returns_no_groups(spark):
    near_duplicates = NearDuplicates(documents(spark, []))
    assert (
        near_duplicates.components().collect()
        == near_duplicates.survivors().collect()
        == []
    )
