from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shiplag.llm.exact_dedup import find_exact_duplicates
from shiplag.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpora import make_edge_case_texts, documents, with_conflicting_columns
from tests.support import assert_same_rows


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text).hexdigest())
            for doc_id in ids
        )


@given(st.data(), st.sampled_from([1, 5, 16, 60]))
def test_quotient_filters_of_any_size_merge_losslessly(data, bits):
    partitions = data.draw(
        st.lists(
            st.lists(st.integers(0, 2**bits - 1), max_size=70), min_size=1, max_size=4
        )
    )
    partitions.append(partitions[0][:1] * 300)
    serialized = [
        CountingQuotientFilter.of(np.array(partition, np.uint64), bits).to_bytes()
        for partition in partitions
    ]
    fingerprints, counts = CountingQuotientFilter.merge(
        list(map(CountingQuotientFilter.from_bytes, serialized))
    ).items()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        sum(map(Counter, partitions), Counter()).items()
    )


def test_dedup_ignores_only_ascii_case_and_handles_edge_cases(spark):
    rows = [
        (1, "Same TEXT"),
        (3, "same text"),
        (2, "same  text"),
        (4, "École"),
        (5, "école"),
        *make_edge_case_texts(),
    ]
    assert_same_rows(
        find_exact_duplicates(with_conflicting_columns(documents(spark, rows))),
        brute_force_dedup(rows),
    )


def test_dedup_is_exact_with_fingerprint_collisions_and_hot_key(spark, salted_joins):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 140}")
        for doc_id in range(200)
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), fingerprint_bits=5),
        brute_force_dedup(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
