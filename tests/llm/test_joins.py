import random

import pytest
from pyspark.sql import functions as F

from shiplag.llm import joins, storage
from shiplag.llm.components import connected_components
from shiplag.llm.workers import ensure_deterministic_order
from tests.llm.corpora import brute_force_components
from tests.support import make_df


def test_skewed_join_key_is_spread_across_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    skewed_df = spark.range(3000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    lookup_df = skewed_df.filter("key < 2000").groupBy("key").count()

    joined_df = joins.join_skew_aware(skewed_df, lookup_df, "key", "count", F.col("id"))
    actual = joined_df.select("id", "count", F.spark_partition_id()).collect()

    expected = [
        1000 if row_id % 3 == 0 else 1 if row_id < 2000 else None
        for row_id in range(3000)
    ]
    assert sorted(row[:2] for row in actual) == list(enumerate(expected))
    assert (
        len({partition_id for _, count, partition_id in actual if count == 1000}) >= 6
    )


def test_deterministic_order_sorts_shuffled_input_and_skips_scans(spark):
    ascending_df = spark.range(50)
    descending_df = spark.range(49, -1, -1)
    first, second = [
        ensure_deterministic_order(df.repartition(3, "id"), ["id"]).collect()
        for df in (ascending_df, descending_df)
    ]
    assert first == second and len(first) == 50
    assert ensure_deterministic_order(descending_df, ["id"]) is descending_df


def test_connected_components_handles_chain_star_and_duplicate_edges_across_tasks(
    spark,
):
    nodes = random.Random(1).sample(range(-500, 500), 90)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[41:80]),
        (nodes[80], nodes[80]),
    ]
    edges += [(nodes[81], nodes[82]), (nodes[82], nodes[81])] * 2
    random.Random(2).shuffle(edges)

    actual_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), edges_per_task=10
    )

    expected = brute_force_components(nodes, edges)
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_failed_atomic_write_leaves_no_visible_file_and_retry_succeeds(tmp_path):
    output_dir = tmp_path / "with space"
    with pytest.raises(ConnectionError), storage.create_atomically(
        f"file://{output_dir}", "part"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not (output_dir / "part").exists()

    for content in (b"first attempt", b"retry"):
        with storage.create_atomically(f"file:{output_dir}", "part") as stream:
            stream.write(content)
    assert (output_dir / "part").read_bytes() == b"retry"
