import numpy as np
import pytest
from pyspark.sql import functions as F

from shiplag.llm.parcels import PARCELS, DirectShuffle, PayloadType, TwoStageShuffle
from shiplag.llm.workers import map_partitions


@pytest.mark.parametrize(
    ("route_type", "destinations"), [(DirectShuffle, 23), (TwoStageShuffle, 5)]
)
def test_shuffle_routes_each_value_to_its_bucket_exactly_once(
    spark, route_type, destinations
):
    shuffle = route_type(
        23, dict.fromkeys([0, 1], PayloadType(np.dtype("<i8"), np.ndarray.tobytes))
    )

    def emit_shuffle_blocks(batches):
        for values in (batch["id"].to_numpy() for batch in batches):
            yield shuffle.send(values, values % 23, 1)
            yield shuffle.send(-values, values % 23, 0)
            yield shuffle.send(values[:0], values[:0], 0)

    map_output_df = map_partitions(
        spark.range(1000, numPartitions=7), emit_shuffle_blocks, PARCELS
    )
    assert {
        row["count"]
        for row in map_output_df.groupBy(F.spark_partition_id(), "kind")
        .count()
        .collect()
    } == {destinations}

    shuffled_rows = (
        shuffle.deliver(map_output_df)
        .select(F.spark_partition_id(), "kind", "content")
        .collect()
    )
    actual = [
        (partition_id, kind, value)
        for partition_id, kind, content in shuffled_rows
        for value in np.frombuffer(content, "<i8")
    ]
    expected = [
        (value % 23, kind, value if kind else -value)
        for value in range(1000)
        for kind in (0, 1)
    ]
    assert sorted(actual) == sorted(expected)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in actual)
