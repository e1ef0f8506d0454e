import pytest
from pyspark.sql import functions as F

from shiplag.operators import lookup
from tests.support import assert_same_rows


@pytest.mark.parametrize(("groups", "is_local"), [(5, True), (50, False)])
def test_materialise_reads_large_input_once(spark, monkeypatch, groups, is_local):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(lookup, "MAX_REREAD_BYTES", 100)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(1000, numPartitions=2).mapInArrow(count_rows, "id bigint")
    materialised_df = lookup.materialise(
        df.groupBy((F.col("id") % groups).alias("group")).count()
    )

    assert_same_rows(
        materialised_df, [(group, 1000 // groups) for group in range(groups)]
    )
    assert (materialised_df.isLocal(), rows_read.value) == (is_local, 1000)
