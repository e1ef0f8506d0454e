"""Test that results are unaffected by task retries and by data skew where one row makes up a third of the table."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from shiplag.llm import queries
from tests.support import assert_same_rows, data_dir


def fail_first_attempts(spark, monkeypatch, marker_dir):
    """Fail each mapInArrow task once, after it has written its files and rows, and record that in a marker file."""
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def map_with_failure(df, compute, schema):
        def compute_then_fail(batches):
            yield from compute(batches)
            if (task_context := TaskContext.get()).attemptNumber() == 0:
                (marker_dir / str(task_context.taskAttemptId())).touch()
                raise ConnectionError("This failure is made up for the test.")

        return original_map_in_arrow(df, compute_then_fail, schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_with_failure)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.warc_round_trip,
        queries.exact_dedup,
        queries.substring_dedup,
    ],
    ids=lambda query: query.__name__,
)
def test_task_retries_do_not_change_results(spark, monkeypatch, tmp_path, query):
    expected = query(spark, data_dir("sf0.001")).drop("path").collect()
    fail_first_attempts(spark, monkeypatch, tmp_path)
    assert_same_rows(query(spark, data_dir("sf0.001")).drop("path"), expected)
    assert any(tmp_path.iterdir())


def test_heavily_duplicated_row_is_spread_across_token_shards(
    spark, many_partitions, tmp_path
):
    doc_id = F.when(F.col("id") % 3 == 0, 1500).otherwise(F.col("id"))
    docs_df = spark.range(3000, numPartitions=12).select(
        doc_id.alias("doc_id"), F.lit("the same words").alias("text")
    )

    records = sorted(
        queries.write_and_audit_tokens(docs_df, str(tmp_path)).collect(),
        key=lambda record: record.start,
    )

    assert [record.doc_id for record in records] == sorted(
        row.doc_id for row in docs_df.collect()
    )
    assert [record.start for record in records] == [
        i * records[0].n_tokens for i in range(3000)
    ]
    assert max(Counter(record.path for record in records).values()) < 700
