"""Check physical plans for scalability problems that results on small datasets cannot reveal."""

import re

import pytest
from shiplag.queries import batches, exploration, models, monitoring, orders
from shiplag.sources.upserts import UpsertTable
from tests.support import data_dir, make_order_feed, order


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def executed_plans(spark, monkeypatch, session_setting):
    """Capture the physical plan of every DataFrame collected, checkpointed or written during the test."""
    session_setting("spark.sql.maxMetadataStringLength", "10000")
    session_setting("spark.sql.debug.maxToStringFields", "10000")
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(get_executed_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


@pytest.mark.parametrize(
    "query",
    [
        orders.slowest_segments,
        orders.backfill_batches,
        batches.mask_values,
        batches.batch_intake,
        exploration.eda_report,
        models.fold_preprocessors,
        models.feature_matrix,
        models.version_backtest,
        monitoring.history_scan,
        monitoring.monitoring_summary,
    ],
)
def test_plans_avoid_unscalable_operators(spark, executed_plans, query):
    query(spark, data_dir("sf0.001")).collect()
    assert len(executed_plans) > 1
    for plan in executed_plans:
        assert not re.search(
            r"CartesianProduct|NestedLoopJoin|EvalPython|\b(percentile|median)\(", plan
        )
        assert not re.search(
            r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
        )


def test_label_threshold_reads_only_purchase_and_delivery_timestamps(
    spark, executed_plans
):
    orders.dataset_manifest(spark, data_dir("sf0.001"))
    read_schemas = {
        schema
        for plan in executed_plans
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    }
    assert read_schemas == {
        "order_purchase_timestamp:timestamp_ntz,order_delivered_customer_date:timestamp_ntz"
    }


def test_slowest_segments_does_not_scan_payments(spark):
    assert "payment" not in get_executed_plan(
        orders.slowest_segments(spark, data_dir("sf0.001"))
    )


def test_small_upsert_shuffles_only_rows_with_upserted_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path))
    table.merge(make_order_feed(spark, map(order, range(100))), step=1)
    table.merge(make_order_feed(spark, [order(1, 2)]), step=2)
    joins = re.findall(
        r"(\w+Join) .*(LeftAnti|LeftSemi)", get_executed_plan(table.read())
    )
    assert joins == [
        ("BroadcastHashJoin", "LeftAnti"),
        ("BroadcastHashJoin", "LeftSemi"),
    ]
    plan_above_unchanged_rows_scan = get_executed_plan(table.read()).partition(
        "FileScan"
    )[0]
    assert "Exchange" not in plan_above_unchanged_rows_scan


def test_large_upsert_scans_and_shuffles_snapshot_once(
    spark, tmp_path, session_setting
):
    table = UpsertTable(spark, str(tmp_path))
    table.merge(make_order_feed(spark, map(order, range(100))), step=1)
    table.merge(make_order_feed(spark, [order(1, 2)]), step=2)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.maxMetadataStringLength", "10000")
    plan = get_executed_plan(table.read())
    assert (plan.count("-snapshot"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert table.read().filter("batch_no = 1").count() == 99


def test_eda_report_scans_feed_three_times(spark, executed_plans):
    exploration.eda_report(spark, data_dir("sf0.001"))
    assert sum(plan.count("FileScan parquet") for plan in executed_plans) == 3


def test_drop_sparse_columns_does_not_shuffle_rows(spark, executed_plans):
    batches.drop_sparse_columns(spark, data_dir("sf0.001")).collect()
    assert not any(
        "hashpartitioning" in plan or "ExistingRDD" in plan for plan in executed_plans
    )
