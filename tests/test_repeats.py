"""Test that rows with unique keys bypass deduplication shuffles."""

import pytest

from shiplag.operators import merging, repeats
from shiplag.operators.merging import keep_latest
from shiplag.operators.repeats import Repeats
from shiplag.sources import upserts
from shiplag.sources.csv import read_csv, write_csv
from tests.support import assert_same_rows, make_order_feed, order, make_df
from tests.test_plans import get_executed_plan


@pytest.fixture(scope="module")
def feed(spark):
    """Return 50 synthetic orders, plus one duplicate and one update in a later batch."""
    return make_order_feed(
        spark,
        [
            *map(order, range(50)),
            order(3) | {"row_id": 50},
            order(51, 2, order_id="order-7"),
        ],
    )


def capture_inputs(monkeypatch, module, func_name):
    inputs = []
    original_func = getattr(module, func_name)
    monkeypatch.setattr(
        module,
        func_name,
        lambda df, *args: inputs.append(df) or original_func(df, *args),
    )
    return inputs


@pytest.mark.parametrize("limit", [repeats.MAX_REPEATED_KEYS, 1])
def test_deduplicates_repeated_and_null_keys_regardless_of_key_limit(
    spark, feed, monkeypatch, limit
):
    monkeypatch.setattr(repeats, "MAX_REPEATED_KEYS", limit)
    df = feed.union(
        make_order_feed(spark, [order(60, order_id=None), order(61, order_id=None)])
    )
    assert_same_rows(
        Repeats.find(df, ["order_id"]).treat(df, keep_latest), keep_latest(df)
    )


def test_compressed_csv_round_trip(spark, tmp_path):
    df = make_df(spark, "id int, note string", [(1, 'two\nlines, "quoted"'), (2, None)])
    write_csv(df, str(tmp_path), compress=True)
    assert list(tmp_path.glob("*.csv.gz"))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


def test_read_after_large_upsert_deduplicates_only_conflicting_keys(
    spark, tmp_path, monkeypatch, session_setting
):
    existing_df = make_order_feed(spark, map(order, range(50)))
    updates_df = make_order_feed(
        spark,
        [order(row_id, 2, order_id=f"order-{row_id - 2}") for row_id in range(50, 80)],
    )
    table = upserts.UpsertTable(spark, str(tmp_path))
    table.merge(existing_df, step=1)
    table.merge(updates_df, step=2)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "1")

    dedup_inputs = capture_inputs(monkeypatch, merging, "keep_latest")
    assert_same_rows(table.read(), keep_latest(existing_df.union(updates_df)))
    assert [df.count() for df in dedup_inputs] == [4]


@pytest.mark.parametrize("absent", [[], ["order_id"]])
def test_previews_return_table_as_of_each_batch_without_shuffle(
    spark, tmp_path, absent
):
    order_ids = ["a", "b", None, "a", "c", "c", None, "d", "a", "e", "b", "f"]
    df = make_order_feed(
        spark,
        [
            order(i, 1 + i // 3, order_id=order_id)
            for i, order_id in enumerate(order_ids)
        ],
    )
    df = df.drop(*absent)
    table = upserts.UpsertTable(spark, str(tmp_path))
    table.merge(df.filter("batch_no = 1"), step=1)

    with table.previews(df.filter("batch_no > 1"), step=1) as read_as_of:
        for batch_no in (2, 3, 4):
            assert_same_rows(
                read_as_of(batch_no), keep_latest(df.filter(f"batch_no <= {batch_no}"))
            )
            assert "Exchange" not in get_executed_plan(read_as_of(batch_no))
