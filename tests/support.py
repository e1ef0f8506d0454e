"""Test helpers for locating data, building DataFrames and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiplag.operators.lookup import create_local_table
from shiplag.schemas import ORDER_FEED


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(table_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(table_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return create_local_table(
        spark, [dict(zip(struct.names, row, strict=True)) for row in rows], struct
    )


def order(row_id: int, batch_no: int = 1, **changes) -> dict:
    """Build a complete synthetic order feed record from `row_id`, overriding fields with `changes`."""
    return {
        "row_id": row_id,
        "batch_no": batch_no,
        "order_id": f"order-{row_id}",
        "customer_id": f"customer-{row_id % 5}",
        "order_status": "delivered",
        "order_purchase_timestamp": datetime(2023, 1, 1) + timedelta(hours=row_id),
        "customer_state": "ABC"[row_id % 3],
        "seller_state": "AB"[row_id % 2],
        "product_category_name_english": "toys",
        "items_count": 1 + row_id % 4,
        "price_sum": 10.0 + row_id * 7 % 31,
        "freight_value_sum": 1.0 + row_id % 9,
        "payments_count": 1,
        "payment_value_sum": 12.0 + row_id * 5 % 17,
        "payment_type_main": "card",
        "payment_installments_max": 1,
        "same_state_flag": row_id % 2,
        "purchase_month": 1,
        "purchase_dayofweek": row_id % 7,
        "purchase_hour": row_id % 24,
        "is_weekend": int(row_id % 7 >= 5),
        "delivery_time_days": 3.0 + row_id % 11,
        "is_long_delivery": int(row_id % 3 == 0),
    } | changes


def make_order_feed(spark: SparkSession, orders: Iterable[dict]) -> DataFrame:
    return create_local_table(spark, list(orders), ORDER_FEED)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring row order and comparing floats with a tolerance."""
    left, right = [
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    ]
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for row, expected_row in zip(left, right):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, table_dir: str) -> None:
    expected = connect_duckdb(table_dir).sql(sql)
    assert actual.columns == expected.columns, f"{actual.columns} != {expected.columns}"
    assert_same_rows(actual, expected.fetchall())


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
