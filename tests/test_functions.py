from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shiplag.functions.columns import nan_to_null, stack_columns
from shiplag.functions.labels import batch_id, match_flag
from shiplag.functions.temporal import calendar_features, duration_days, parse_timestamp
from tests.support import assert_same_rows, make_df

TIMESTAMP_CASES = {
    "2024-01-31 09:05:00": datetime(2024, 1, 31, 9, 5),
    "  2024-01-31T09:05:00.25 ": datetime(2024, 1, 31, 9, 5, 0, 250000),
    "2024-02-29": datetime(2024, 2, 29),
    "1582-10-10 23:59:59.999999": datetime(1582, 10, 10, 23, 59, 59, 999999),
    "2023-02-29": None,
    "0000-01-01": None,
    "2024-01-31 24:00:00": None,
    "2024-01-31 23:59:60": None,
    "2024-01-31 09:05": None,
    "2024-01-31 09:05:00.1234567": None,
    "2024-01-31 09:05:00Z": None,
    "2024-01-31\n": None,
    "\t2024-01-31": None,
    "2024-1-31": None,
    "٢٠٢٤-01-31": None,
    "2024": None,
    "now": None,
    "": None,
    None: None,
}


def test_parse_timestamp_accepts_only_documented_formats(spark):
    df = make_df(spark, "text string", [(text,) for text in TIMESTAMP_CASES])
    assert (
        dict(df.select("text", parse_timestamp(F.col("text"))).collect())
        == TIMESTAMP_CASES
    )


def test_duration_days_ignores_session_time_zone(spark, session_setting):
    session_setting("spark.sql.session.timeZone", "Europe/Berlin")
    interval_across_dst = (datetime(2023, 3, 26, 2, 30), datetime(2023, 3, 27, 14, 30))
    df = make_df(
        spark,
        "start timestamp_ntz, end timestamp_ntz",
        [interval_across_dst, interval_across_dst[::-1], (None, datetime(2023, 1, 1))],
    )
    assert_same_rows(
        df.select(duration_days(F.col("start"), F.col("end"))),
        [(1.5,), (-1.5,), (None,)],
    )


def test_weeks_start_on_monday(spark):
    df = make_df(
        spark,
        "time timestamp_ntz",
        [(datetime(2024, 1, 1, 7),), (datetime(2024, 1, 6),), (None,)],
    )
    features_df = df.select(*calendar_features(F.col("time")).values())
    assert_same_rows(features_df, [(1, 0, 7, 0), (1, 5, 0, 1), (None, None, None, 0)])


def test_match_flag_is_zero_for_nulls(spark):
    df = make_df(
        spark, "a string, b string", [("X", "X"), ("X", "x"), ("X", None), (None, None)]
    )
    assert [
        flag for (flag,) in df.select(match_flag(F.col("a"), F.col("b"))).collect()
    ] == [1, 0, 0, 0]


def test_batch_ids_are_zero_padded_without_truncation(spark):
    df = make_df(spark, "number int", [(1,), (12345,)])
    assert_same_rows(
        df.select(batch_id(F.col("number"))), [("batch_0001",), ("batch_12345",)]
    )


def test_handles_dots_and_backticks_in_column_names(spark):
    df = make_df(spark, "`price.net` double, `a``b` double", [(float("nan"), 2.0)])
    assert_same_rows(nan_to_null(df), [(None, 2.0)])
    assert_same_rows(
        stack_columns(df, df.columns, "double"), [("price.net", None), ("a`b", 2.0)]
    )
