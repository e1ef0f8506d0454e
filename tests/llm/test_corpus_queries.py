import duckdb
import pytest

from shiplag.llm import queries, queries_sql
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.decontamination, queries_sql.DECONTAMINATION),
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, query, sql):
    input_dir = data_dir("sf0.01")
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{input_dir}/{table}.parquet')"
        )
    expected = connection.sql(sql)
    actual_df = query(spark, input_dir)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())
