"""Compare each built-in query with the reference SQL statement of the same name."""

import inspect

import pytest

from shiplag.queries import (
    batches,
    batches_sql,
    exploration,
    exploration_sql,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    orders,
    orders_sql,
)
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_matches_sql, data_dir

MODULES = [
    (orders, orders_sql),
    (batches, batches_sql),
    (exploration, exploration_sql),
    (models, models_sql),
    (monitoring, monitoring_sql),
]
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in MODULES
    for name, query in inspect.getmembers(query_module, inspect.isfunction)
    if query.__module__ == query_module.__name__ and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, query, sql):
    table_dir = data_dir("sf0.01")
    assert_matches_sql(query(spark, table_dir), sql, table_dir)


@pytest.fixture(scope="module")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(
        data_dir("sf0.001"), tmp_path_factory.mktemp("awkward")
    )


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql_on_edge_cases(spark, awkward_tables, query, sql):
    assert_matches_sql(query(spark, awkward_tables), sql, awkward_tables)
