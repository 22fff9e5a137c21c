"""Check that each built-in query with a DuckDB reference statement returns the same rows."""

import inspect

import pytest

from tests.support import assert_same_table, run_duckdb_sql
from ticklab.plans.catalog import ready_made_queries

QUERIES_WITH_SQL = [
    pytest.param(query, statement, id=name)
    for name, query in ready_made_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, query, statement):
    assert_same_table(query(spark, tables).toArrow(), run_duckdb_sql(tables, statement))
