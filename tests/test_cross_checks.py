"""Check queries against their reference SQL, if any, on typical, edge-case and empty data."""

import pytest

from replenish.queries.catalog import get_all_queries, load_reference_sql
from tests.helpers import assert_rows_equal, connect_duckdb

QUERIES = get_all_queries()
SQL = load_reference_sql()


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", ["shop", "awkward_shop", "empty_shop"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    expected = connect_duckdb(data_dir).sql(SQL[name])
    actual = QUERIES[name](spark, data_dir)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(SQL)))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_shop, name
):
    assert QUERIES[name](spark, empty_shop).collect() == []
