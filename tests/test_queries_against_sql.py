"""Tests that every query with an exact result matches its reference SQL."""

import pytest

from tests.comparing import assert_matches_sql
from tillhouse.registry import QUERIES
from tillhouse.sql import get_query_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, data_dir, name):
    assert_matches_sql(spark, QUERIES[name], data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_large_data_plans(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(spark, QUERIES[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(spark, QUERIES[name], empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
