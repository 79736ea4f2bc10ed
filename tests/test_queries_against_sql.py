"""Test that every query with a SQL equivalent matches DuckDB on both sample and dirty data."""

import pytest

from pricewright.plans import (
    cleaning_sql,
    evaluation_sql,
    features_sql,
    ingestion_sql,
    pricing_sql,
    profiling_sql,
    shaping_sql,
    streams_sql,
)
from pricewright.plans.catalog import QUERIES
from tests.support import assert_same_table, run_sql

MODULES = (
    cleaning_sql,
    evaluation_sql,
    features_sql,
    ingestion_sql,
    pricing_sql,
    profiling_sql,
    shaping_sql,
    streams_sql,
)
SQL_BY_QUERY = {
    name.lower(): sql
    for module in MODULES
    for name, sql in vars(module).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def running(start_queries, data_dir):
    return start_queries(data_dir)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(running, data_dir, name):
    expected = run_sql(data_dir, SQL_BY_QUERY[name])
    assert len(expected) > 0
    assert_same_table(running[name].result(), expected)
