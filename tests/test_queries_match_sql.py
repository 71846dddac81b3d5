"""Every query that has a SQL statement returns the same rows as that statement in DuckDB."""

import pytest

from markbook import jobs
from markbook.plans import queries_with_sql, query_sql
from tests.compare import assert_same_rows

NAMES = queries_with_sql()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_on_small_tables(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    assert_same_rows(df, sf_small, query_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_on_odd_tables(spark, sf_odd, name):
    df = getattr(jobs, name)(spark, sf_odd)
    assert_same_rows(df, sf_odd, query_sql(name))
