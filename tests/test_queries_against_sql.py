"""Tests that queries with a reference SQL statement return the same rows, columns and types as that statement."""

import pytest

from tests.support import SQL_STATEMENTS, CachedQueryRunner, assert_same_rows

RUN_AHEAD = list(SQL_STATEMENTS)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(tables, name):
    expected = tables.sql(SQL_STATEMENTS[name])
    assert len(expected)
    assert_same_rows(tables.run(name), expected)


@pytest.mark.parametrize(
    "name", ["customer_features", "profile_templates", "reading_file_audit"]
)
def test_core_queries_match_reference_sql_on_sample_data(spark, data_root, name):
    runner = CachedQueryRunner(spark, data_root / "sf0.001")
    assert_same_rows(runner.run(name), runner.sql(SQL_STATEMENTS[name]))
