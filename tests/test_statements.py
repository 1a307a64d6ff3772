"""Test that each query with a reference SQL statement returns the same result as that SQL."""

from __future__ import annotations

import pytest

from hustings.commands import COMMANDS
from hustings.statements import has_statement
from tests.support import assert_matches_sql, assert_tables_equal, get_sample_dir

parametrize_sql_queries = pytest.mark.parametrize(
    "query", [command for command in COMMANDS if has_statement(command.__name__)]
)


@parametrize_sql_queries
def test_query_matches_sql_on_sample_tables(spark, query):
    sample_dir = get_sample_dir("sf0.01")
    assert_matches_sql(query(spark, sample_dir), query.__name__, sample_dir)


@pytest.mark.parametrize(
    "other",
    [
        "2 AS a, 0.5D AS b",
        "1 AS a, 0.5001D AS b",
        "1L AS a, 0.5D AS b",
        "1 AS a, 0.5D AS c",
    ],
)
def test_assert_tables_equal_detects_value_and_schema_mismatches(spark, other):
    with pytest.raises(AssertionError):
        assert_tables_equal(
            spark.sql("SELECT 1 AS a, 0.5D AS b"), spark.sql(f"SELECT {other}")
        )
