"""Test that every query expressible in SQL matches its reference SQL statement."""

import pytest

from flagfall.operators.dimensions import calendar
from flagfall.queries import get_named_queries, sql
from tests.compare import assert_matches_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = sorted(
    name for name in QUERIES if (sql.SQL_DIR / f"{name}.sql").exists()
)


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, data_dirs, side_by_side, request, name, data
):
    def check(name, data):
        data_dir = data_dirs[data]
        assert_matches_sql(
            QUERIES[name](spark, data_dir), sql.statement(name), data_dir
        )

    side_by_side(request, check)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, data_dirs, name
):
    assert QUERIES[name](spark, data_dirs["empty"]).collect() == []


def test_calendar_matches_reference_sql(spark, data_dirs):
    assert_matches_sql(calendar(spark), sql.statement("dim_date"), data_dirs["empty"])
