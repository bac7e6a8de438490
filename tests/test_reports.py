"""Test that reports published from a built warehouse match the queries of the same name."""

from datetime import date

import pytest

from flagfall.analytics.rate_policy import update_history
from flagfall.plans.build import build_warehouse
from flagfall.plans.reports import TRAINERS, REPORTS, publish_report, train_model
from flagfall.queries import get_named_queries, sql
from flagfall.queries.inputs import create_warehouse, load_initial_bronze
from flagfall.sources.dataset import read_lookups
from flagfall.sources.warehouse import ANALYTICS
from tests.builders import make_fact_df, make_trip, values
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def built(spark, data_dirs):
    warehouse = create_warehouse(spark)
    data_dir = data_dirs["small"]
    bronze = load_initial_bronze(warehouse, data_dir)
    build_warehouse(warehouse, bronze, read_lookups(spark, data_dir), keep_going=True)
    return warehouse, bronze


@pytest.mark.parametrize("name", REPORTS)
def test_published_report_matches_query(
    spark, data_dirs, built, side_by_side, request, name
):
    def check(name):
        report_df = publish_report(*built, name)
        data_dir = data_dirs["small"]
        if (sql.SQL_DIR / f"{name}.sql").exists():
            assert_matches_sql(report_df, sql.statement(name), data_dir)
        else:
            assert_same_rows(
                collect_rows(report_df),
                collect_rows(get_named_queries()[name](spark, data_dir)),
            )

    side_by_side(request, check)


def test_forecast_from_stored_fact_table_matches_query(spark, data_dirs, built):
    assert TRAINERS.keys() <= get_named_queries().keys()
    actual_df = train_model(built[0], "zone_demand_forecast", date(2024, 12, 1))
    expected_df = get_named_queries()["zone_demand_forecast"](spark, data_dirs["small"])
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_republishing_overwrites_report(built):
    first_rows, second_rows = (
        collect_rows(publish_report(*built, "rejected_trips_quarantine"))
        for _ in range(2)
    )
    assert first_rows
    assert_same_rows(second_rows, first_rows)


def test_policy_history_extends_closes_and_reopens_versions_idempotently(
    spark, warehouse
):
    tax_by_day = {1: 0.5, 2: 0.5, 4: 0.5, 5: 0.75, 6: 0.5}
    rows = [
        make_trip(f"2024-01-0{day}", mta_tax=tax) for day, tax in tax_by_day.items()
    ]
    history_table = warehouse.table(ANALYTICS, "rate_policy_history")
    for batch in (rows[:2], rows[2:], rows[2:]):
        update_history(history_table, make_fact_df(spark, batch))
    assert values(
        history_table.read(), "valid_from", "valid_to", "mta_tax", "trips"
    ) == [
        (date(2024, 1, 1), date(2024, 1, 5), 0.5, 3),
        (date(2024, 1, 5), date(2024, 1, 6), 0.75, 1),
        (date(2024, 1, 6), None, 0.5, 1),
    ]
