"""Test placeholder dimension rows for codes missing from the lookup tables."""

import pytest

from flagfall.plans.build import build_warehouse
from flagfall.plans.refresh import get_check_log_table
from flagfall.plans.repair import repair_dimensions
from flagfall.sources.warehouse import MARTS
from tests.builders import lookups, make_raw_df, make_trip, values


@pytest.mark.parametrize(
    "day, is_in_calendar", [("2024-01-01", True), ("2031-01-01", False)]
)
def test_repair_unblocks_aggregates_for_unknown_codes_but_not_unknown_dates(
    spark, warehouse, day, is_in_calendar
):
    bronze = warehouse.bronze()
    bronze.promote(
        make_raw_df(
            spark,
            [make_trip(day, payment_type=9), make_trip(vendorid=None, payment_type=9)],
        )
    )
    assert build_warehouse(warehouse, bronze, lookups(spark)).verdict == "fail"
    for _ in range(2):
        repair_dimensions(warehouse)
        dimension_df = warehouse.find(MARTS, "dim_payment_type")
        assert values(dimension_df, *dimension_df.columns)[1:] == [
            (2, "x", False),
            (9, None, True),
        ]
    assert (warehouse.find(MARTS, "agg_daily_kpis") is not None) == is_in_calendar

    failed_checks_df = (
        get_check_log_table(warehouse)
        .read()
        .filter("status = 'fail' AND column_name <> 'pickup_date'")
    )
    assert values(failed_checks_df, "entry_no", "occasion", "check_name") == [
        (1, "before_repair", "relationships"),
        (2, "after_repair", "accepted_values"),
        (4, "after_repair", "accepted_values"),
    ]
