"""Tests for data quality checks and how their results control a warehouse build."""

from datetime import date
from functools import partial

import pytest

from flagfall.operators import checks
from flagfall.operators.marts import pickups_by_zone
from flagfall.operators.staging import stage_zones
from flagfall.plans.build import build_warehouse, read_check_results
from flagfall.plans.models import MODELS
from flagfall.plans.quality import CHECKS
from flagfall.plans.refresh import publish_aggregate
from flagfall.session import create_local_df
from flagfall.sources.warehouse import MARTS, STAGING
from tests.builders import make_fact_df, lookups, make_raw_df, make_trip


def run_build(spark, warehouse, rows, lookup_keys=None, **options):
    bronze = warehouse.bronze()
    bronze.promote(make_raw_df(spark, rows))
    return build_warehouse(
        warehouse, bronze, lookups(spark, **(lookup_keys or {})), **options
    )


def get_non_ok_statuses(report):
    return {
        name: model.status
        for name, model in report.models.items()
        if model.status != "ok"
    }


def test_models_have_checks_and_are_topologically_ordered():
    assert CHECKS.keys() == MODELS.keys()
    assert sum(map(len, CHECKS.values())) == 27
    for position, model in enumerate(MODELS.values()):
        assert {*model.depends_on, *model.checked_against} <= set(
            list(MODELS)[:position]
        )


def test_violation_counts_match_violation_rows_for_each_check_type(spark):
    def make_df(*values):
        return create_local_df(
            spark, [{"trips": value} for value in values], {"trips": "int"}
        )

    df = make_df(1, 1, 1, 2, 3, 3, None, None)
    models = {"parent": make_df(1, 1, None)}
    suite = [
        checks.not_null("trips"),
        checks.unique("trips"),
        checks.accepted_values("trips", [1, 2]),
        checks.relationship("trips", "parent", "trips"),
        checks.rollup_total("parent"),
    ]
    row_count, results = checks.run_checks(df, suite, models)
    assert row_count == 8
    assert [result.violations for result in results] == [2, 2, 1, 3, 1]
    assert [check.violations(df, models).count() for check in suite] == [2, 2, 1, 3, 1]
    assert {
        result.status for result in checks.run_checks(make_df(), suite, models)[1]
    } == {"pass"}


def test_build_passes_with_warning_and_each_layer_is_queryable(spark, warehouse):
    report = run_build(spark, warehouse, [make_trip(), make_trip(total_amount=13.5)])
    assert (report.verdict, get_non_ok_statuses(report)) == (
        "pass",
        {"fct_trips": "warn"},
    )
    assert read_check_results(warehouse, report.run_no).count() == 27
    for name, model in MODELS.items():
        table = warehouse.table(model.layer, name)
        is_materialized = all(
            f"/{name}/" in path for path in spark.table(table.name).inputFiles()
        )
        assert is_materialized == table.exists() == (model.layer != STAGING)
    kpis_df = spark.sql(
        f"SELECT trips, total_revenue FROM {warehouse.target}_marts.agg_daily_kpis"
    )
    assert kpis_df.collect() == [(2, 29.5)]


def test_invalid_month_fails_at_staging_and_corrected_reload_recovers(spark, warehouse):
    failed_report = run_build(
        spark, warehouse, [make_trip(), make_trip(tpep_pickup_datetime=None)]
    )
    skipped_models = [name for name in MODELS if name.startswith(("fct_", "agg_"))]
    assert failed_report.verdict == "fail"
    assert get_non_ok_statuses(failed_report) == {
        "stg_yellow_trips": "failed",
        **dict.fromkeys(skipped_models, "skipped"),
    }
    assert not warehouse.fact().exists()
    rerun_report = run_build(spark, warehouse, [make_trip()])
    assert (
        rerun_report.run_no,
        rerun_report.verdict,
        get_non_ok_statuses(rerun_report),
    ) == (2, "pass", {})


def test_failed_check_skips_only_downstream_models(spark, warehouse):
    report = run_build(
        spark,
        warehouse,
        [make_trip()],
        {"taxi_zones": (1, 2, 2), "payment_types": (1, 7)},
    )
    assert get_non_ok_statuses(report) == {
        "stg_taxi_zones": "failed",
        "dim_payment_type": "failed",
        "dim_zone": "skipped",
        "agg_pickup_zone": "skipped",
    }


def test_keep_going_reports_trips_dropped_by_missing_zone(spark, warehouse):
    report = run_build(
        spark, warehouse, [make_trip(), make_trip(pulocationid=3)], keep_going=True
    )
    assert get_non_ok_statuses(report) == {
        "fct_trips": "failed",
        "agg_pickup_zone": "failed",
    }


def test_full_refresh_backfills_old_months_within_calendar_range(spark, warehouse):
    run_build(spark, warehouse, [make_trip()])
    date_range = (date(2019, 1, 1), date(2024, 12, 31))
    report = run_build(
        spark,
        warehouse,
        [make_trip("2019-05-01")],
        full_refresh=True,
        calendar_days=date_range,
    )
    assert report.verdict == "pass"
    assert warehouse.find(MARTS, "agg_daily_kpis").count() == 2


@pytest.mark.parametrize(("zone", "is_lost"), [(2, False), (3, True)])
def test_standalone_aggregate_build_logs_dropped_trips(
    spark, warehouse, caplog, zone, is_lost
):
    aggregate_by_zone = partial(
        pickups_by_zone, zones=stage_zones(lookups(spark)["taxi_zones"])
    )
    fact_df = make_fact_df(spark, [make_trip(), make_trip(pulocationid=zone)])
    publish_aggregate(warehouse, "agg_pickup_zone", fact_df, aggregate_by_zone)
    assert ("rollup_total has 1 violations" in caplog.text) == is_lost
