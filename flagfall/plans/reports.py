"""Publish reports and train ML models from the tables of an already built warehouse.

Each has the same name and result as a query in `flagfall.queries`, where it is documented. Here the
materialized fact table is reused, so Bronze is cleaned once regardless of the number of reports.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from flagfall.analytics import (
    chains,
    geography,
    hours,
    near_duplicates,
    network,
    rate_policy,
    revenue,
    routes,
    sampling,
    service_areas,
    sketches,
    trends,
)
from flagfall.learning import anomalies, forecast, regressions, tipping, zone_profiles
from flagfall.learning.holdout import TripModel, split_by_date, train_and_score
from flagfall.operators import audits, cleaning, dimensions, profiling
from flagfall.operators.dimensions import DIMENSION_KEYS
from flagfall.operators.staging import stage_trips
from flagfall.sources.bronze import RawTable
from flagfall.sources.warehouse import ANALYTICS, AUDIT, MARTS, Warehouse

BRONZE = "bronze_trips"
STAGED = "stg_yellow_trips"
FACT = "fct_trips"
ZONES = "dim_zone"


@dataclass(frozen=True)
class Report:
    """A report table in `layer`, derived by applying `compute` to the tables named in `inputs`."""

    layer: str
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...] = (FACT,)


def _build_star_export(fact: DataFrame, *tables: DataFrame) -> DataFrame:
    return dimensions.denormalize_trips(
        fact, dict(zip(DIMENSION_KEYS, tables, strict=True))
    )


REPORTS = {
    "bronze_column_profile": Report(AUDIT, profiling.numeric_profile, (BRONZE,)),
    "silver_retention": Report(AUDIT, audits.retention, (BRONZE,)),
    "rejects_by_rule": Report(AUDIT, audits.rule_rejections, (BRONZE,)),
    "out_of_period_trips": Report(AUDIT, audits.out_of_period, (BRONZE,)),
    "rejected_trips_quarantine": Report(AUDIT, cleaning.rejected_rows, (STAGED,)),
    "duplicate_trip_groups": Report(AUDIT, audits.duplicate_groups, (STAGED,)),
    "near_duplicate_clusters": Report(AUDIT, near_duplicates.resend_clusters),
    "calendar_coverage": Report(
        AUDIT, dimensions.calendar_coverage, (FACT, "dim_date")
    ),
    "amount_reconciliation": Report(AUDIT, audits.mismatched_amounts),
    "amount_mismatch_rate": Report(AUDIT, audits.mismatch_rates),
    "amount_gap_causes": Report(AUDIT, audits.gap_causes),
    "vendor_reporting_gaps": Report(AUDIT, trends.reporting_gaps),
    "daily_volume_anomalies": Report(AUDIT, trends.volume_anomalies),
    "monthly_distribution_drift": Report(AUDIT, trends.distribution_drift),
    "route_fare_outliers": Report(AUDIT, routes.fare_outliers),
    "trip_anomaly_scores": Report(AUDIT, anomalies.anomaly_scores),
    "trip_star_export": Report(MARTS, _build_star_export, (FACT, *DIMENSION_KEYS)),
    "monthly_kpi_growth": Report(ANALYTICS, trends.monthly_growth),
    "rolling_daily_kpis": Report(ANALYTICS, trends.rolling_totals),
    "rate_policy_history": Report(ANALYTICS, rate_policy.whole_history),
    "revenue_cube": Report(ANALYTICS, revenue.cube, (FACT, ZONES)),
    "payment_mix_and_tips": Report(
        ANALYTICS, revenue.payment_mix, (FACT, "dim_payment_type")
    ),
    "revenue_net_of_refunds": Report(ANALYTICS, revenue.net_of_refunds, (STAGED,)),
    "top_zones_by_borough": Report(ANALYTICS, geography.busiest_zones, (FACT, ZONES)),
    "borough_flow_matrix": Report(ANALYTICS, geography.borough_flows, (FACT, ZONES)),
    "zone_net_flow": Report(ANALYTICS, geography.net_flow),
    "weekend_hour_profile": Report(
        ANALYTICS, hours.weekend_profile, (FACT, "dim_date")
    ),
    "peak_concurrent_trips": Report(ANALYTICS, hours.peak_concurrency),
    "route_statistics": Report(ANALYTICS, routes.route_summary),
    "approx_fare_quantiles": Report(ANALYTICS, sketches.fare_quantiles),
    "approx_frequent_route_hours": Report(ANALYTICS, sketches.frequent_route_hours),
    "stratified_trip_sample": Report(ANALYTICS, sampling.trip_sample),
    "zone_flow_rank": Report(ANALYTICS, network.flow_rank),
    "cab_trip_chains": Report(ANALYTICS, chains.trip_chains),
    "zone_travel_times": Report(ANALYTICS, network.travel_times),
    "zone_service_areas": Report(ANALYTICS, service_areas.service_areas, (FACT, ZONES)),
}


def _train_trip_model(
    make_model: Callable[[], TripModel],
    warehouse: Warehouse,
    fact: DataFrame,
    cutoff: date,
) -> DataFrame:
    return train_and_score(
        warehouse, make_model(), *split_by_date(fact, cutoff), cutoff
    )


def _cluster_zones(warehouse: Warehouse, fact: DataFrame, cutoff: date) -> DataFrame:
    train_df, _ = split_by_date(fact, cutoff)
    clusters_df = zone_profiles.cluster_zones(warehouse, train_df)
    return warehouse.store(ANALYTICS, "zone_profile_clusters", clusters_df)


# Each trainer fits on trips before the cutoff date and saves the fitted model with its results.
TRAINERS: dict[str, Callable[[Warehouse, DataFrame, date], DataFrame]] = {
    "fare_model": partial(_train_trip_model, regressions.fare_regression),
    "duration_model": partial(_train_trip_model, regressions.duration_regression),
    "tip_model": partial(_train_trip_model, tipping.TipClassifier),
    "zone_demand_forecast": forecast.backtest_demand,
    "zone_profile_clusters": _cluster_zones,
}


def publish_report(warehouse: Warehouse, bronze: RawTable, name: str) -> DataFrame:
    """Recompute a report, overwrite its table and return the stored result."""
    report, raw_df = REPORTS[name], bronze.read()
    source_dfs = {BRONZE: raw_df, STAGED: stage_trips(raw_df)}
    input_dfs = (
        (
            source_dfs[table_name]
            if table_name in source_dfs
            else warehouse.table(MARTS, table_name).read()
        )
        for table_name in report.inputs
    )
    return warehouse.store(report.layer, name, report.compute(*input_dfs))


def train_model(warehouse: Warehouse, name: str, cutoff: date) -> DataFrame:
    """Train a model on the stored trips before `cutoff` and return its stored results."""
    return TRAINERS[name](warehouse, warehouse.fact().read(), cutoff)
