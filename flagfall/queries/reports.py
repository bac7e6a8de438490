"""Reports on demand, revenue and routes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.analytics import geography, hours, rate_policy, revenue, routes, trends
from flagfall.functions.identity import NATURAL_KEY
from flagfall.operators.dimensions import calendar
from flagfall.queries.inputs import (
    create_warehouse,
    read_staged_trips,
    trips,
    split_trips_at,
    read_zones,
)
from flagfall.sources.dataset import read_source
from flagfall.sources.scratch import materialize
from flagfall.sources.warehouse import ANALYTICS


def monthly_kpi_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in trips and revenue.

    Ratios compare calendar months, so they are null when the comparison month has no trips.
    `active_days` identifies incomplete months, whose metrics are not extrapolated.
    """
    return trends.monthly_growth(trips(spark, data_dir))


def rolling_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily series with 7-day, 28-day and month-to-date totals for trend charts.

    Days without trips are zero-filled so that windows span calendar days rather than observed days.
    """
    return trends.rolling_totals(trips(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose trip count is anomalous for that weekday.

    `baseline` is the median for the same weekday over the previous eight weeks. A day is `low`
    below 0.5x the baseline, `high` above 1.5x, and `unknown` with fewer than four weeks of
    history.
    """
    return trends.volume_anomalies(trips(spark, data_dir))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a vendor reported no trips, which may indicate incomplete files.

    Only gaps between two active days are included. The trip counts on those days help distinguish
    an outage at a high-volume vendor from normal inactivity at a low-volume one.
    """
    return trends.reporting_gaps(trips(spark, data_dir))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distance, fare and duration distributions.

    `drift` is the population stability index over 20 bins. It is 0 for identical distributions, and
    large after a change in pricing or units that validation rules would not detect.
    """
    return trends.distribution_drift(
        trips(spark, data_dir, "trip_distance", "fare_amount")
    )


def rate_policy_history(
    spark: SparkSession, data_dir: str, first_run_until: date = date(2024, 7, 1)
) -> DataFrame:
    """Maintain an SCD Type 2 history of the most common tax and surcharge for each rate code.

    Returns one row per code and period in which the most frequent daily pair was unchanged, so past
    trips can be checked against the policy then in effect. The history is built from the days before
    `first_run_until` and updated with the rest, which gives the same result as a single pass.
    """
    history_table = create_warehouse(spark).table(ANALYTICS, "rate_policy_history")
    for batch_df in split_trips_at(
        spark, data_dir, first_run_until, *rate_policy.POLICY_COLUMNS
    ):
        rate_policy.update_history(history_table, batch_df)
    return history_table.read().drop("last_seen")


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by month, borough, vendor and rate code, with all subtotals.

    `totalled` is a bitmask of the rolled-up dimensions, which distinguishes subtotals from actual
    null values. Dashboards can drill down without querying the fact table.
    """
    fact_df = trips(spark, data_dir, "rate_code_id", "fare_amount")
    return revenue.cube(fact_df, read_zones(spark, data_dir))


def payment_mix_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly payment mix and the tip rate for each payment type.

    `tip_rate` is total tips divided by total fares, over trips with a finite, non-negative tip.
    """
    fact_df = trips(spark, data_dir, "payment_type_id", "fare_amount", "tip_amount")
    return revenue.payment_mix(fact_df, read_source(spark, data_dir, "payment_types"))


def revenue_net_of_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gross, refunded and net revenue.

    A refund arrives as a copy of the trip with its total negated. Cleaning drops the refund but
    keeps the original trip, so the daily mart overstates revenue by the refunded amount.
    """
    return revenue.net_of_refunds(read_staged_trips(spark, data_dir))


def top_zones_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three busiest pickup zones per borough and month.

    Ties are broken by lowest zone ID. `borough_share` is the zone's share of its borough's trips.
    """
    return geography.busiest_zones(trips(spark, data_dir), read_zones(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a borough origin-destination matrix of trips, revenue and average distance.

    `origin_share` is each destination's share of the origin borough's trips. Zones missing from the
    lookup are grouped under a null borough, so no trips are dropped.
    """
    return geography.borough_flows(
        trips(spark, data_dir, "trip_distance"), read_zones(spark, data_dir)
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net flow per zone to identify cab surpluses and shortages.

    Returns 24 rows per zone, aggregated over all dates, with dropoffs, pickups, their difference,
    and its cumulative sum since midnight.
    """
    return geography.net_flow(trips(spark, data_dir))


def weekend_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly demand and traffic speed between weekdays and weekends.

    Trip counts are normalized by the number of calendar days of each type, as those numbers differ.
    `avg_mph` is total miles divided by total time, so very short trips do not skew it.
    """
    fact_df = trips(spark, data_dir, "trip_distance", "fare_amount")
    return hours.weekend_profile(fact_df, calendar(spark))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, a lower bound on fleet size.

    A trip that ends as another starts does not overlap it. Trips that cross midnight also count
    toward the next day. `peak_at` is the earliest time at which the peak is reached.
    """
    return hours.peak_concurrency(trips(spark, data_dir))


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, revenue, and median and p90 travel time for each zone-to-zone route.

    The medians and the 90th percentile are exact and discrete: each is an observed value, with no
    interpolation.
    """
    return routes.route_summary(trips(spark, data_dir, "trip_distance", "fare_amount"))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route, for billing review.

    A fare is `high` above twice the route's median and `low` below half of it. Routes with fewer
    than five trips are skipped.
    """
    fares_df = trips(spark, data_dir, "fare_amount").select(*NATURAL_KEY, "fare_amount")
    return routes.fare_outliers(materialize(fares_df, "trip-fares"))
