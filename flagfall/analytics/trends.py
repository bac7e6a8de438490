"""Daily and monthly time series. Trips are first aggregated to one row per period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import month_start
from flagfall.functions.flags import first_matching_name
from flagfall.operators.marts import trip_and_revenue_measures
from flagfall.sources.scratch import materialize

ROLLING_DAYS = (7, 28)

HISTORY_WEEKS = 8
MIN_HISTORY_WEEKS = 4
LOW_VOLUME, HIGH_VOLUME = 0.5, 1.5

DRIFT_BIN_WIDTHS = {"trip_distance": 1, "fare_amount": 5, "trip_duration_min": 5}
DRIFT_BINS = 20
_PSEUDO_TRIPS_PER_BIN = 0.5


def compute_daily_totals(fact: DataFrame) -> DataFrame:
    """Return trips and revenue per `trip_date` from first to last pickup, zero-filling gaps."""
    daily = fact.groupBy(F.col("pickup_date").alias("trip_date")).agg(
        *trip_and_revenue_measures()
    )
    daily = materialize(daily, "daily")
    date_range = daily.agg(
        F.sequence(F.min("trip_date"), F.max("trip_date")).alias("days")
    )
    date_spine = date_range.select(F.explode("days").alias("trip_date"))
    return date_spine.join(daily, "trip_date", "left").fillna(0)


def rolling_totals(fact: DataFrame) -> DataFrame:
    """Return the gap-filled daily series with 7-day, 28-day and month-to-date totals."""
    day_offset = F.col("age")

    def rolling_sum(measure: str, days: int) -> Column:
        return F.sum(F.when(day_offset < days, F.col(measure)))

    measures = ("trips", "revenue")
    month_to_date_window = Window.partitionBy(month_start("trip_date")).orderBy(
        "trip_date"
    )
    # Explode each day into every rolling window that contains it to avoid a global sort.
    return (
        compute_daily_totals(fact)
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ROLLING_DAYS) - 1)))
        )
        .groupBy(F.date_add("trip_date", day_offset).alias("trip_date"))
        .agg(
            *(rolling_sum(name, 1).alias(name) for name in measures),
            *(
                rolling_sum(name, n).alias(f"{name}_{n}d")
                for n in ROLLING_DAYS
                for name in measures
            ),
        )
        .filter(F.isnotnull("trips"))
        .withColumn(
            "revenue_month_to_date", F.sum("revenue").over(month_to_date_window)
        )
    )


def volume_anomalies(fact: DataFrame) -> DataFrame:
    """Classify each day's trip count against the median for the same weekday in prior weeks."""
    history_window = (
        Window.partitionBy(F.weekday("trip_date"))
        .orderBy("trip_date")
        .rowsBetween(-HISTORY_WEEKS, -1)
    )
    trips = F.col("trips")
    baseline = F.col("baseline")
    has_history = F.count(trips).over(history_window) >= MIN_HISTORY_WEEKS
    verdict_conditions = {
        "unknown": baseline.isNull(),
        "low": trips < baseline * LOW_VOLUME,
        "high": trips > baseline * HIGH_VOLUME,
    }
    return (
        compute_daily_totals(fact)
        .select("trip_date", "trips")
        .withColumn(
            "baseline",
            F.when(has_history, F.percentile(trips, 0.5).over(history_window)),
        )
        .withColumn(
            "verdict", first_matching_name(verdict_conditions, otherwise="normal")
        )
    )


def reporting_gaps(fact: DataFrame) -> DataFrame:
    """Find date ranges in which a vendor reported no trips, bounded by two days with trips."""
    vendor_window = Window.partitionBy("vendor_id").orderBy("pickup_date")
    pickup_date = F.col("pickup_date")
    previous_date = F.lag("pickup_date").over(vendor_window)
    return (
        fact.filter(F.isnotnull("vendor_id"))
        .groupBy("vendor_id", "pickup_date")
        .count()
        .select(
            "vendor_id",
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub(pickup_date, 1).alias("gap_end"),
            (F.datediff(pickup_date, previous_date) - 1).alias("gap_days"),
            F.lag("count").over(vendor_window).alias("trips_before"),
            F.col("count").alias("trips_after"),
        )
        .filter(F.col("gap_days") > 0)
    )


def _with_monthly_lags(
    monthly: DataFrame, keys: Sequence[str], lags: Mapping[str, int]
) -> DataFrame:
    """Return each month's `figures` as `current`, plus one column per lag in calendar months."""
    lags = {"current": 0, **lags}
    lag = F.col("lag")
    return (
        monthly.withColumn("lag", F.explode(F.lit(list(lags.values()))))
        .groupBy(F.add_months("pickup_month", lag).alias("pickup_month"), *keys)
        .agg(
            *(
                F.max(F.when(lag == n, F.col("figures"))).alias(name)
                for name, n in lags.items()
            )
        )
        .filter(F.isnotnull("current"))
    )


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Return monthly trips and revenue with month-over-month and year-over-year ratios."""
    metrics = F.struct(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.count("*").cast("int").alias("active_days"),
    )
    monthly = (
        fact.groupBy("pickup_date")
        .agg(*trip_and_revenue_measures())
        .groupBy(month_start("pickup_date").alias("pickup_month"))
        .agg(metrics.alias("figures"))
    )
    lags = {"prior_month": 1, "prior_year": 12}
    ratios = (
        F.try_divide(f"current.{measure}", f"{lag_name}.{measure}").alias(
            f"{measure}_vs_{lag_name}"
        )
        for lag_name in lags
        for measure in ("trips", "revenue")
    )
    return _with_monthly_lags(monthly, (), lags).select(
        "pickup_month", "current.*", *ratios
    )


def distribution_drift(fact: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index of distance, fare and duration."""
    bins = (
        F.least(F.floor(F.col(measure) / width), F.lit(DRIFT_BINS - 1)).alias(measure)
        for measure, width in DRIFT_BIN_WIDTHS.items()
    )
    trip_count = F.col("count")
    histogram = (
        F.sum(F.when(F.col("bin") == b, trip_count).otherwise(0))
        for b in range(DRIFT_BINS)
    )
    metrics = F.struct(
        F.sum(trip_count).alias("trips"), F.array(*histogram).alias("histogram")
    )
    monthly = (
        fact.groupBy(month_start("pickup_date").alias("pickup_month"), *bins)
        .count()
        .unpivot(["pickup_month", "count"], list(DRIFT_BIN_WIDTHS), "measure", "bin")
        .groupBy("pickup_month", "measure")
        .agg(metrics.alias("figures"))
    )

    def smoothed_proportions(metrics_col: str) -> Column:
        total = F.col(f"{metrics_col}.trips") + _PSEUDO_TRIPS_PER_BIN * DRIFT_BINS
        return F.transform(
            f"{metrics_col}.histogram", lambda n: (n + _PSEUDO_TRIPS_PER_BIN) / total
        )

    psi_terms = F.zip_with(
        smoothed_proportions("current"),
        smoothed_proportions("previous"),
        lambda p, q: (p - q) * F.ln(p / q),
    )
    return (
        _with_monthly_lags(monthly, ["measure"], {"previous": 1})
        .filter(F.isnotnull("previous"))
        .select(
            "pickup_month",
            "measure",
            "current.trips",
            F.col("previous.trips").alias("previous_trips"),
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
                "drift"
            ),
        )
    )
