"""The eleven rules that a staged row must pass to count as a trip."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.clock import TRIP_SECONDS

# The limits of a plausible trip, all inclusive.
MAX_TRIP_SECONDS = 21600
MAX_TRIP_MILES = 100
MAX_PASSENGERS = 8
MAX_ZONE_ID = 265

# In reporting order. A null condition is a failure. NaN sorts above all numbers, so it needs a
# word of its own only against a lower limit.
RULES = {
    "time_order": "pickup_at < dropoff_at",
    "max_duration": f"{TRIP_SECONDS} <= {MAX_TRIP_SECONDS}",
    "positive_distance": "trip_distance > 0 AND NOT isnan(trip_distance)",
    "max_distance": f"trip_distance <= {MAX_TRIP_MILES}",
    "fare": "fare_amount >= 0 AND NOT isnan(fare_amount)",
    "total": "total_amount >= 0 AND NOT isnan(total_amount)",
    "passengers": f"coalesce(passenger_count, 1) BETWEEN 1 AND {MAX_PASSENGERS}",
    "pickup_zone": f"pickup_location_id BETWEEN 1 AND {MAX_ZONE_ID}",
    "dropoff_zone": f"dropoff_location_id BETWEEN 1 AND {MAX_ZONE_ID}",
    "period_year": "year(pickup_at) = partition_year",
    "period_month": "month(pickup_at) = partition_month",
}
PERIOD_RULES = ("period_year", "period_month")


def passes_all_rules() -> Column:
    """The bare conjunction, whose simple terms reach the Parquet scan. May be null."""
    return F.expr(" AND ".join(f"({condition})" for condition in RULES.values()))


def is_valid() -> Column:
    """Whether a row passes every rule. Never null."""
    return passes_all_rules().eqNullSafe(True)


def rule_failures() -> dict[str, Column]:
    """Whether a row fails each rule, by name. Never null."""
    return {
        name: F.expr(f"({condition}) IS NOT TRUE") for name, condition in RULES.items()
    }
