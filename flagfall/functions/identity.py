"""Natural and surrogate keys for trips, and the tie-break order used for deduplication."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.clock import TRIP_MICROS, epoch_micros
from flagfall.schemas import quoted

# The feed has no trip ID, so these columns form a composite key.
NATURAL_KEY = (
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "pickup_location_id",
    "dropoff_location_id",
    "total_amount",
)

# The natural key with the most selective column first, as Spark's sort prefix uses only that column.
SORT_KEY = ("pickup_at", *(name for name in NATURAL_KEY if name != "pickup_at"))

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")

# Columns that can differ between duplicates. Deduplication keeps the row that sorts first by them.
DETAIL_COLUMNS = (
    "payment_type_id",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

_KEY_PARTS = (
    "coalesce(string(vendor_id), '')",
    # Serializing timestamps as integers is much cheaper than formatting them.
    epoch_micros("pickup_at"),
    TRIP_MICROS,
    *ROUTE_KEY,
    # -0.0 and 0.0 are equal as keys but have different string representations.
    "abs(total_amount)",
)

# SQL for the surrogate key of a valid trip: 32 hex digits derived only from its natural key.
TRIP_KEY = f"md5(concat_ws('|', {', '.join(_KEY_PARTS)}))"


def nulls_last_struct(columns: Iterable[str]) -> Column:
    """Return a struct of the columns that sorts by each column in order, with nulls last."""
    fields = (f"isnull({name}), {name}" for name in map(quoted, columns))
    return F.expr(f"struct({', '.join(fields)})")
