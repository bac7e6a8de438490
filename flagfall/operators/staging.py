"""The staging layer: give raw columns readable names without adding or dropping rows.

The projections are SQL strings because they also define the catalog's staging views.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from flagfall.functions.amounts import COMPONENTS
from flagfall.schemas import BRONZE_SCHEMA, quoted


def _parse_digits_sql(column: str, num_digits: int) -> str:
    """Return SQL that parses exactly `num_digits` ASCII digits as an integer, or else null."""
    # A cast allows a sign or whitespace only at the ends, so padding with zeros rejects both.
    parsed_sql = f"try_cast(concat('0', {column}, '0') AS int) DIV 10"
    return f"CASE WHEN octet_length({column}) = {num_digits} THEN int({parsed_sql}) END"


# Maps each staged column to its source expression in the raw table.
STAGED_TRIP_COLUMNS = {
    "vendor_id": "vendorid",
    "rate_code_id": "ratecodeid",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "payment_type_id": "payment_type",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "passenger_count": "passenger_count",
    "partition_year": _parse_digits_sql("year", 4),
    "partition_month": _parse_digits_sql("month", 2),
    "pickup_at": "tpep_pickup_datetime",
    "dropoff_at": "tpep_dropoff_datetime",
    **{name: name for name in ("trip_distance", *COMPONENTS, "total_amount")},
}
STAGED_ZONE_COLUMNS = {
    "zone_id": "locationid",
    "borough": "borough",
    "zone_name": "zone",
    "service_zone": "service_zone",
}


def build_select_list(
    column_mapping: Mapping[str, str], passthrough_columns: Iterable[str] = ()
) -> list[str]:
    """Return the SQL expressions of a staging model, followed by the raw passthrough columns."""
    return [f"{source} AS {name}" for name, source in column_mapping.items()] + list(
        map(quoted, passthrough_columns)
    )


def get_added_columns(bronze: DataFrame) -> list[str]:
    """Return the columns added to Bronze by schema evolution."""
    return [name for name in bronze.columns if name not in BRONZE_SCHEMA]


def stage_trips(bronze: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Stage Bronze rows, keeping `passthrough_columns` and any added by schema evolution."""
    return bronze.selectExpr(
        *build_select_list(
            STAGED_TRIP_COLUMNS, [*get_added_columns(bronze), *passthrough_columns]
        )
    )


def stage_zones(zones: DataFrame) -> DataFrame:
    """Stage the zone lookup table."""
    return zones.selectExpr(*build_select_list(STAGED_ZONE_COLUMNS))
