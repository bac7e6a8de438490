"""Build the trip fact table from staged rows: validate, deduplicate and add derived columns."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import COMPONENTS
from flagfall.functions.clock import TRIP_SECONDS
from flagfall.functions.flags import concat_matching_names
from flagfall.functions.identity import (
    DETAIL_COLUMNS,
    SORT_KEY,
    TRIP_KEY,
    nulls_last_struct,
)
from flagfall.functions.validity import is_valid, passes_all_rules, rule_failures
from flagfall.operators.staging import STAGED_TRIP_COLUMNS
from flagfall.schemas import quoted

# Fact table columns: primary key, dimension foreign keys, descriptive attributes and measures.
FACT_COLUMNS = (
    "trip_key",
    "pickup_date",
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "pickup_at",
    "dropoff_at",
    "pickup_hour",
    "pickup_dow",
    "passenger_count",
    "trip_duration_min",
    "trip_distance",
    *COMPONENTS,
    "total_amount",
)

# Fact columns derived from a trip's natural key. In `pickup_dow`, Monday is 1.
DERIVED_COLUMNS = {
    "trip_key": TRIP_KEY,
    "pickup_date": "date(pickup_at)",
    "pickup_hour": "hour(pickup_at)",
    "pickup_dow": "weekday(pickup_at) + 1",
    "trip_duration_min": f"{TRIP_SECONDS} DIV 60",
}


def filter_valid_trips(staged: DataFrame) -> DataFrame:
    """Return the rows that pass every validation rule, including duplicates."""
    return staged.filter(passes_all_rules())


def rejected_rows(staged: DataFrame) -> DataFrame:
    """Return exactly the rows that `filter_valid_trips` drops, each with its `failed_rules`."""
    return staged.filter(~is_valid()).withColumn(
        "failed_rules", concat_matching_names(rule_failures())
    )


def repartition_late_rows_by_pickup(staged: DataFrame) -> DataFrame:
    """Return late-arriving rows reassigned to their pickup month partition, with `months_late`."""
    pickup_partition = {
        "partition_year": F.year("pickup_at"),
        "partition_month": F.month("pickup_at"),
    }
    year_diff, month_diff = (
        F.col(name).cast("bigint") - value for name, value in pickup_partition.items()
    )
    months_late = year_diff * 12 + month_diff
    is_late = F.col("partition_month").between(1, 12) & (months_late > 0)
    return staged.filter(is_late).withColumns(
        {"months_late": months_late, **pickup_partition}
    )


def _key_hash() -> Column:
    return F.xxhash64(F.struct(*SORT_KEY))


def find_duplicate_key_hashes(valid_trips: DataFrame) -> DataFrame:
    """Return the natural key hashes that occur in more than one row. Only hashes are shuffled."""
    hash_counts = valid_trips.groupBy(_key_hash().alias("_key_hash")).count()
    return hash_counts.filter("count > 1").drop("count")


def deduplicate(
    valid_trips: DataFrame, tie_break: Sequence[str], repeated: DataFrame | None = None
) -> DataFrame:
    """Return one row per natural key, with the `tie_break` columns of the row that sorts first.

    Partial aggregation drops duplicates before the shuffle, so even a heavily skewed key
    contributes only one row per input task. `repeated` is the optional output of
    `find_duplicate_key_hashes` and must be small enough to broadcast. If given, only rows with
    those hashes are sorted and shuffled, since the rest are already unique.
    """
    if repeated is not None:
        join_args = F.broadcast(repeated), _key_hash() == F.col("_key_hash")
        unique_trips = valid_trips.join(*join_args, "left_anti").select(
            *SORT_KEY, *map(quoted, tie_break)
        )
        # Add zero to normalize -0.0 to 0.0, as groupBy does for grouping keys.
        unique_trips = unique_trips.withColumn(
            "total_amount", F.col("total_amount") + 0
        )
        return deduplicate(
            valid_trips.join(*join_args, "left_semi"), tie_break
        ).unionByName(unique_trips)
    if not tie_break:
        return valid_trips.selectExpr(*SORT_KEY).distinct()
    deduplicated = valid_trips.groupBy(*SORT_KEY).agg(
        F.min(nulls_last_struct(tie_break)).alias("best")
    )
    return deduplicated.selectExpr(
        *SORT_KEY, *(f"best.{quoted(name)}" for name in tie_break)
    )


def get_tie_break_columns(
    staged: DataFrame, detail_columns: Collection[str] | None = None
) -> list[str]:
    """Return the columns that rank duplicates. Those added by Bronze schema evolution come last.

    If `detail_columns` is given, the list is truncated after the last of them, because later
    columns cannot affect their values.
    """
    columns = [
        *DETAIL_COLUMNS,
        *(name for name in staged.columns if name not in STAGED_TRIP_COLUMNS),
    ]
    if detail_columns is None:
        return columns
    return columns[
        : max((columns.index(name) + 1 for name in detail_columns), default=0)
    ]


def to_fact_schema(trips: DataFrame) -> DataFrame:
    """Add the trip key and time columns to deduplicated trips, in fact table column order."""
    input_columns = {name: quoted(name) for name in trips.columns}
    select_exprs = input_columns | {
        name: f"{expr} AS {name}" for name, expr in DERIVED_COLUMNS.items()
    }
    column_order = dict.fromkeys([*FACT_COLUMNS, *input_columns])
    return trips.selectExpr(
        *(select_exprs[name] for name in column_order if name in select_exprs)
    )


def build_trip_fact(
    staged: DataFrame,
    detail_columns: Collection[str] | None = None,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Build the trip fact table from staged rows, with one row per valid trip.

    A report that needs only a few of the `DETAIL_COLUMNS` can list them in `detail_columns`, so
    that unneeded columns are neither read nor shuffled. For `repeated`, see `deduplicate`.
    """
    return to_fact_schema(
        deduplicate(
            filter_valid_trips(staged),
            get_tie_break_columns(staged, detail_columns),
            repeated,
        )
    )
