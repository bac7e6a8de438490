"""Audit reports on rows dropped by cleaning and on quality issues in the remaining trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import (
    COMPONENTS,
    amount_gap,
    component_sum,
    is_mismatched,
)
from flagfall.functions.clock import month_label, month_start
from flagfall.functions.flags import any_of, first_matching_name
from flagfall.functions.identity import DETAIL_COLUMNS, NATURAL_KEY
from flagfall.functions.numbers import is_number
from flagfall.functions.validity import PERIOD_RULES, is_valid, rule_failures
from flagfall.operators.checks import is_orphan
from flagfall.operators.cleaning import filter_valid_trips
from flagfall.operators.dimensions import DIMENSION_KEYS, FOREIGN_KEYS
from flagfall.operators.staging import stage_trips
from flagfall.schemas import PARTITION_SCHEMA

# An amount gap is attributed to a component if the two differ by less than half a cent.
_CAUSE_TOLERANCE = 0.005


def retention(bronze: DataFrame) -> DataFrame:
    """Count the rejected, duplicate and retained rows per partition in a single scan."""
    row_count, valid = F.col("count"), F.col("valid")
    # Null out the key of rejected rows so partial aggregation collapses them before the shuffle.
    key_columns = [F.when(valid, F.col(name)).alias(name) for name in NATURAL_KEY]
    return (
        stage_trips(bronze, *PARTITION_SCHEMA)
        .withColumn("valid", is_valid())
        .groupBy(*PARTITION_SCHEMA, "valid", *key_columns)
        .count()
        .groupBy(*PARTITION_SCHEMA)
        .agg(
            F.sum(row_count).alias("bronze_rows"),
            F.sum(F.when(valid, 0).otherwise(row_count)).alias("rejected_rows"),
            F.sum(F.when(valid, row_count - 1).otherwise(0)).alias("duplicate_rows"),
            F.count_if(valid).alias("fact_rows"),
        )
        .withColumn("retention", F.col("fact_rows") / F.col("bronze_rows"))
    )


def rule_rejections(bronze: DataFrame) -> DataFrame:
    """Count, per partition and rule, the rows that fail the rule and those that fail no other."""
    failures = rule_failures()
    failed_bits = sum(
        fails.cast("int") * (1 << bit) for bit, fails in enumerate(failures.values())
    )
    failed_count = F.getbit("failed_bits", "bit") * F.col("count")
    is_sole_cause = F.bit_count("failed_bits") == 1
    return (
        stage_trips(bronze, *PARTITION_SCHEMA)
        .groupBy(*PARTITION_SCHEMA, failed_bits.alias("failed_bits"))
        .count()
        .select("*", F.posexplode(F.lit(list(failures))).alias("bit", "rule_name"))
        .groupBy(*PARTITION_SCHEMA, "rule_name")
        .agg(
            F.sum(failed_count).alias("failed_rows"),
            F.sum(F.when(is_sole_cause, failed_count).otherwise(0)).alias(
                "sole_cause_rows"
            ),
        )
    )


def out_of_period(bronze: DataFrame) -> DataFrame:
    """Summarize each partition's late-arriving and misdated rows by pickup month."""
    failures = rule_failures()
    is_out_of_period = any_of(failures[name] for name in PERIOD_RULES)
    fails_other_rule = any_of(
        fails for name, fails in failures.items() if name not in PERIOD_RULES
    )
    return (
        stage_trips(bronze, *PARTITION_SCHEMA)
        .filter(F.isnotnull("pickup_at") & is_out_of_period)
        .groupBy(*PARTITION_SCHEMA, month_start("pickup_at").alias("pickup_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~fails_other_rule).alias("otherwise_valid"),
            F.min("pickup_at").alias("first_pickup"),
            F.max("pickup_at").alias("last_pickup"),
        )
    )


def vendor_quality(bronze: DataFrame) -> DataFrame:
    """Compute reject and mismatch rates per partition and vendor. Supports streaming input."""
    failures, valid = rule_failures(), F.col("valid")
    total_count = F.col("rows_seen")
    rejected_count = F.col("rejected_rows")
    return (
        stage_trips(bronze, *PARTITION_SCHEMA)
        .withColumn("valid", is_valid())
        .groupBy(*PARTITION_SCHEMA, "vendor_id")
        .agg(
            F.count("*").alias("rows_seen"),
            F.count_if(~valid).alias("rejected_rows"),
            F.count_if(any_of(failures[name] for name in PERIOD_RULES)).alias(
                "out_of_period_rows"
            ),
            F.count_if(valid & is_mismatched()).alias("mismatched_rows"),
        )
        .withColumn("reject_rate", rejected_count / total_count)
        .withColumn(
            "mismatch_rate",
            F.try_divide("mismatched_rows", total_count - rejected_count),
        )
    )


def duplicate_groups(staged: DataFrame) -> DataFrame:
    """Return duplicated valid trips with their number of `copies` and of distinct `versions`."""
    return (
        filter_valid_trips(staged)
        .groupBy(*NATURAL_KEY, *DETAIL_COLUMNS)
        .count()
        .groupBy(*NATURAL_KEY)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        .filter(F.col("copies") > 1)
    )


def find_orphaned_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per trip and foreign key missing from its dimension, in a single scan."""
    orphan_columns = {
        f"missing_{column}": F.when(
            is_orphan(column, dimensions[parent], DIMENSION_KEYS[parent]),
            F.col(column).cast("string"),
        )
        for column, parent in FOREIGN_KEYS.items()
    }
    return (
        fact.withColumns(orphan_columns)
        .unpivot(
            list(NATURAL_KEY), list(orphan_columns), "column_name", "missing_value"
        )
        .filter(F.isnotnull("missing_value"))
        .withColumn("column_name", F.replace("column_name", F.lit("missing_")))
    )


def mismatched_amounts(fact: DataFrame) -> DataFrame:
    """Return trips whose total differs from the sum of its components by more than a cent."""
    return fact.filter(is_mismatched()).select(
        "trip_key",
        *NATURAL_KEY,
        F.round(component_sum(), 2).alias("computed_total"),
        F.abs(amount_gap()).alias("diff"),
    )


def mismatch_rates(fact: DataFrame) -> DataFrame:
    """Compute the share of trips with mismatched amounts, per month and overall (period `all`)."""
    counts = {
        "trips": F.count("*"),
        "mismatched": F.count_if(is_mismatched()),
        "unchecked": F.count_if(any_of(~is_number(name) for name in COMPONENTS)),
    }
    return (
        fact.groupBy("pickup_date")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn(
            "period", F.explode(F.array(month_label("pickup_date"), F.lit("all")))
        )
        .groupBy("period")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("mismatch_rate", F.col("mismatched") / F.col("trips"))
    )


def gap_causes(fact: DataFrame) -> DataFrame:
    """Summarize mismatched totals by vendor and by the component they omit."""
    candidates = {
        "congestion_surcharge": F.col("congestion_surcharge"),
        "airport_fee": F.col("airport_fee"),
        "both_surcharges": F.col("congestion_surcharge") + F.col("airport_fee"),
        "tip_amount": F.col("tip_amount"),
        "tolls_amount": F.col("tolls_amount"),
        "mta_tax": F.col("mta_tax"),
    }
    gap = F.col("gap")
    matches_gap = {
        name: F.abs(value - gap) < _CAUSE_TOLERANCE
        for name, value in candidates.items()
    }
    return (
        fact.filter(is_mismatched())
        .withColumn("gap", amount_gap())
        .groupBy(
            "vendor_id",
            first_matching_name(matches_gap, otherwise="other").alias("cause"),
        )
        .agg(F.count("*").alias("trips"), F.sum(F.abs(gap)).alias("total_gap"))
    )
