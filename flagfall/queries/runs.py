"""End-to-end warehouse runs, including simulated crashes that verify recovery."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.dimensions import CODED_DIMENSIONS, DIMENSION_KEYS, calendar
from flagfall.plans.backfill import backfill_months
from flagfall.plans.build import build_warehouse, read_check_results, read_model_results
from flagfall.plans.fact_loads import load_incrementally
from flagfall.plans.quality import SKIPPED
from flagfall.plans.refresh import publish_lookups
from flagfall.plans.repair import repair_dimensions
from flagfall.queries.inputs import (
    register_raw_source,
    delivery,
    create_warehouse,
    read_raw_trips,
    load_initial_bronze,
    load_initial_fact,
)
from flagfall.sources.bronze import preview_promotion, register_preview_view
from flagfall.sources.dataset import read_lookups
from flagfall.sources.warehouse import AUDIT, MARTS, RAW


class SimulatedCrash(Exception):
    """Raised to abort a job immediately, simulating a node failure."""


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate all eleven models from scratch, and return the results for each.

    A model is `ok`, `warn` or `failed` based on its own checks, or `skipped` if an upstream model
    failed or was skipped. This keeps bad data from propagating to dashboards.
    """
    warehouse = create_warehouse(spark)
    bronze = register_raw_source(warehouse, data_dir)
    run = build_warehouse(warehouse, bronze, read_lookups(spark, data_dir))
    return read_model_results(warehouse, run.run_no)


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, promote a delivery and rebuild, returning each model's row count before and after.

    The second run loads the fact table from its watermark and overwrites the other models. If the
    new trips fail the fact checks they remain loaded, but the aggregates keep their last valid data.
    """
    warehouse = create_warehouse(spark)
    lookups = read_lookups(spark, data_dir)
    bronze = load_initial_bronze(warehouse, data_dir)
    first_run = build_warehouse(warehouse, bronze, lookups)
    bronze.promote(delivery(spark, data_dir))
    second_run = build_warehouse(warehouse, bronze, lookups)
    initial_counts_df = read_model_results(warehouse, first_run.run_no).select(
        "model", "row_count"
    )
    return (
        read_model_results(warehouse, second_run.run_no)
        .withColumnRenamed("row_count", "rows_after")
        .join(initial_counts_df.toDF("model", "rows_before"), "model")
        .select("model", "status", "rows_before", "rows_after", "violations")
    )


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh as if the delivery were promoted, and return all 27 check results.

    Failures do not block downstream models, so one run reports every issue in a delivery. The
    results and overall status are saved to the run log. Warnings do not fail the run.
    """
    warehouse = create_warehouse(spark)
    lookups = read_lookups(spark, data_dir)
    bronze = register_preview_view(
        warehouse.sql_name(RAW, "bronze_preview"),
        held=register_raw_source(warehouse, data_dir),
        delivery=register_raw_source(warehouse, data_dir, "refresh_trips"),
    )
    run = build_warehouse(
        warehouse, bronze, lookups, full_refresh=True, keep_going=True
    )
    return read_check_results(warehouse, run.run_no)


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a build after the fact table is written, rerun it twice, and report on both reruns.

    Attempts share only persisted state. Both reruns must match an uninterrupted build, and
    `new_fact_rows` must be 0: no trips are lost or duplicated, and no manual cleanup is needed.
    """
    warehouse = create_warehouse(spark)
    lookups = read_lookups(spark, data_dir)
    bronze = register_raw_source(warehouse, data_dir)
    fact = warehouse.fact()

    def crash_after_fact(model: str) -> None:
        if model == "fct_trips":
            raise SimulatedCrash

    def run_attempt(attempt_no: int) -> DataFrame:
        rows_before = fact.read().count() if fact.exists() else 0
        run = build_warehouse(warehouse, bronze, lookups)
        is_loaded_fact = (F.col("model") == "fct_trips") & (F.col("status") != SKIPPED)
        return read_model_results(warehouse, run.run_no).select(
            F.lit(attempt_no).alias("attempt"),
            "model",
            "status",
            "row_count",
            "violations",
            F.when(is_loaded_fact, F.col("row_count") - rows_before).alias(
                "new_fact_rows"
            ),
        )

    with suppress(SimulatedCrash):
        build_warehouse(warehouse, bronze, lookups, on_stored=crash_after_fact)
    return run_attempt(2).union(run_attempt(3))


def fct_trips_backfill(
    spark: SparkSession, data_dir: str, stop_at_load: int = 3
) -> DataFrame:
    """Backfill the fact table by month, crash between a load and its log entry, and resume.

    Returns the load log: one row per partition with its raw row count, its trip count, and the fact
    table's row count and watermark after the load. The log must match an uninterrupted run.
    """
    warehouse = create_warehouse(spark)
    bronze_df = read_raw_trips(spark, data_dir)
    fact = warehouse.fact()
    log_table = warehouse.table(AUDIT, "backfill_log")

    def crash_after_load(load_no: int, remaining_loads: int) -> None:
        if load_no == stop_at_load or not remaining_loads:
            raise SimulatedCrash

    with suppress(SimulatedCrash):
        backfill_months(bronze_df, fact, log_table, on_loaded=crash_after_load)
    return backfill_months(bronze_df, fact, log_table)


def dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery with unknown codes and add inferred dimension members to unblock the build.

    Returns one row per member of the four coded dimensions, with its `inferred` flag, the number of
    `trips` referencing it and their `first_pickup`. This helps prioritize which codes to label.
    """
    warehouse = create_warehouse(spark)
    publish_lookups(warehouse, read_lookups(spark, data_dir))
    warehouse.store(MARTS, "dim_date", calendar(spark))
    bronze_df = preview_promotion(
        read_raw_trips(spark, data_dir), delivery(spark, data_dir)
    )
    load_incrementally(load_initial_fact(warehouse, data_dir), bronze_df)
    usage_df = repair_dimensions(warehouse)

    def read_members(dimension: str) -> DataFrame:
        key = DIMENSION_KEYS[dimension]
        columns = (F.lit(dimension), key, key.replace("_id", "_name"), "inferred")
        return warehouse.table(MARTS, dimension).read().select(*columns)

    members_df = reduce(DataFrame.union, map(read_members, CODED_DIMENSIONS))
    members_df = members_df.toDF("dimension", "code", "label", "inferred")
    return members_df.join(usage_df, ["dimension", "code"], "left").fillna({"trips": 0})
