"""CLI subcommand handlers. Each handler's docstring is also its help text.

A handler returns an exit code, or None on success.
"""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from flagfall import schemas
from flagfall.functions.periods import in_periods_sql
from flagfall.operators.checks import PASS
from flagfall.operators.conform import conform_to_schema
from flagfall.plans import admission, fact_loads, models, refresh, reports
from flagfall.plans.backfill import backfill_months, load_uploads_sequentially
from flagfall.plans.build import build_warehouse, check_warehouse, read_model_results
from flagfall.plans.ingest import ingest_landing, get_ingest_log_table
from flagfall.plans.quality import verdict
from flagfall.plans.repair import repair_dimensions
from flagfall.queries import get_named_queries
from flagfall.session import configure_shuffle_partitions
from flagfall.sources.bronze import Bronze, get_stored_bytes
from flagfall.sources.files import get_total_bytes
from flagfall.sources.landing import get_journal_location, list_uploads
from flagfall.sources.seeds import read_seeds
from flagfall.sources.warehouse import AUDIT, MARTS, Warehouse
from flagfall.streaming import trips, uploads
from flagfall.streaming.runner import StreamConfig, read_folder_stream

# Raw trip streams by name: (function that starts the query, function that returns its sink tables).
TRIP_STREAMS = {
    "fact": (trips.maintain_fact, lambda warehouse: [warehouse.fact()]),
    "daily-kpis": (
        trips.maintain_daily_kpis,
        lambda warehouse: [warehouse.fact(), warehouse.table(MARTS, "agg_daily_kpis")],
    ),
    "demand": (
        trips.maintain_hourly_demand,
        lambda warehouse: [warehouse.fact(), trips.get_hourly_demand_table(warehouse)],
    ),
    "quality": (
        trips.monitor_quality,
        lambda warehouse: [trips.get_quality_metrics_table(warehouse)],
    ),
}


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Promote new uploads from the landing folder to Bronze."""
    warehouse, bronze = _open_warehouse(spark, options)
    log_entries = ingest_landing(
        options.landing, bronze, get_ingest_log_table(warehouse)
    )
    log_entries.groupBy("outcome").count().show(truncate=False)


def load(spark: SparkSession, options: Namespace) -> None:
    """Promote new uploads one at a time, loading the fact table and logging what each added."""
    warehouse, bronze = _open_warehouse(spark, options)
    landing_uploads = list_uploads(spark, options.landing)
    log_table = warehouse.table(AUDIT, "upload_load_log")
    _show_loads(
        load_uploads_sequentially(landing_uploads, bronze, warehouse.fact(), log_table)
    )


def promote(spark: SparkSession, options: Namespace) -> None:
    """Overwrite or add Bronze partitions from a delivery with year and month string columns."""
    _, bronze = _open_warehouse(spark, options)
    delivery_df = spark.read.parquet(options.delivery)
    if not set(delivery_df.dtypes) >= schemas.PARTITION_SCHEMA.items():
        raise ValueError(f"{options.delivery} must have year and month as text columns")
    if options.add_columns:
        bronze.add_columns(dict(delivery_df.dtypes))
    bronze.promote(
        conform_to_schema(delivery_df, bronze.columns() | schemas.PARTITION_SCHEMA)
    )


def admit(spark: SparkSession, options: Namespace) -> None:
    """Validate upload notifications and register the corresponding monthly partitions."""
    warehouse = Warehouse(spark, options.warehouse, options.target)
    configure_shuffle_partitions(
        spark,
        sum(
            get_total_bytes(spark, path) for path in (options.messages, options.objects)
        ),
    )
    objects_df = spark.read.schema(
        schemas.to_ddl(schemas.BUCKET_OBJECTS_SCHEMA)
    ).parquet(options.objects)
    messages_df = read_folder_stream(
        spark, options.messages, schemas.NOTIFICATIONS_SCHEMA
    )
    decision_log = admission.get_decision_log_table(warehouse)
    counts_table = admission.get_daily_counts_table(warehouse)
    stream_config = StreamConfig(_checkpoint_path(warehouse, "admissions"))
    uploads.count_admissions(
        messages_df, objects_df, decision_log, counts_table, stream_config
    ).awaitTermination()
    if decision_log.exists():
        catalog = admission.get_partition_catalog_table(warehouse)
        admission.register_partitions(catalog, decision_log.read(), objects_df)


def seed(spark: SparkSession, options: Namespace) -> None:
    """Load the CSV lookups and overwrite the four dimension tables derived from them."""
    warehouse = Warehouse(spark, options.warehouse, options.target)
    refresh.publish_lookups(warehouse, read_seeds(spark, options.seeds))


def build(spark: SparkSession, options: Namespace) -> int:
    """Build or update the staging, dimension, fact and aggregate models, checking each."""
    warehouse, bronze = _open_warehouse(spark, options)
    outcome = build_warehouse(
        warehouse,
        bronze,
        read_seeds(spark, options.seeds),
        full_refresh=options.full_refresh,
        keep_going=options.keep_going,
        calendar_days=tuple(options.calendar),
    )
    read_model_results(warehouse, outcome.run_no).show(truncate=False)
    return int(outcome.verdict != PASS)


def run(spark: SparkSession, options: Namespace) -> int:
    """Ingest new uploads, then build the warehouse."""
    ingest(spark, options)
    return build(spark, options)


def check(spark: SparkSession, options: Namespace) -> int:
    """Run data quality checks on stored models, saving each check's failing rows to an audit table."""
    outcomes = check_warehouse(*_open_warehouse(spark, options))
    for outcome in outcomes:
        print(f"{outcome.model}: {outcome.status}")
        for result in outcome.results:
            print(
                f"  {result.check_name} on {result.column_name}: {result.violations} violations"
            )
    return int(verdict(outcomes) != PASS)


def repair(spark: SparkSession, options: Namespace) -> None:
    """Add placeholder dimension rows for unmatched fact keys; rebuild aggregates if that helps."""
    warehouse, _ = _open_warehouse(spark, options)
    repair_dimensions(warehouse)
    refresh.get_check_log_table(warehouse).read().orderBy(
        "entry_no", ascending=False
    ).show(truncate=False)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the fact table month by month, skipping months completed by a previous run."""
    warehouse, bronze = _open_warehouse(spark, options)
    log_table = warehouse.table(AUDIT, "backfill_log")
    _show_loads(
        backfill_months(
            bronze.read(), warehouse.fact(), log_table, options.first, options.last
        )
    )


def reload(spark: SparkSession, options: Namespace) -> None:
    """Load late or corrected months into the fact table, ignoring its high-water mark."""
    warehouse, bronze = _open_warehouse(spark, options)
    raw_df = bronze.read().filter(in_periods_sql(options.months))
    if options.keep_withdrawn:
        fact_loads.merge_delivery(warehouse.fact(), raw_df)
    else:
        fact_loads.restate_months(warehouse.fact(), raw_df, options.months)
    if options.late or options.months_late:
        fact_loads.recover_late_trips(warehouse.fact(), raw_df, options.months_late)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query over a landing folder's journal, Bronze, or a folder of raw trips."""
    warehouse = Warehouse(spark, options.warehouse, options.target)
    configure_shuffle_partitions(spark, get_total_bytes(spark, options.source))
    checkpoint = _checkpoint_path(warehouse, options.name)
    stream_config = StreamConfig(checkpoint, options.every, options.state_partitions)
    if options.name == "uploads":
        journal_df = read_folder_stream(
            spark, get_journal_location(options.source), schemas.UPLOADS_SCHEMA
        )
        bronze = warehouse.bronze(options.bronze)
        log_table = get_ingest_log_table(warehouse)
        uploads.ingest_uploads(
            journal_df, bronze, log_table, stream_config
        ).awaitTermination()
    elif options.name == "marts":
        bronze = warehouse.bronze(options.source)
        trips.start_bronze_stream(bronze, warehouse, stream_config).awaitTermination()
    else:
        start_query, get_sink_tables = TRIP_STREAMS[options.name]
        raw_df = read_folder_stream(
            spark, options.source, schemas.BRONZE_SCHEMA, options.batch_bytes
        )
        start_query(
            raw_df, *get_sink_tables(warehouse), stream_config
        ).awaitTermination()


def report(spark: SparkSession, options: Namespace) -> None:
    """Compute reports from the warehouse tables and save each under its name."""
    warehouse, bronze = _open_warehouse(spark, options)
    for name in options.names:
        reports.publish_report(warehouse, bronze, name).show(truncate=False)


def train(spark: SparkSession, options: Namespace) -> None:
    """Train a model on the stored trips before a cutoff date and save it with its results."""
    warehouse, _ = _open_warehouse(spark, options)
    reports.train_model(warehouse, options.name, options.before).show(truncate=False)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement over the warehouse."""
    models.register_warehouse_tables(*_open_warehouse(spark, options))
    _write_or_show(spark.sql(options.statement), options.out)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a data folder."""
    configure_shuffle_partitions(spark, get_total_bytes(spark, options.data))
    _write_or_show(get_named_queries()[options.name](spark, options.data), options.out)


def tidy(spark: SparkSession, options: Namespace) -> None:
    """Compact the tables partitioned by month and print the folders no longer in use."""
    for table in Warehouse(spark, options.warehouse, options.target).stored_tables():
        if table.month_of:
            table.compact()
        for folder in table.unused_folders():
            print(folder)


def _open_warehouse(
    spark: SparkSession, options: Namespace
) -> tuple[Warehouse, Bronze]:
    """Return the warehouse and its Bronze layer, sizing shuffle partitions to the Bronze data."""
    warehouse = Warehouse(spark, options.warehouse, options.target)
    bronze = warehouse.bronze(options.bronze)
    configure_shuffle_partitions(spark, get_stored_bytes(bronze.read()))
    return warehouse, bronze


def _checkpoint_path(warehouse: Warehouse, stream_name: str) -> str:
    return warehouse.folder(AUDIT, f"streams/{stream_name}")


def _show_loads(log_df: DataFrame) -> None:
    log_df.orderBy("load_no", ascending=False).show(truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
