"""Bronze layer: an external Parquet table of raw trips, partitioned as `year=YYYY/month=MM`.

The schema is always explicit and never inferred, so schema drift in one file cannot change what
readers see, and partition values keep their zero padding.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flagfall import schemas
from flagfall.functions.periods import (
    Period,
    from_period_sql,
    in_periods_sql,
    periods_in,
)
from flagfall.operators.joins import estimate_size_bytes
from flagfall.session import create_local_df
from flagfall.sources import catalog, files

# Stores the evolved schema once columns are added to Bronze, so it survives loss of the catalog.
_SCHEMAS_DIR = "_schemas"


class RawTable:
    """A table or view of raw trips, registered in the catalog as `name`."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    def read(self) -> DataFrame:
        """Read all rows using the declared schema."""
        return self.spark.table(self.name)

    def is_present(self) -> bool:
        """Return whether the table contains at least one row."""
        return not self.read().isEmpty()


class Bronze(RawTable):
    """Raw trips under `location`, in monthly partitions that can be overwritten independently."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        super().__init__(spark, name)
        self.location = files.qualify_path(spark, location)
        files.make_folder(spark, self.location)
        catalog.register_table(
            spark, name, self.location, self.columns(), schemas.PARTITION_SCHEMA
        )
        self.register_partitions()

    def read(self) -> DataFrame:
        """Read all registered partitions using the declared schema."""
        # A partition path cannot represent an empty string, so that value reads back as null.
        return super().read().fillna("", [*schemas.PARTITION_SCHEMA])

    def read_stream(self) -> DataFrame:
        """Stream the rows of new files, skipping files that have already been overwritten."""
        reader = self.spark.readStream.schema(
            schemas.to_ddl(self.columns() | schemas.PARTITION_SCHEMA)
        )
        df = reader.option("ignoreMissingFiles", True).parquet(self.location)
        return df.fillna("", [*schemas.PARTITION_SCHEMA])

    def columns(self) -> dict[str, str]:
        """Return the declared column names and types, excluding partition columns."""
        _, evolved_schema = files.read_latest_version(
            self.spark, f"{self.location}/{_SCHEMAS_DIR}"
        )
        return evolved_schema or schemas.TRIP_FILE_SCHEMA

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add any new `columns` to the schema. They read as null in existing partitions."""
        existing_columns = self.read().columns
        new_columns = {
            name.lower(): dtype
            for name, dtype in columns.items()
            if name.lower() not in existing_columns
        }
        if new_columns:
            schemas_dir = f"{self.location}/{_SCHEMAS_DIR}"
            version, _ = files.read_latest_version(self.spark, schemas_dir)
            files.write_version(
                self.spark, schemas_dir, version + 1, self.columns() | new_columns
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({schemas.to_ddl(new_columns)})"
            )

    def register_partitions(self) -> None:
        """Register all partition folders in the catalog. Safe to call repeatedly."""
        self.spark.catalog.recoverPartitions(self.name)

    def promote(self, delivery: DataFrame) -> None:
        """Overwrite or add the partitions present in `delivery`, leaving all others untouched.

        Undeclared columns are dropped and missing columns are filled with null. Partitions are
        swapped only after all rows are written, so a failed job loses no data. Deliveries arrive
        grouped by month, so no shuffle is needed.
        """
        input_columns = {name.lower() for name in delivery.columns}
        select_exprs = (
            ("" if name in input_columns else f"CAST(NULL AS {dtype}) AS ")
            + schemas.quoted(name)
            for name, dtype in self.columns().items()
        )
        (
            delivery.selectExpr(*select_exprs, *schemas.PARTITION_SCHEMA)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*schemas.PARTITION_SCHEMA)
            .parquet(self.location)
        )
        self.register_partitions()

    def promote_empty_month(self, period: Period) -> None:
        """Overwrite or add an empty partition, which the dynamic overwrite in `promote` skips."""
        partition = catalog.partition_clause(
            dict(zip(schemas.PARTITION_SCHEMA, period, strict=True))
        )
        nulls = ", ".join("NULL" for _ in self.columns())
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {partition} SELECT {nulls} WHERE FALSE"
        )
        # The overwrite leaves no file, and a stream over Bronze only triggers on new files.
        partition_dir = "{}/year={}/month={}".format(self.location, *period)
        create_local_df(self.spark, [], self.columns()).write.mode("append").parquet(
            partition_dir
        )


def register_export(spark: SparkSession, name: str, location: str) -> RawTable:
    """Register Parquet files with `year` and `month` data columns as an external table."""
    catalog.register_table(
        spark, name, files.qualify_path(spark, location), schemas.BRONZE_SCHEMA
    )
    return RawTable(spark, name)


def preview_promotion(held: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the result of promoting `delivery`, without writing it. New columns are kept."""
    unchanged_df = held.filter(f"NOT {in_periods_sql(periods_in(delivery))}")
    return unchanged_df.unionByName(delivery, allowMissingColumns=True)


def register_preview_view(name: str, held: RawTable, delivery: RawTable) -> RawTable:
    """Register `preview_promotion` as a view, so that a trial build can run before promotion."""
    replaced_filter = in_periods_sql(periods_in(delivery.read()))
    query = f"SELECT * FROM {held.name} WHERE NOT {replaced_filter} UNION ALL TABLE {delivery.name}"
    catalog.create_or_alter_view(held.spark, name, query)
    return RawTable(held.spark, name)


def get_stored_bytes(raw_df: DataFrame) -> int:
    """Return the size in bytes of the files backing `raw_df`."""
    # Spark only lists a catalog table's files given a partition filter; this one matches all rows.
    return estimate_size_bytes(raw_df.filter(from_period_sql(("", ""))))
