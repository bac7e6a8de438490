"""Conform files with schema drift to the declared schema, and report the drift."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from flagfall.functions.flags import concat_matching_names, first_matching_name
from flagfall.functions.numbers import lossless_int_cast_sql
from flagfall.schemas import INTEGER_COLUMNS, TRIP_FILE_SCHEMA, quoted


def _cast_to_declared_sql(source_field: StructField | None, declared_type: str) -> str:
    """Return the SQL expression that casts a source column to its declared type."""
    if source_field is None:
        return f"CAST(NULL AS {declared_type})"
    column_sql = quoted(source_field.name)
    if declared_type in ("int", "bigint"):
        return lossless_int_cast_sql(column_sql, source_field.dataType, declared_type)
    if declared_type == "timestamp_ntz" and isinstance(
        source_field.dataType, TimestampType
    ):
        # Writers without a timezone-naive type store wall-clock times as if they were UTC.
        return f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({column_sql})"
    return f"try_cast({column_sql} AS {declared_type})"


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in `schema`, matching names case-insensitively.

    Missing columns and values that do not fit the declared type become null.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    return df.selectExpr(
        *(
            f"{_cast_to_declared_sql(source_fields.get(name), declared_type)} AS {quoted(name)}"
            for name, declared_type in schema.items()
        )
    )


def _integer_casts(df: DataFrame) -> dict[str, Column]:
    return {
        name: F.expr(_cast_to_declared_sql(df.schema[name], TRIP_FILE_SCHEMA[name]))
        for name in INTEGER_COLUMNS
    }


def _cast_failure_flags(df: DataFrame) -> dict[str, Column]:
    return {
        name: F.isnotnull(name) & F.isnull(value)
        for name, value in _integer_casts(df).items()
    }


def cast_integer_columns(df: DataFrame) -> DataFrame:
    """Cast the integer columns in place, and list those whose cast failed in `unfit_columns`."""
    flagged_df = df.withColumn(
        "unfit_columns", concat_matching_names(_cast_failure_flags(df))
    )
    return flagged_df.withColumns(_integer_casts(df))


def _match_columns(uploads: DataFrame) -> DataFrame:
    """Match each declared column to the first file column of that name; keep unmatched columns."""
    declared_types = F.create_map(
        *(
            F.lit(x)
            for name, dtype in TRIP_FILE_SCHEMA.items()
            for x in (name, dtype.removesuffix("_ntz"))
        )
    )
    names = F.col("names")

    def file_column_entry(file_column: Column, index: Column) -> Column:
        name = names[index]
        is_match = name.isin(*TRIP_FILE_SCHEMA) & (
            F.array_position(names, name) == index + 1
        )
        return F.struct(
            F.when(is_match, name).alias("declared_name"), file_column.alias("found")
        )

    def missing_column_entry(name: Column) -> Column:
        return F.struct(name.alias("declared_name"), F.lit(None).alias("found"))

    def ascii_lower(file_column: Column) -> Column:
        return F.translate(
            file_column["column_name"], string.ascii_uppercase, string.ascii_lowercase
        )

    column_pairs = F.concat(
        F.transform("file_columns", file_column_entry),
        F.transform(
            F.array_except(F.map_keys(declared_types), names), missing_column_entry
        ),
    )
    return (
        uploads.withColumn("names", F.transform("file_columns", ascii_lower))
        .select("upload_id", F.inline(column_pairs))
        .select(
            "upload_id",
            "declared_name",
            declared_types[F.col("declared_name")].alias("declared_type"),
            F.col("found.column_name").alias("found_name"),
            F.col("found.column_type").alias("found_type"),
        )
    )


def detect_schema_drift(uploads: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Return one row per upload column that is missing, extra, or differs in type or case.

    `uploads` holds each file's schema in `file_columns`. For a type mismatch, `unfit_values`
    counts the values in `upload_rows` that would fail the cast.
    """
    finding = first_matching_name(
        {
            "extra": F.isnull("declared_name"),
            "missing": F.isnull("found_name"),
            "type_differs": ~F.col("found_type").eqNullSafe(F.col("declared_type")),
            "case_differs": F.col("found_name") != F.col("declared_name"),
        }
    )
    cast_failures_df = (
        upload_rows.groupBy("upload_id")
        .agg(
            *(
                F.count_if(failed).alias(name)
                for name, failed in _cast_failure_flags(upload_rows).items()
            )
        )
        .unpivot("upload_id", list(INTEGER_COLUMNS), "declared_name", "lost")
    )
    failure_count = F.when(F.col("finding") == "type_differs", F.zeroifnull("lost"))
    return (
        _match_columns(uploads)
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
        .join(cast_failures_df, ["upload_id", "declared_name"], "left")
        .select(
            "upload_id",
            "finding",
            "declared_name",
            "declared_type",
            "found_name",
            "found_type",
            failure_count.alias("unfit_values"),
        )
    )
