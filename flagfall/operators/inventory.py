"""Reconcile the bucket inventory with notifications and the listing of published files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions import object_keys as keys
from flagfall.functions.flags import first_matching_name
from flagfall.operators.notifications import parse_file_notifications

_HTTP_OK = 200


def filter_valid_landing_files(objects: DataFrame) -> DataFrame:
    """Return the objects that ingest would admit, with the path split into bucket and key."""
    path_parts = F.split("object_path", "/", 2)
    return objects.select(
        F.get(path_parts, 0).alias("bucket_name"),
        F.get(path_parts, 1).alias("object_key"),
        "size_bytes",
        "modified_at",
    ).filter(keys.is_monthly_file(F.col("object_key")) & (F.col("size_bytes") > 0))


def find_files_without_notification(
    objects: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the valid landing files that have no matching notification."""
    notified_df = (
        parse_file_notifications(messages)
        .select("bucket_name", "object_key")
        .distinct()
    )
    return filter_valid_landing_files(objects).join(
        notified_df, notified_df.columns, "left_anti"
    )


def find_files_to_fetch(listing: DataFrame, objects: DataFrame) -> DataFrame:
    """Return published files that are missing or stored at a different size.

    The expected size comes from the latest successful check of each file.
    """
    published_df = (
        _filter_successful_checks(listing)
        .groupBy("bucket_name", "file_name")
        .agg(
            F.max(F.struct("checked_at", "content_length"))["content_length"].alias(
                "remote_size"
            )
        )
    )
    stored_df = objects.select("object_path", F.col("size_bytes").alias("held_size"))
    expected_path = F.concat(
        "bucket_name", F.lit(f"/{keys.LANDING_PREFIX}"), "file_name"
    )
    reason = first_matching_name(
        {"missing": F.isnull("object_path")}, otherwise="size_differs"
    )
    return (
        published_df.join(stored_df, expected_path == F.col("object_path"), "left")
        .filter(~F.col("held_size").eqNullSafe(F.col("remote_size")))
        .select(
            "bucket_name",
            "file_name",
            reason.alias("reason"),
            "remote_size",
            "held_size",
        )
    )


def compute_feed_completeness(listing: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each bucket's range of months with a valid file, its missing months and its lag.

    `months_behind` compares the latest stored month with the latest published one. Files whose
    name does not contain a valid month are excluded.
    """
    key = F.col("object_key")
    month = F.col("month")
    is_stored = F.col("is_held")
    stored_df = filter_valid_landing_files(objects).select(
        "bucket_name", key, F.lit(True).alias("is_held")
    )
    published_df = _filter_successful_checks(listing).select(
        "bucket_name", F.concat(F.lit(keys.LANDING_PREFIX), "file_name"), F.lit(False)
    )
    first_day = F.concat_ws("-", *keys.file_period(key).values(), F.lit("01")).try_cast(
        "date"
    )
    expected_months = F.months_between("last_month", "first_month").cast("int") + 1
    return (
        stored_df.union(published_df)
        .withColumn("month", first_day)
        .filter(keys.is_monthly_file(key) & month.isNotNull())
        .groupBy("bucket_name")
        .agg(
            F.min(F.when(is_stored, month)).alias("first_month"),
            F.max(F.when(is_stored, month)).alias("last_month"),
            F.count_if(is_stored).alias("months_held"),
            F.max(month).alias("last_known_month"),
        )
        .select(
            "bucket_name",
            "first_month",
            "last_month",
            "months_held",
            (expected_months - F.col("months_held")).alias("months_missing"),
            F.months_between("last_known_month", "last_month")
            .cast("int")
            .alias("months_behind"),
        )
    )


def _filter_successful_checks(listing: DataFrame) -> DataFrame:
    return listing.filter(
        (F.col("http_status") == _HTTP_OK) & F.isnotnull("content_length")
    )
