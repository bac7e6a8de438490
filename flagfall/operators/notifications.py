"""Derive ingest decisions from object-store notifications, which may be duplicated or malformed."""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions import object_keys as keys

_RECORD_SCHEMA = "s3 struct<bucket: struct<name: string>, object: struct<key: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_records(element_type: str) -> Column:
    """Parse the `Records` array of a message body; null if the JSON is invalid or lacks one."""
    # The parser ignores trailing content after the first value. Wrapping the body in an array
    # forces it to continue, and the sentinel is the second element only if the body is exactly one
    # complete value. The sentinel is random so that a body cannot spoof it.
    sentinel = token_hex(16)
    wrapped_body = F.concat(F.lit("["), "body", F.lit(f',{{"end":"{sentinel}"}}]'))
    schema = f"array<struct<Records: array<{element_type}>, end: string>>"
    well_formed = F.filter(
        F.array(F.from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)),
        lambda values: F.get(values, 1)["end"] == sentinel,
    )
    return F.get(F.flatten(well_formed), 0)["Records"]


def _extract_record_json() -> Column:
    """Extract each record as its own JSON string, so a malformed one does not affect the others."""
    # Parsed as a string, a quoted value loses its quotes and could be mistaken for a record. That
    # requires escapes, so only bodies containing a backslash need the slower variant parsing.
    variant_json = F.transform(
        _parse_records("variant"), lambda record: F.to_json(record)
    )
    return F.coalesce(
        F.when(F.col("body").contains("\\"), variant_json), _parse_records("string")
    )


def parse_file_notifications(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per record, with its bucket and decoded key.

    Duplicates are kept. An unparseable message yields one row with `record_no` 0.
    """

    def with_record_number(record_json: Column, index: Column) -> Column:
        return F.struct((index + 1).alias("record_no"), record_json.alias("record"))

    malformed_placeholder = F.array(with_record_number(F.lit(None), F.lit(-1)))
    records = F.coalesce(
        F.transform(_extract_record_json(), with_record_number), malformed_placeholder
    )
    return (
        messages.select("message_id", "sent_at", F.inline(records))
        # The generator ensures each record is parsed once, not again for every downstream filter.
        .withColumn(
            "file",
            F.explode_outer(F.array(F.from_json("record", _RECORD_SCHEMA)["s3"])),
        ).select(
            "message_id",
            "sent_at",
            "record_no",
            F.col("file.bucket.name").alias("bucket_name"),
            keys.decode_key(F.col("file.object.key")).alias("object_key"),
        )
    )


def build_admission_decisions(messages: DataFrame, objects: DataFrame) -> DataFrame:
    """Classify each notified file by its name and its size in the `objects` inventory.

    Redelivered messages are deduplicated.
    """
    return classify_files(parse_file_notifications(messages).distinct(), objects)


def inventory_path() -> Column:
    """Return the `object_path` join key for looking up a notified file in the inventory."""
    key = F.col("object_key")
    # Null join keys would all land in one task. Falling back to the message ID avoids that skew,
    # and the ID never matches an object because it contains no slash.
    return F.coalesce(
        F.when(keys.is_monthly_file(key), F.concat("bucket_name", F.lit("/"), key)),
        F.col("message_id").cast("string"),
    ).alias("object_path")


def classify_files(notifications: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the size and `outcome` of each notified file, and a Bronze `target_key` if admitted.

    Nothing downstream relies on the join's partitioning, so adaptive query execution can split
    skewed partitions.
    """
    key = F.col("object_key")
    outcome = F.col("outcome")
    landing_df = objects.filter(
        F.col("object_path").contains(f"/{keys.LANDING_PREFIX}")
    )
    outcome_expr = F.when(F.col("record_no") == 0, keys.BAD_MESSAGE).otherwise(
        keys.admission_outcome(key, F.col("size_bytes"))
    )
    target_key = F.concat(
        keys.bronze_partition_path(key), F.substring_index(key, "/", -1)
    )
    return (
        notifications.select("*", inventory_path())
        .join(landing_df.select("object_path", "size_bytes"), "object_path", "left")
        .withColumn("outcome", outcome_expr)
        .withColumn("target_key", F.when(outcome == keys.ADMITTED, target_key))
        .drop("object_path")
    )


def get_notified_partitions(notifications: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one row per bucket and month with an admitted file, with its earliest message.

    `notifications` is deduplicated to one row per file before the size lookup.
    """
    key = F.col("object_key")
    path = F.col("object_path")
    earliest_message = F.min(F.struct("sent_at", "message_id", "bucket_name"))
    return (
        notifications.filter(keys.is_monthly_file(key))
        .groupBy(F.concat("bucket_name", F.lit("/"), key).alias("object_path"))
        .agg(earliest_message.alias("first"))
        .join(objects.filter(F.col("size_bytes") > 0), "object_path")
        .withColumns(keys.file_period(path))
        .select(
            "first.bucket_name",
            "year",
            "month",
            F.concat(
                "first.bucket_name", F.lit("/"), keys.bronze_partition_path(path)
            ).alias("location"),
            F.col("first.sent_at").alias("registered_at"),
            "first.message_id",
        )
    )


def daily_outcomes(decisions: DataFrame) -> DataFrame:
    """Count records, messages and admitted bytes by sent date and outcome."""
    admitted_size = F.when(
        F.col("outcome") == keys.ADMITTED, F.col("size_bytes")
    ).otherwise(0)
    return decisions.groupBy(
        F.col("sent_at").cast("date").alias("sent_date"), "outcome"
    ).agg(
        F.count("*").alias("records"),
        F.count_distinct("message_id").alias("messages"),
        F.sum(admitted_size).alias("admitted_bytes"),
    )
