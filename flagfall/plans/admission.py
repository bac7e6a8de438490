"""Maintain the audit tables for upload notifications: decisions, daily counts and partitions."""

from pyspark.sql import DataFrame

from flagfall.operators.joins import prefilter_by_keys
from flagfall.operators.notifications import (
    parse_file_notifications,
    get_notified_partitions,
    daily_outcomes,
    inventory_path,
    classify_files,
)
from flagfall.plans.refresh import refresh_days
from flagfall.session import cached
from flagfall.sources.tables import Table
from flagfall.sources.upserts import insert_new_rows
from flagfall.sources.warehouse import AUDIT, Warehouse


def get_decision_log_table(warehouse: Warehouse) -> Table:
    """Return the decision log: one row per notified file, partitioned by the month of `sent_at`."""
    return warehouse.table(AUDIT, "admission_log", month_of="sent_at")


def get_daily_counts_table(warehouse: Warehouse) -> Table:
    """Return the daily counts table: one row per sent date and outcome."""
    return warehouse.table(AUDIT, "daily_admissions")


def get_partition_catalog_table(warehouse: Warehouse) -> Table:
    """Return the partition catalog: one row per bucket and month that has had an admitted file."""
    return warehouse.table(AUDIT, "bucket_partitions")


def record_admissions(
    messages: DataFrame, objects: DataFrame, log_table: Table, counts_table: Table
) -> None:
    """Classify and log new messages, then refresh the counts for every date in `messages`.

    Messages are deduplicated first. Duplicates share the same `sent_at`, so only those dates of the
    log need to be read, and a small batch shuffles neither the log nor the inventory. Counts are
    refreshed even if all messages are already logged, in case the last run stopped before that.
    """
    with cached(parse_file_notifications(messages).distinct()) as notifications:
        days = log_table.days_of(notifications)
        inventory_df = prefilter_by_keys(
            objects, notifications.select(inventory_path())
        )
        new_df = notifications
        if log_table.exists():
            logged_df = prefilter_by_keys(
                log_table.read_days(days), notifications.select("message_id")
            )
            new_df = notifications.join(logged_df, "message_id", "left_anti")
        log_table.append(classify_files(new_df, inventory_df))
    refresh_days(counts_table, log_table, days, daily_outcomes)


def register_partitions(
    catalog_table: Table, notifications: DataFrame, objects: DataFrame
) -> None:
    """Register the partitions of valid notified files, leaving existing entries unchanged."""
    partitions_df = get_notified_partitions(notifications, objects)
    insert_new_rows(catalog_table, partitions_df, ["bucket_name", "year", "month"])
