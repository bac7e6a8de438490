"""Tests for table storage: atomic writes, upserts, schema evolution and catalog registration."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flagfall.session import create_local_df
from flagfall.sources import files
from flagfall.sources.exports import export_to_folder
from flagfall.sources.upserts import insert_new_rows, upsert, with_merge_actions
from flagfall.sources.warehouse import MARTS, get_layer_namespace
from tests.builders import unavailable, values


@pytest.fixture
def table(warehouse):
    return warehouse.table(MARTS, "days", month_of="day")


def days(spark, *entries):
    rows = [
        {"day": date(2024, month, day), "value": value} for month, day, value in entries
    ]
    return create_local_df(spark, rows, {"day": "date", "value": "int"})


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(days(spark, (1, 1, 1), (2, 1, 2)))
    failing_col = F.when(F.col("id") == 3, F.raise_error("stopped")).otherwise(
        F.col("id").cast("int")
    )
    df = (
        spark.range(0, 4, 1, 4)
        .select(F.lit(date(2024, 1, 1)), failing_col)
        .toDF("day", "value")
    )
    with pytest.raises(PySparkException):
        table.replace(df)
    assert (
        values(table.read(), "value")
        == values(spark.table(table.name), "value")
        == [1, 2]
    )


def test_uncommitted_rows_are_never_read(spark, table, monkeypatch):
    table.replace(days(spark, (1, 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish", unavailable)
        table.replace(days(spark, (1, 1, 7)))
    table.append(days(spark, (1, 2, 2)))
    assert (
        values(table.read(), "value")
        == values(spark.table(table.name), "value")
        == [1, 2]
    )
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("statement", ["CREATE TABLE", "ALTER TABLE", "ALTER VIEW"])
def test_table_stays_queryable_when_any_catalog_statement_fails(
    spark, table, monkeypatch, statement
):
    table.replace(days(spark, (1, 1, 1)))
    original_sql = spark.sql
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            spark,
            "sql",
            lambda query: unavailable() if statement in query else original_sql(query),
        )
        table.replace(days(spark, (2, 1, 2)).withColumn("note", F.lit("new")))
    assert values(spark.table(table.name), "value") == [1]
    table.append(days(spark, (3, 1, 3)))
    assert values(spark.table(table.name), "value", "note") == [(2, "new"), (3, None)]


def test_reads_latest_version_for_any_version_count(spark, tmp_path):
    assert files.read_latest_version(spark, str(tmp_path)) == (0, {})
    for version in range(1, 19):
        files.write_version(spark, str(tmp_path), version, {"n": version})
        assert files.read_latest_version(spark, str(tmp_path)) == (
            version,
            {"n": version},
        )


def test_external_parquet_reader_sees_only_latest_export(spark, tmp_path):
    for value in (1, 2):
        export_to_folder(days(spark, (1, 1, value), (1, 2, value)), f"{tmp_path}/days")
    assert pq.read_table(tmp_path / "days")["value"].to_pylist() == [2, 2]
    with pytest.raises(FileExistsError, match="other than an earlier export"):
        export_to_folder(days(spark), str(tmp_path))


def test_rejects_second_write_of_same_version(spark, tmp_path):
    files.write_version(spark, str(tmp_path), 1, {"by": "first"})
    with pytest.raises(FileExistsError):
        files.write_version(spark, str(tmp_path), 1, {"by": "second"})
    assert files.read_latest_version(spark, str(tmp_path)) == (1, {"by": "first"})


def test_reads_are_snapshot_isolated(spark, table):
    table.replace(days(spark, (1, 1, 1)))
    snapshot_df = table.read()
    table.replace(days(spark))
    assert values(snapshot_df, "value") == [1]
    assert (
        table.exists() and table.read().isEmpty() and spark.table(table.name).isEmpty()
    )


def test_rejects_commit_based_on_stale_state(spark, table):
    table.replace(days(spark, (1, 1, 1)))
    stale_state = table.state()
    table.append(days(spark, (1, 2, 2)))
    with pytest.raises(FileExistsError):
        table.commit(table.draft(days(spark, (1, 2, 3))), onto=stale_state)
    assert values(table.read(), "value") == [1, 2]


def test_upsert_rewrites_only_folders_with_updated_rows(spark, table):
    table.replace(days(spark, (1, 1, 1), (2, 1, 2), (2, 2, 3), (3, 1, 4)))
    untouched_folders = table.state().folders_in([202401, 202403])
    merge_result = upsert(table, days(spark, (2, 1, None), (3, 2, 5)), ["day"])
    assert set(untouched_folders) <= set(table.state().folders)
    merged_rows = values(
        with_merge_actions(table, merge_result), "day", "value", "merge_action"
    )
    assert [row[1:] for row in merged_rows] == [
        (1, "kept"),
        (None, "updated"),
        (3, "kept"),
        (4, "kept"),
        (5, "inserted"),
    ]


def test_upsert_with_tie_break_keeps_lowest_value_and_skips_replays(spark, table):
    table.replace(days(spark, (1, 1, 5), (2, 1, 5), (3, 1, 5), (4, 1, None)))
    untouched_folders = table.state().folders_in([202401, 202402])
    incoming_df = days(spark, (1, 1, 5), (2, 1, 6), (3, 1, 4), (4, 1, 9))
    upsert(table, incoming_df, ["day"], tie_break=["value"])
    assert values(table.read(), "value") == [4, 5, 5, 9]
    assert table.state().folders_in([202401, 202402]) == untouched_folders


def test_read_alongside_prunes_to_input_date_range_per_month(spark, table):
    table.replace(
        days(spark, *((month, day, day) for month in (1, 2, 3) for day in (1, 2, 3, 4)))
    )
    pruned_df = table.read_alongside(days(spark, (1, 4, 0), (3, 1, 0), (3, 3, 0)))
    assert values(pruned_df, "day") == [
        date(2024, 1, 4),
        *(date(2024, 3, day) for day in (1, 2, 3)),
    ]
    assert not any("year_month=202402" in path for path in pruned_df.inputFiles())
    assert table.read_alongside(days(spark)).isEmpty()


def test_insert_new_rows_leaves_existing_rows_unchanged(spark, table):
    insert_new_rows(table, days(spark, (1, 1, 1)), ["day"])
    insert_new_rows(table, days(spark, (1, 1, 9), (1, 2, 2)), ["day"])
    assert values(table.read(), "value") == [1, 2]


def test_rejects_column_type_change(spark, table):
    table.replace(days(spark, (1, 1, 1)))
    with pytest.raises(ValueError, match="stored as int"):
        table.append(days(spark, (1, 2, 2)).withColumn("value", F.lit("two")))


def test_compaction_preserves_rows_in_one_folder_per_month(spark, table):
    table.replace(days(spark, (1, 1, 1), (2, 1, 2)))
    table.append(days(spark, (2, 2, 3)))
    january_folders = table.state().folders_in([202401])
    table.compact()
    assert values(table.read(), "value") == [1, 2, 3]
    assert (
        len(table.state().folders) == 2
        and table.state().folders_in([202401]) == january_folders
    )
    assert len(table.unused_folders()) == 2


def test_layer_namespaces_are_trimmed_and_lowercased():
    assert get_layer_namespace(" Prod ", "Marts") == "prod_marts"
    assert get_layer_namespace("prod", None) == "prod"
    with pytest.raises(ValueError):
        get_layer_namespace("../prod", "marts")
