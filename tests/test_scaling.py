"""Test the physical plan properties that let the jobs scale to large inputs."""

import json
import re

import pytest
from pyspark.sql import functions as F

from flagfall.analytics.sampling import trip_sample
from flagfall.operators.cleaning import build_trip_fact
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.notifications import build_admission_decisions
from flagfall.operators.staging import stage_trips
from flagfall.plans import admission, fact_loads
from flagfall.queries.inputs import trips
from flagfall.queries.reports import route_fare_outliers
from flagfall.schemas import NOTIFICATIONS_SCHEMA
from flagfall.session import configure_shuffle_partitions
from flagfall.sources.scratch import CHECKPOINT_SETTING, materialize
from flagfall.sources.tables import Table
from tests.builders import make_raw_df, make_trip, values

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_fact_deduplicates_with_partial_aggregation_and_one_shuffle(
    spark, data_dirs, plan_of
):
    post_shuffle, pre_shuffle = plan_of(
        trips(spark, data_dirs["small"], "airport_fee")
    ).split("Exchange")
    assert "partial_min" in pre_shuffle and "Python" not in pre_shuffle + post_shuffle


def test_narrow_report_prunes_columns_and_pushes_down_filters(
    spark, data_dirs, plan_of
):
    plan = plan_of(
        trips(spark, data_dirs["small"]).groupBy("pickup_hour").count(), "formatted"
    )
    [read_schema], [pushed_filters] = re.findall("ReadSchema.*", plan), re.findall(
        "PushedFilters.*", plan
    )
    assert "tip_amount" not in read_schema and "store_and_fwd_flag" not in read_schema
    assert (
        "LessThanOrEqual(trip_distance,100.0)" in pushed_filters and "md5" not in plan
    )


def test_sample_filter_is_applied_before_shuffle(spark, data_dirs, plan_of):
    plan = plan_of(
        trip_sample(trips(spark, data_dirs["small"], "fare_amount")), "formatted"
    )
    first_filter, *_ = re.findall("Condition : .*", plan)
    assert "xxhash64" in first_filter


def test_incremental_load_prunes_earlier_month_partitions(spark, warehouse, tmp_path):
    bronze = warehouse.bronze(str(tmp_path))
    fact = warehouse.fact()
    bronze.promote(
        make_raw_df(spark, [make_trip("2023-12-01"), make_trip("2024-01-15")])
    )
    fact_loads.load_incrementally(fact, bronze.read())
    # Deliberately add a corrupt file so that any job that reads it fails.
    (tmp_path / "year=2023" / "month=12" / "damaged.parquet").write_text("not Parquet")
    bronze.promote(make_raw_df(spark, [make_trip("2024-02-01")]))
    fact_loads.load_incrementally(fact, bronze.read())
    assert fact.read().count() == 3
    with pytest.raises(Exception, match="damaged.parquet"):
        build_trip_fact(stage_trips(bronze.read())).count()


def test_hot_object_key_triggers_skew_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    # Repeat one synthetic notification with distinct message IDs to skew the join key.
    key = "landing/yellow_tripdata_2024-01.parquet"
    body = json.dumps(
        {"Records": [{"s3": {"bucket": {"name": "0"}, "object": {"key": key}}}]}
    )
    messages_df = session.range(5000).select("id", F.localtimestamp(), F.lit(body))
    objects_df = session.range(9).selectExpr(
        f"id || '/{key}' AS object_path", "id AS size_bytes"
    )
    decisions_df = build_admission_decisions(
        messages_df.toDF(*NOTIFICATIONS_SCHEMA), objects_df
    )
    assert len(decisions_df.collect()) == 5000
    assert "skew=true" in plan_of(decisions_df)


def test_small_batch_filters_inventory_with_broadcast_semi_join_before_shuffle(
    spark, warehouse, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(admission, "refresh_days", lambda *_: None)
    monkeypatch.setattr(Table, "append", lambda _, df: plans.append(plan_of(df)))
    messages_df = (
        spark.range(3)
        .select("id", F.localtimestamp(), F.lit(""))
        .toDF(*NOTIFICATIONS_SCHEMA)
    )
    objects_df = spark.range(10**9).selectExpr(
        "string(id) AS object_path", "id AS size_bytes"
    )
    admission.record_admissions(
        messages_df, objects_df, admission.get_decision_log_table(warehouse), None
    )
    plan_above_inventory = plans[0].split("Range (0, 1000000000")[0]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan_above_inventory.rsplit("Exchange", 1)[1]
    )


def test_fare_outliers_do_not_rescan_bronze(spark, data_dirs):
    input_files = route_fare_outliers(spark, data_dirs["small"]).inputFiles()
    assert not any("bronze_trips" in path for path in input_files)


def test_broadcast_hint_is_applied_only_to_small_dataframes(spark, plan_of):
    def has_broadcast_hint(df):
        return "strategy=broadcast" in plan_of(broadcast_if_small(df), "extended")

    assert has_broadcast_hint(spark.range(265)) and not has_broadcast_hint(
        spark.range(10**9)
    )


def test_shuffle_partitions_scale_with_input_unless_already_set(spark):
    session = spark.newSession()
    for input_bytes, expected in (
        (1 << 20, None),
        (1 << 40, "32768"),
        (1 << 50, "32768"),
    ):
        configure_shuffle_partitions(session, input_bytes)
        assert session.conf.get(INITIAL_PARTITIONS, None) == expected


def test_materialize_truncates_lineage_using_shared_checkpoint_dir(spark):
    df = materialize(spark.range(3).select(F.col("id") * 2).toDF("twice"), "doubles")
    assert values(df, "twice") == [0, 2, 4]
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    checkpoint_path = checkpoint_dir.removeprefix("file:").strip("/")
    assert all(checkpoint_path in path for path in df.inputFiles())
