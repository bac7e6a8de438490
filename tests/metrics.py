"""Helpers for reading Spark job metrics in tests."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def get_stage_metrics(spark: SparkSession, tag: str) -> list:
    """Return the metrics for each stage of the jobs with the given tag."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first, so some may be missing.
    return [
        jvm_context.statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable, *args: object) -> int:
    """Run an action and return its total shuffle write size in bytes."""
    spark.sparkContext.addJobTag(tag := uuid4().hex)
    try:
        action(*args)
    finally:
        spark.sparkContext.removeJobTag(tag)
    return sum(stage.shuffleWriteBytes() for stage in get_stage_metrics(spark, tag))
