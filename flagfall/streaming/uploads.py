"""Streaming jobs that process uploads and upload notifications."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flagfall.plans.admission import record_admissions
from flagfall.plans.ingest import ingest
from flagfall.sources.bronze import Bronze
from flagfall.sources.tables import Table
from flagfall.streaming.runner import StreamConfig, start


def ingest_uploads(
    uploads: DataFrame, bronze: Bronze, log: Table, progress: StreamConfig
) -> StreamingQuery:
    """Promote uploads to Bronze as their journal entries arrive, in any order.

    Each month keeps its latest valid upload even if an older one arrives later, and invalid uploads
    are logged without failing the stream. The stream reads the journal rather than the files,
    because a file source would ignore a re-upload to a path it has already processed.
    """
    return start(uploads, lambda batch: ingest(batch, bronze, log), progress)


def count_admissions(
    messages: DataFrame,
    objects: DataFrame,
    log: Table,
    counts: Table,
    progress: StreamConfig,
) -> StreamingQuery:
    """Validate each message once, log the decisions, and maintain daily counts per outcome.

    Messages can be redelivered at any time, so no watermark could bound the deduplication state.
    Message IDs are deduplicated against the log instead, and late messages are never dropped.
    """
    return start(
        messages, lambda batch: record_admissions(batch, objects, log, counts), progress
    )
