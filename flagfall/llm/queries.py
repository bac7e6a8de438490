"""Query entry points that run each operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm import quality
from flagfall.llm.decontamination import flag_contamination
from flagfall.llm.license_signatures import Priority
from flagfall.llm.licenses import scan_licenses
from flagfall.llm.pieces import encode_pieces
from flagfall.llm.secret_rules import BASE_RULES
from flagfall.llm.sharding import assign_shards
from flagfall.llm.simhash import find_near_duplicate_groups
from flagfall.llm.token_store import read_token_ids, write_token_ids
from flagfall.sources.dataset import read_with_inferred_schema
from flagfall.sources.scratch import materialize, new_scratch_location


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels and match positions for the four base phrases."""
    base_matches = F.filter(
        "detections", lambda match: match["priority"] == Priority.BASE.value
    )
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the quality ledger and apply the current policy to each document."""
    ledger = materialize(
        quality.build_quality_ledger(_read_documents(spark, sf_dir)), "quality-ledger"
    )
    return quality.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        _read_documents(spark, sf_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching item ids."""
    benchmark_df = read_with_inferred_schema(spark, sf_dir, "benchmark")
    flagged_df = flag_contamination(_read_documents(spark, sf_dir), benchmark_df)
    return flagged_df.withColumn("item_ids", F.array_join("item_ids", ","))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents as range-coded token ids, then read back a summary of each document."""
    location = new_scratch_location(spark, "token-ids")
    write_token_ids(_read_documents(spark, sf_dir), location)
    return read_token_ids(spark, location, with_ids=False)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 40 contiguous shards, balanced by size in bytes."""
    checksum = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias(
        "text_crc32"
    )
    return assign_shards(_read_documents(spark, sf_dir), 40, "doc_id", checksum).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Adding a shard shifts every size-based boundary, so `grown_shard` does not apply.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_pieces(_read_documents(spark, sf_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")
