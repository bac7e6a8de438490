"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Each result is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor
recomputes at most part of one stage. When run as a script, results are written to an output
directory instead, from which an interrupted run can resume.

Each row is evaluated on its own text, even if `doc_id` is null or duplicated. Texts are never
truncated. Other columns pass through regardless of name, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.decontamination import drop_contaminated
from flagfall.llm.pieces import encode_pieces
from flagfall.llm.quality import filter_by_quality
from flagfall.llm.secret_scan import DEFAULT_MASK, redact_secrets
from flagfall.llm.simhash import drop_near_duplicates
from flagfall.session import create_session, configure_shuffle_partitions
from flagfall.sources import files
from flagfall.sources.dataset import read_with_inferred_schema, get_source_location
from flagfall.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars`. Keeps all rows; null and empty texts are unchanged."""
    masked_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    masked_length = F.when(F.col("text").contains(DEFAULT_MASK), F.length("text"))
    return masked_df.withColumn("n_chars", F.coalesce(masked_length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as SentencePiece ids, with a round-trip check. Null texts produce no ids."""
    return encode_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir` and return the remaining documents' token ids."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write each stage's output to a subdirectory of `out_dir` and return row counts by stage.

    Output is written to a staging directory and renamed once complete. Completed stages are
    skipped, so an interrupted run resumes, and different input requires a different `out_dir`.
    """
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        output_path = f"{out_dir}/{name}"
        if not files.exists(spark, output_path):
            staging_path = f"{out_dir}/_{name}-{uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(staging_path)
            files.publish(spark, staging_path, output_path)
        docs = spark.read.parquet(output_path)
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    """Size shuffle partitions for the corpus, run all stages and print their row counts."""
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument(
        "--data", required=True, help="folder with the documents and the benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)

    spark = create_session()
    configure_shuffle_partitions(
        spark, files.get_total_bytes(spark, get_source_location(args.data, "documents"))
    )
    for name, row_count in run_pipeline(spark, args.data, args.out).items():
        print(f"{name}: {row_count}")


if __name__ == "__main__":
    main()
