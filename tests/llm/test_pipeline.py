import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flagfall.llm.pieces import decode_pieces
from flagfall.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_prose

PASSAGE = generate_prose(100, 20)
EXPECTED_RETAINED_DOCUMENTS = {
    1: generate_prose(1, 2000),
    6: f"{generate_prose(6, 80)} password = [REDACTED]",
    7: generate_prose(7, 80),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create an input directory with one test case per stage. The credential is fake."""
    path = tmp_path_factory.mktemp("pipeline")
    documents = [
        (1, generate_prose(1, 2000)),
        (2, generate_prose(1, 2000)),
        (3, generate_prose(1, 2000) + " more"),
        (4, "too short"),
        (5, f"{generate_prose(5, 80)} {PASSAGE}"),
        (6, f"{generate_prose(6, 80)} password = made-up-42"),
        (7, generate_prose(7, 80)),
    ]
    docs = make_documents_df(spark, documents).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs.write.parquet(f"{path}/documents.parquet")
    benchmark_df = make_documents_df(spark, [(1, PASSAGE)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    assert (
        dict(decode_pieces(corpus_pipeline.run(spark, folder)).collect())
        == EXPECTED_RETAINED_DOCUMENTS
    )


def test_result_is_unchanged_without_broadcast_joins(spark, folder, monkeypatch):
    monkeypatch.setattr("flagfall.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        dict(decode_pieces(corpus_pipeline.run(session, folder)).collect())
        == EXPECTED_RETAINED_DOCUMENTS
    )


def test_rerun_resumes_from_failed_stage(spark, folder, tmp_path, monkeypatch, capsys):
    def failing_stage(spark, docs, data_dir):
        return docs.withColumn("text", F.raise_error("stopped").cast("string"))

    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_pipeline(spark, folder, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    corpus_pipeline.main(["--data", folder, "--out", str(tmp_path)])
    assert capsys.readouterr().out.split()[1::2] == ["7", "6", "4", "3", "3", "3"]
    encoded = spark.read.parquet(f"{tmp_path}/sentencepiece")
    assert dict(decode_pieces(encoded).collect()) == EXPECTED_RETAINED_DOCUMENTS


def test_masking_preserves_schema_and_updates_n_chars(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    masked = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert (
        masked.dtypes == docs.dtypes
        and masked.filter("n_chars <> length(text)").isEmpty()
    )


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage, kept", [(0, 7), (1, 9), (2, 14), (3, 14), (4, 14)])
def test_each_stage_handles_edge_cases_in_isolation(
    spark, folder, stage, kept, documents
):
    name, stage_fn = corpus_pipeline.STAGES[stage]
    docs = make_documents_df(spark, documents)
    result = materialize(stage_fn(spark, docs, folder), name)
    assert result.count() == (kept if documents else 0)
    assert result.dtypes == docs.dtypes or stage_fn is corpus_pipeline.tokenize
