"""Test documents and helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

type Document = tuple[int | None, str | None]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "at block bit candidates content fingerprint found ids kept labels measures n_words offered "
    "part range row secrets seed shard size slot start text_hash tokens tree Verdict"
).split()

# Text fragments most likely to trigger tokenizer edge cases.
FRAGMENTS = [
    *" \n\t\r.,'!-7sé日😀\u00a0\u2003\x85▁",
    "  ",
    " the",
    "ll",
    "Ab",
    "<|endoftext|>",
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic multiline text from random pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "mor",
        "é",
        "ki",
        "lun",
        "sa",
        "dre",
        "vo",
        "ñu",
        "pel",
        "ia",
        "gor",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Two WORDS İ KK 😀 日本語の文 ▁ \x00 it's  \n\n a  b <|endoftext|> <s>"),
    (6, generate_prose(6, 70_000)),
    (7, "x" * 30_000),
    (8, generate_prose(8, 90)),
    (8, generate_prose(8, 90)),
    (8, generate_prose(9, 90)),
    (None, generate_prose(10, 90)),
    (None, None),
    (-(2**63), generate_prose(11, 60)),
    (2**63 - 1, generate_prose(11, 60)),
]


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to test name collisions."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in documents]
    table = pa.Table.from_pylist(
        rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS} | {
        "a.b": F.create_map(F.lit(1), F.lit(2))
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def read_documents(data_dir: str) -> list[Document]:
    """Read the documents in a data folder as (doc_id, text) tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def write_documents(
    spark: SparkSession, documents: Iterable[Document], output_dir: object
) -> str:
    """Write the documents to a data folder and return its path."""
    make_documents_df(spark, documents).write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns (all by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
