"""Helpers for the document schema shared by all operators: an integer `doc_id` and a `text`.

Both columns may contain nulls or duplicates, and additional columns are allowed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators.joins import broadcast_if_small


def sanitize_text(name: str = "text") -> Column:
    """Return the column as a string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def text_hash() -> Column:
    """Hash `text` to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_findings(
    docs: DataFrame, findings: DataFrame, name: str, hash_col: Column | None = None
) -> DataFrame:
    """Left join `findings` to `docs` as the struct column `name`, which is null if unmatched.

    `findings` must be materialized and have at most one row per (`doc_id`, `text_hash`). No text is
    shuffled as long as it is small enough to broadcast. If `docs` has no `text` column, pass the
    precomputed text hash as `hash_col`.
    """
    findings_struct_df = broadcast_if_small(findings).select(F.struct("*").alias(name))
    same_id = F.col("doc_id").eqNullSafe(F.col(name)["doc_id"])
    same_text = (text_hash() if hash_col is None else hash_col) == F.col(name)[
        "text_hash"
    ]
    return docs.join(findings_struct_df, same_id & same_text, "left")
