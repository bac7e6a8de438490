"""An inverted index from trigrams to documents, using only built-in Spark functions.

Each posting list is stored as one 64-bit bitmap per `block` of 64 consecutive document ids. Row
size is therefore independent of corpus size, even for common trigrams, and lists are intersected
with bitwise operations. Rows with the same id, or with null ids, share a bit, which can only add
false-positive candidates.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.corpus import sanitize_text
from flagfall.llm.trigram_queries import Query, collect_trigrams


def _document_number() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1))


def document_block() -> Column:
    """Return the block number of a row's `doc_id`."""
    return F.shiftright(_document_number(), 6)


def document_bit() -> Column:
    """Return the bitmask of a row's `doc_id` within its block's bitmaps."""
    bit_index = _document_number().bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build the postings (`trigram`, `block`, `documents`) for the lowercased texts.

    An index of all ASCII trigrams is worth persisting because it serves any later query. If the
    queries are known in advance, an index of only their `trigrams` is much smaller.
    """
    trigram = F.col("trigram")
    is_indexed = (
        trigram.rlike(r"\p{ASCII}{3}")
        if trigrams is None
        else trigram.isin(sorted(trigrams))
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.length("content") - 2, F.lit(1))
    )
    return (
        docs.select(
            document_block().alias("block"),
            document_bit().alias("bit"),
            # Cast to binary: unlike on strings, substring on binary runs in constant time.
            F.lower(sanitize_text()).cast("binary").alias("content"),
        )
        .withColumn("start", F.explode(start_positions))
        .withColumn("trigram", F.substring("content", F.col("start"), 3).cast("string"))
        .filter(is_indexed)
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("documents"))
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` that has a candidate, with `candidates`: one document bitmap per query.

    For a persisted index, the filter on the queries' trigrams is pushed down to the scan.
    """

    def build_bitmap(term: Query | str) -> Column:
        if isinstance(term, str):
            return F.coalesce(F.col("postings")[term], F.lit(0))
        bitmaps = map(build_bitmap, sorted(term.terms, key=repr))
        return reduce(
            lambda a, b: a.bitwiseAND(b) if term.needs_all else a.bitwiseOR(b), bitmaps
        )

    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "documents")))
    return (
        index.filter(F.col("trigram").isin(sorted(collect_trigrams(queries))))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", F.array(*map(build_bitmap, queries)).alias("candidates"))
        .filter(F.exists("candidates", lambda bitmap: bitmap != 0))
    )
