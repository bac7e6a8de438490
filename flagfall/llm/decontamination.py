"""Detect benchmark contamination in training texts using spaced seeds and native Spark functions."""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import bind_once
from flagfall.llm.corpus import (
    unique_column_name,
    text_hash,
    sanitize_text,
    join_findings,
)
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.scratch import materialize

# Kana and ideographs are written without spaces, so each character is its own token.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"
# Caps the Bloom filter of benchmark seeds at 2**20 rows of two longs, regardless of benchmark size.
_FILTER_CELL_BITS = 20


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive tokens with at most `substitutions` mismatches.

    In a mask, `#` marks a hashed position and `-` an ignored one. The masks must be lossless: for
    any placement of the substitutions, some mask must fit in the window without hashing any of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-##", "###-#--##")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset, symbol in enumerate(mask) if symbol == "#"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )


DEFAULT_RULE = OverlapRule()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids`, `n_windows` and `first_token` per input row.

    `benchmark` must have `item_id` and `text` columns. Tokens are lowercased runs of letters and
    digits, so matching ignores case and punctuation. An item shorter than the window must match
    exactly and in full. An item shorter than every mask is ignored, as it is too short to
    distinguish from ordinary prose. `item_ids` lists the lowest matching item id for each matched
    passage. `n_windows` counts the token positions where an overlap starts, and `first_token` is
    the first such position (zero-based), or null if there is none.

    Null or empty texts on either side never match, and long texts are not truncated. Rows with a
    null or duplicate `doc_id` are each evaluated on their own text. Other columns are ignored.
    Empty `docs` returns no rows, and an empty `benchmark` flags no documents.
    """
    keys_df = docs.select("doc_id", text_hash())
    overlaps_df = _find_overlaps(docs, benchmark, rule)
    return join_findings(keys_df, overlaps_df, "found", F.col("text_hash")).select(
        "doc_id",
        F.col("found").isNotNull().alias("contaminated"),
        F.coalesce("found.item_ids", F.array()).alias("item_ids"),
        F.coalesce("found.n_windows", F.lit(0)).alias("n_windows"),
        "found.first_token",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all input columns."""
    overlap_col = unique_column_name(docs, "found")
    joined_df = join_findings(docs, _find_overlaps(docs, benchmark, rule), overlap_col)
    return joined_df.filter(F.col(overlap_col).isNull()).drop(overlap_col)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return a materialized DataFrame with one row per contaminated (`doc_id`, `text_hash`)."""
    # Deduplicate seeds from items that share a template to avoid fan-out in the join.
    benchmark_seeds_df = materialize(
        _extract_seeds(benchmark, rule, F.col("item_id"))
        .groupBy("seed", _seed_context(rule).alias("test"))
        .agg(F.min("item_id").alias("item_id")),
        "benchmark-seeds",
    )
    hits_df = (
        _apply_bloom_filter(
            _extract_seeds(docs, rule, F.col("doc_id"), text_hash()), benchmark_seeds_df
        )
        .select(
            "doc_id", "text_hash", "at", "seed", _seed_context(rule).alias("training")
        )
        .join(broadcast_if_small(benchmark_seeds_df), "seed")
    )
    windows_df = hits_df.withColumn("shift", F.explode(_verified_overlap_offsets(rule)))
    start = F.col("at") + F.col("shift")
    return materialize(
        windows_df.groupBy("doc_id", "text_hash").agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.size(F.collect_set(start)).cast("bigint").alias("n_windows"),
            F.min(start).cast("bigint").alias("first_token"),
        ),
        "overlaps",
    )


def _extract_seeds(df: DataFrame, rule: OverlapRule, *keys: Column) -> DataFrame:
    """Hash each text into `tokens` and emit one `seed` row per mask and token position (`at`)."""
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(_TOKEN_PATTERN), 0)
    tokens, position = F.col("tokens"), F.col("at")

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_tokens = (
            tokens[position + offset]
            for offset, symbol in enumerate(mask)
            if symbol == "#"
        )
        return F.when(
            position + len(mask) <= F.size(tokens),
            F.xxhash64(F.lit(mask_index), *seed_tokens),
        )

    return (
        df.select(
            *keys, F.transform(words, lambda word: F.xxhash64(word)).alias("tokens")
        )
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size(tokens))))
        .withColumn(
            "seed",
            F.explode(F.array(*map(hash_seed, range(len(rule.masks)), rule.masks))),
        )
        .filter(F.col("seed").isNotNull())
    )


def _apply_bloom_filter(
    seeds_df: DataFrame, benchmark_seeds_df: DataFrame
) -> DataFrame:
    """Prefilter seeds with a Bloom filter of the benchmark seeds to reduce shuffle volume."""
    cell = F.shiftrightunsigned("seed", 64 - _FILTER_CELL_BITS).alias("cell")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter_df = benchmark_seeds_df.groupBy(cell).agg(
        F.bit_or(bitmask).alias("known")
    )
    probed_df = seeds_df.select("*", cell).join(F.broadcast(bloom_filter_df), "cell")
    return probed_df.filter(F.col("known").bitwiseAND(bitmask) == bitmask)


def _seed_context(rule: OverlapRule) -> Column:
    """Return the tokens of all windows that can contain a seed, and the seed's offset in them."""
    seed_offset = F.least(F.col("at"), F.lit(rule.window - min(map(len, rule.masks))))
    context_tokens = F.slice(
        "tokens", F.col("at") - seed_offset + 1, seed_offset + rule.window
    )
    is_short = F.size("tokens") < rule.window
    return F.struct(
        context_tokens.alias("tokens"),
        seed_offset.alias("lead"),
        is_short.alias("is_short"),
    )


def _verified_overlap_offsets(rule: OverlapRule) -> Column:
    """Return the start offsets, relative to a seed hit, of the windows that satisfy `rule`."""
    test, training = F.col("test"), F.col("training")
    length = F.when(test["is_short"], F.size(test["tokens"])).otherwise(rule.window)
    max_mismatches = F.when(test["is_short"], 0).otherwise(rule.substitutions)

    def is_overlap(shift: Column) -> Column:
        windows = (
            F.slice(x["tokens"], x["lead"] + shift + 1, length)
            for x in (test, training)
        )
        # A window that runs past the end of one text is padded with nulls, so it never matches.
        mismatches = F.zip_with(*windows, lambda a, b: (a != b).cast("int"))
        return bind_once(
            mismatches,
            lambda flags: (F.size(flags) == length)
            & (F.aggregate(flags, F.lit(0), lambda acc, x: acc + x) <= max_mismatches),
        )

    return F.filter(
        F.sequence(-F.least(test["lead"], training["lead"]), F.lit(0)), is_overlap
    )
