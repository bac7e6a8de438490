"""Detect license notices using ordered signature rules and native Spark functions.

Each row is processed independently, so a scan reads the corpus once and needs no shuffle.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import (
    bind_once,
    nested_literal,
    greater,
    match_spans,
    prefix_scan,
)
from flagfall.llm.corpus import sanitize_text
from flagfall.llm.license_signatures import CONFIDENCE, SIGNATURES, Priority, Signature

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = (
    "array<struct<label:string, priority:int, keywords:array<string>, pattern:string>>"
)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections`, `labels` and `score` per input row.

    Texts are ASCII-lowercased and split into runs of digits, letters and non-ASCII characters. A
    signature is only evaluated on texts that contain all its keywords. Each match produces a
    detection (`start`, `end`, `label`, `priority`, `suppressed`) with zero-based, end-exclusive
    word offsets. A detection is suppressed if it overlaps one of higher priority or is contained in
    one of equal priority. Ties between identical spans go to the earlier signature.

    `labels` holds the sorted, distinct labels of all unsuppressed or `Priority.BASE` detections.
    `score` is the confidence of the highest-priority detection, or 0 if there are none.

    Null texts are treated as empty, long texts are not truncated, and null or duplicate `doc_id`
    values are passed through. Other columns are ignored, and empty input returns no rows.
    """
    keywords = sorted({word for signature in signatures for word in signature.keywords})

    def split_words(lowercase_text: Column) -> Column:
        return F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)

    # Unicode lowercasing is much cheaper and preserves the word count and every keyword, so
    # ASCII-only lowercasing is applied only to texts that pass the keyword prefilter.
    unicode_lower_words = split_words(F.lower(sanitize_text()))
    ascii_lower_words = split_words(
        F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase)
    )

    def scan_words(words: Column) -> Column:
        present_keywords = F.array_intersect(
            words, nested_literal(keywords, "array<string>")
        )
        detections = bind_once(
            bind_once(
                present_keywords,
                lambda found: _filter_rules_by_keywords(signatures, found),
            ),
            lambda rules: F.when(
                F.size(rules) > 0, _detect_licenses(ascii_lower_words, rules)
            ),
        )
        detections_or_empty = F.coalesce(detections, F.array()).alias("detections")
        return F.array(
            F.struct(F.size(words).cast("bigint").alias("n_words"), detections_or_empty)
        )

    base_priority = Priority.BASE.value
    reported = F.filter(
        "detections",
        lambda found: ~found["suppressed"] | (found["priority"] == base_priority),
    )
    confidences = F.array(*(F.lit(CONFIDENCE[priority]) for priority in Priority))
    confidence = F.get(confidences, F.array_max("detections.priority"))
    return docs.select(
        "doc_id", F.inline(bind_once(unicode_lower_words, scan_words))
    ).select(
        "*",
        F.array_sort(F.array_distinct(reported["label"])).alias("labels"),
        F.coalesce(confidence, F.lit(0.0)).alias("score"),
    )


def _filter_rules_by_keywords(
    signatures: Sequence[Signature], present_keywords: Column
) -> Column:
    """Return the rules whose keywords are all present, in order, or null if no keyword is present."""
    # Every word is followed by one space, so a whole-word match includes its trailing space.
    rules = [
        signature._asdict() | {"pattern": f"(?<![^ ])(?:{signature.pattern}) "}
        for signature in signatures
    ]
    candidate_rules = F.filter(
        nested_literal(rules, _RULES_SCHEMA),
        lambda rule: F.forall(
            rule["keywords"], lambda word: F.array_contains(present_keywords, word)
        ),
    )
    return F.when(F.size(present_keywords) > 0, candidate_rules)


def _detect_licenses(words: Column, rules: Column) -> Column:
    def count_words(text: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def match_rule(normalized_text: Column, rule: Column, rule_index: Column) -> Column:
        return F.transform(
            match_spans(normalized_text, rule["pattern"], measure=count_words),
            lambda span: F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                rule_index.alias("order"),
                span["end"].alias("end"),
                rule["label"].alias("label"),
                rule["priority"].alias("priority"),
            ),
        )

    def match_all_rules(normalized_text: Column) -> Column:
        matching_rules = F.filter(
            rules, lambda rule: F.regexp_like(normalized_text, rule["pattern"])
        )
        return F.transform(
            matching_rules, lambda rule, index: match_rule(normalized_text, rule, index)
        )

    matches_by_rule = bind_once(
        F.concat(F.array_join(words, " "), F.lit(" ")), match_all_rules
    )
    return bind_once(F.sort_array(F.flatten(matches_by_rule)), _suppress_overlaps)


def _suppress_overlaps(found: Column) -> Column:
    """Flag suppressed detections in a sorted array.

    Uses one forward and one backward sweep to avoid comparing all pairs.
    """

    def expand_by_priority(detection: Column, value: Column) -> Column:
        levels = F.sequence(F.lit(0), F.lit(len(Priority)))
        return F.transform(
            levels, lambda level: F.when(detection["priority"] >= level, value)
        )

    def exclusive_prefix_max(values: Column) -> Column:
        initial = F.array_repeat(F.lit(None).cast("int"), len(Priority) + 1)
        running_max = prefix_scan(
            values, initial, lambda a, b: F.zip_with(a, b, greater)
        )
        return F.slice(running_max, 1, F.size(found))

    ends = F.transform(
        found, lambda detection: expand_by_priority(detection, detection["end"])
    )
    negated_starts = F.transform(
        found, lambda detection: expand_by_priority(detection, -detection["start"])
    )
    with_neighbor_bounds = F.arrays_zip(
        found.alias("own"),
        exclusive_prefix_max(ends).alias("earlier_end"),
        F.reverse(exclusive_prefix_max(F.reverse(negated_starts))).alias(
            "negated_later_start"
        ),
    )

    def flag_suppressed(row: Column) -> Column:
        detection = row["own"]
        priority = row["own"]["priority"]
        suppressed = (
            (row["earlier_end"][priority] >= detection["end"])
            | (row["earlier_end"][priority + 1] > detection["start"])
            | (-row["negated_later_start"][priority + 1] < detection["end"])
        )
        fields = (
            detection[name].alias(name)
            for name in ("start", "end", "label", "priority")
        )
        return F.struct(
            *fields, F.coalesce(suppressed, F.lit(False)).alias("suppressed")
        )

    return F.transform(with_neighbor_bounds, flag_suppressed)
