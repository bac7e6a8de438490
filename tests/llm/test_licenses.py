import random
import re
from collections import Counter

from flagfall.llm import queries
from flagfall.llm.license_signatures import SIGNATURES
from flagfall.llm.licenses import scan_licenses
from tests.llm.corpus import count_rows, make_documents_df

BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation, either version 3": [
        "gpl",
        "gpl-3.0",
    ],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "MIT\n\tLicense; all rights reserved": ["mit", "proprietary"],
    "Tous droits réservés.": ["proprietary"],
    "They admit license fees, and Apache helicopters fly by cc.": [],
    "émit license, mit license": [],
}


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_base_row(doc_id, text):
    words = split_words(text)
    matches = [
        (start, label)
        for phrase, label in ((phrase.split(), label) for phrase, label in BASE.items())
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_range = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_range, ",".join(labels)


def brute_force_detections(text):
    """Match every signature without prefiltering, then resolve overlaps by pairwise comparison."""
    normalized = " ".join(split_words(text)) + " "
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            order,
            signature,
        )
        for order, signature in enumerate(SIGNATURES)
        for match in re.finditer(f"(?<![^ ])(?:{signature.pattern}) ", normalized)
    ]

    def suppresses(other, current):
        if other[3].priority != current[3].priority:
            return (
                other[3].priority > current[3].priority
                and other[0] < current[1]
                and current[0] < other[1]
            )
        if other[:2] == current[:2]:
            return other[2] < current[2]
        return other[0] <= current[0] < current[1] <= other[1]

    return sorted(
        (
            *current[:2],
            current[3].label,
            current[3].priority,
            any(suppresses(other, current) for other in detections),
        )
        for current in detections
    )


def test_base_phrases_match_a_word_by_word_search(spark, corpus):
    result = queries.license_scan(spark, corpus.folder)
    expected = Counter(expected_base_row(*document) for document in corpus.documents)
    assert count_rows(result, *result.columns[:6]) == expected


def test_assigns_most_specific_label_to_notices(spark):
    rows = sorted(scan_licenses(make_documents_df(spark, enumerate(NOTICES))).collect())
    assert [row.labels for row in rows] == list(NOTICES.values())
    assert [row.score for row in rows] == [0.8, 0.8, 0.95, 1.0, 1.0, 0.6, 0.6, 0.0, 0.0]


def test_prefiltering_and_overlap_resolution_match_brute_force(spark):
    rng = random.Random(1)
    literal_patterns = [
        signature.pattern
        for signature in SIGNATURES
        if not set("([|") & set(signature.pattern)
    ]
    fragments = [
        *NOTICES,
        *BASE,
        "under the",
        "gnu",
        "gpl",
        "v3",
        "2.0",
        "sa",
        "license",
        "lesser",
    ]
    texts = [
        *literal_patterns,
        *(" ".join(rng.choices(fragments, k=k)) for k in [8] * 60 + [700]),
    ]
    for row in scan_licenses(make_documents_df(spark, enumerate(texts))).collect():
        assert sorted(map(tuple, row.detections)) == brute_force_detections(
            texts[row.doc_id]
        )


def test_detects_every_notice_in_long_repetitive_text(spark):
    (row,) = scan_licenses(
        make_documents_df(spark, [(1, "MIT License, " * 20_480)])
    ).collect()
    assert [detection.start for detection in row.detections] == list(
        range(0, 40_960, 2)
    )
