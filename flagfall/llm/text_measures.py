"""Vectorized text metrics used by the quality rules.

Words are delimited by ASCII whitespace, and lines without any words are ignored.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagfall.llm.columnar import (
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    records,
    segment_sums,
)

# Common English insults. Some also have harmless uses, so the rule requires multiple matches.
_INSULTS = (
    "asshole bastard bitch clown cretin dickhead dimwit disgusting douchebag dumbass fucker "
    "halfwit idiot imbecile jackass loser moron motherfucker pathetic scum scumbag shithead slut "
    "stupid trash twat wanker whore worthless"
).split()

_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_upper_words": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "n_insults": rf"(?i)^\PL*(?:{'|'.join(_INSULTS)})s?\PL*$",
    "n_garbled_words": r"[\x{FFFD}\x00-\x08\x0E-\x1F]",
}
_LINE_PATTERNS = {
    "n_bullet_lines": r"^\s*[-*•‣◦▪]",
    "n_ellipsis_lines": r"(?:\.\.\.|…)\s*$",
    "n_finished_lines": r"""[.!?。！？।؟]["'”’»)]*\s*$""",
}
_CHARACTER_CLASSES = {"n_symbols": b"#*$%&|<>", "n_digits": b"0123456789"}

MEASURES = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_top_word",
    "n_lines",
    "n_dup_lines",
    "dup_line_words",
    *_CHARACTER_CLASSES,
    *_WORD_PATTERNS,
    *_LINE_PATTERNS,
)


def measure_texts(texts: pa.Array) -> pa.Array:
    """Return a struct of all `MEASURES` per text. Duplicates are matched by value, not by hash."""
    lines, line_offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    words, word_offsets = flatten_lists(pc.ascii_split_whitespace(lines))
    words, word_offsets = _filter_list_items(
        words, word_offsets, pc.binary_length(words).to_numpy() > 0
    )
    measures = _word_measures(words, word_offsets[line_offsets])
    words_per_line = np.diff(word_offsets)
    lines, line_offsets = _filter_list_items(lines, line_offsets, words_per_line > 0)
    measures |= _line_measures(lines, line_offsets, words_per_line[words_per_line > 0])

    data, byte_offsets = flatten_bytes(texts)
    for name, characters in _CHARACTER_CLASSES.items():
        match_mask = data.tobytes().translate(
            bytes(byte in characters for byte in range(256))
        )
        match_positions = np.flatnonzero(np.frombuffer(match_mask, bool))
        measures[name] = np.diff(np.searchsorted(match_positions, byte_offsets))
    return records(**{name: measures[name] for name in MEASURES})


def _word_measures(words: pa.Array, offsets: np.ndarray) -> dict[str, np.ndarray]:
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = _owners(offsets)

    def sum_per_text(dictionary_values: pa.Array) -> np.ndarray:
        return segment_sums(
            dictionary_values.to_numpy(zero_copy_only=False)[codes], offsets
        )

    # Unigram ids are scoped to their text, so a trigram spanning two texts never matches another.
    unigram_ids = _factorize_pairs(text_indices, codes)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(unigram_ids[:-1], unigram_ids[1:])[:-1], unigram_ids[2:]
    )
    is_repeat = np.zeros(len(words), bool)
    is_repeat[
        np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)[:, None]
        + np.arange(3)
    ] = True
    top_word_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(top_word_counts, text_indices, np.bincount(unigram_ids)[unigram_ids])
    return {
        "n_words": np.diff(offsets),
        "word_chars": sum_per_text(pc.utf8_length(encoded.dictionary)),
        "n_repeat_words": segment_sums(is_repeat, offsets),
        "n_top_word": top_word_counts,
    } | {
        name: sum_per_text(pc.match_substring_regex(encoded.dictionary, pattern))
        for name, pattern in _WORD_PATTERNS.items()
    }


def _line_measures(
    lines: pa.Array, offsets: np.ndarray, words_per_line: np.ndarray
) -> dict[str, np.ndarray]:
    line_ids = _factorize_pairs(
        _owners(offsets), lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_ids, return_index=True)[1]] = False
    line_values = {
        name: pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for name, pattern in _LINE_PATTERNS.items()
    } | {"n_dup_lines": is_duplicate, "dup_line_words": is_duplicate * words_per_line}
    totals = {
        name: segment_sums(values, offsets) for name, values in line_values.items()
    }
    return totals | {"n_lines": np.diff(offsets)}


def _filter_list_items(
    items: pa.Array, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    return items.filter(mask), lengths_to_offsets(mask)[offsets]


def _owners(offsets: np.ndarray) -> np.ndarray:
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct `(first, second)` pair."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
