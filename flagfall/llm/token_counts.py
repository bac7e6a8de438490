"""Incremental token counting: update counts after edits without re-encoding entire texts.

Each document has a segment tree. A leaf covers a run of whole pre-tokens, and each node stores the
character and token counts of its subtree, so the root holds the totals. An edit locates its leaves
by character offset; only those leaves are re-encoded, and only their ancestors are updated.
"""

from dataclasses import dataclass, field
from itertools import chain, pairwise
from operator import add
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.byte_bpe import (
    SPLIT_CONTEXT_CHARS,
    DEFAULT_VOCABULARY,
    ByteBpe,
    load_byte_bpe,
)
from flagfall.llm.columnar import (
    code_point_offsets,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    records,
)
from flagfall.llm.corpus import sanitize_text
from flagfall.llm.workers import apply_arrow_udf, shared_vocabulary, vocabulary_path

_TREE_SCHEMA = "struct<chars:array<int>, tokens:array<int>>"
_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_EDITS_SCHEMA = "array<struct<start:bigint, end:bigint, replacement:string>>"
_COUNTS_SCHEMA = (
    "n_tokens_before bigint, n_tokens bigint, n_chars bigint, reencoded_chars bigint"
)
_CHUNKS_PER_LEAF = 16
# The tree is rebuilt when edits would grow its leaves beyond this many chunks.
_MAX_CHUNKS_PER_LEAF = 4 * _CHUNKS_PER_LEAF

type _Edit = tuple[int, int, str]
# The (character count, token count) of each leaf.
type _Leaves = list[tuple[int, int]]


def count_tokens(
    docs: DataFrame,
    edits: Column | None = None,
    tree: Column | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply edits and return `doc_id`, the edited `text`, its `tree` and counts for each input row.

    `edits` is an array of (`start`, `end`, `replacement`), with code point offsets into the input
    text and an exclusive end. `tree` is the `tree` column of a previous result; rows without one
    are fully encoded first. The counts are `n_tokens_before` (before the edits), `n_tokens` and
    `n_chars` (after the edits), and `reencoded_chars` (characters re-encoded due to the edits).

    Edits are applied in order of start, then end, then list position. Each is clipped to the text
    bounds and so that it does not overlap earlier edits. An edit with a null start is ignored, a
    null end is an insertion, and a null replacement is a deletion. A null text is treated as empty
    and has no tokens, long texts are never truncated, and a null or duplicate `doc_id` is passed
    through. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    vocabulary = shared_vocabulary(
        spark, tokenizer_path or vocabulary_path(DEFAULT_VOCABULARY)
    )
    if edits is not None:
        edits = F.transform(
            edits, lambda e: F.struct(e["start"], e["end"], e["replacement"])
        )
    result = apply_arrow_udf(
        spark,
        lambda *columns: _count(load_byte_bpe(vocabulary.value), *columns),
        f"text string, tree {_TREE_SCHEMA}, {_COUNTS_SCHEMA}",
        sanitize_text(),
        F.lit(tree).cast(_TREE_SCHEMA),
        F.lit(edits).cast(_EDITS_SCHEMA),
    )
    return docs.select("doc_id", result.alias("counted")).select("doc_id", "counted.*")


@dataclass
class _SegmentTree:
    """Subtree sums in heap order: root at 1, children of n at 2n and 2n + 1, leaves last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: _Leaves) -> Self:
        """Build a tree from a non-empty list of leaves."""
        padding = [0] * ((1 << (len(leaves) - 1).bit_length()) - len(leaves))

        def build_sums(values: tuple[int, ...]) -> list[int]:
            nodes = level = [*values, *padding]
            while len(level) > 1:
                level = list(map(add, level[::2], level[1::2]))
                nodes = level + nodes
            return [0, *nodes]

        return cls(*map(build_sums, zip(*leaves, strict=True)))

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf at `position`, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while (node := 2 * node) < len(self.chars):
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node // 2, start

    def update(self, changes: list[tuple[range, _Leaves]]) -> Self:
        """Replace ranges of nodes with new leaves, rebuilding the tree if they do not fit."""
        if any(len(leaves) > len(nodes) for nodes, leaves in changes):
            entries = list(zip(self.chars, self.tokens, strict=True))
            for nodes, leaves in reversed(changes):
                entries[nodes.start : nodes.stop] = leaves
            return self.over(
                [leaf for leaf in entries[len(self.chars) // 2 :] if leaf[0]]
            )
        for nodes, leaves in changes:
            for node, (chars, tokens) in zip(nodes, leaves, strict=True):
                char_delta = chars - self.chars[node]
                token_delta = tokens - self.tokens[node]
                while node:
                    self.chars[node] += char_delta
                    self.tokens[node] += token_delta
                    node //= 2
        return self


@dataclass
class _EditRegion:
    """Consecutive leaves affected by edits: their node indices, original span and edits."""

    nodes: range
    start: int
    end: int
    edits: list[_Edit] = field(default_factory=list)


def _count(
    tokenizer: ByteBpe, texts: pa.Array, stored_trees: pa.Array, edit_lists: pa.Array
) -> pa.Array:
    initial_leaves = iter(
        _build_leaves(tokenizer, texts.filter(stored_trees.is_null()))
    )
    trees = [
        _SegmentTree(**tree) if tree else _SegmentTree.over(next(initial_leaves))
        for tree in stored_trees.to_pylist()
    ]
    n_tokens_before = [tree.tokens[1] for tree in trees]

    edited_texts, regions, patches = [], [], []
    for text, tree, raw_edits in zip(
        texts.to_pylist(), trees, edit_lists.to_pylist(), strict=True
    ):
        if tree.chars[1] != len(text):
            raise ValueError("a tree belongs to another text than the one in its row")
        edits = _sort_and_validate_edits(raw_edits or [], len(text))
        edited_texts.append(_apply_edits(text, 0, len(text), edits))
        regions.append(_find_edit_regions(tree, edits))
        patches.append(
            [
                _apply_edits(text, region.start, region.end, region.edits)
                for region in regions[-1]
            ]
        )

    leaf_slots = np.array([len(region.nodes) for region in chain(*regions)], np.int64)
    patch_leaves = iter(
        _build_leaves(tokenizer, pa.array(chain(*patches), pa.string()), leaf_slots)
    )
    trees = [
        tree.update([(region.nodes, next(patch_leaves)) for region in doc_regions])
        for tree, doc_regions in zip(trees, regions, strict=True)
    ]
    return records(
        text=pa.array(edited_texts, pa.string()),
        tree=pa.array(map(vars, trees), _TREE_ARROW_TYPE),
        n_tokens_before=n_tokens_before,
        n_tokens=[tree.tokens[1] for tree in trees],
        n_chars=[tree.chars[1] for tree in trees],
        reencoded_chars=[sum(map(len, doc_patches)) for doc_patches in patches],
    )


def _build_leaves(
    tokenizer: ByteBpe, texts: pa.Array, leaf_slots: np.ndarray | int = 0
) -> list[_Leaves]:
    """Encode texts and split each evenly into `leaf_slots` leaves, or more on overflow."""
    data, offsets = flatten_bytes(texts)
    encoded = tokenizer.encode(data, offsets)
    chunk_counts = np.diff(encoded.text_chunks)
    leaf_counts = np.where(
        chunk_counts < leaf_slots * _MAX_CHUNKS_PER_LEAF,
        leaf_slots,
        chunk_counts // _CHUNKS_PER_LEAF + 1,
    )
    text_indices = np.arange(len(texts)).repeat(leaf_counts)
    leaf_indices = concat_ranges(np.zeros_like(leaf_counts), leaf_counts)
    first_chunks = (
        encoded.text_chunks[text_indices]
        + leaf_indices * chunk_counts[text_indices] // leaf_counts[text_indices]
    )
    bounds = np.append(first_chunks, encoded.text_chunks[-1])
    char_counts = np.diff(code_point_offsets(data, encoded.chunk_bytes[bounds]))
    leaves = list(
        zip(
            char_counts.tolist(),
            np.diff(encoded.chunk_ids[bounds]).tolist(),
            strict=True,
        )
    )
    return [
        leaves[start:stop]
        for start, stop in pairwise(lengths_to_offsets(leaf_counts).tolist())
    ]


def _sort_and_validate_edits(raw_edits: list[dict], length: int) -> list[_Edit]:
    valid_edits = [
        (edit["start"], max(edit["start"], edit["end"] or 0), edit["replacement"] or "")
        for edit in raw_edits
        if edit["start"] is not None
    ]
    edits, cursor = [], 0
    for start, end, replacement in sorted(valid_edits, key=lambda edit: edit[:2]):
        start = min(max(start, cursor), length)
        cursor = min(max(end, start), length)
        edits.append((start, cursor, replacement))
    return edits


def _find_edit_regions(tree: _SegmentTree, edits: list[_Edit]) -> list[_EditRegion]:
    """Group edits into leaf ranges, with enough context to keep adjacent split points valid."""
    regions = []
    for edit in edits:
        first_leaf, start = tree.leaf_at(edit[0] - SPLIT_CONTEXT_CHARS)
        last_leaf, last_start = tree.leaf_at(edit[1] + SPLIT_CONTEXT_CHARS - 1)
        if not regions or first_leaf not in regions[-1].nodes:
            regions.append(_EditRegion(range(first_leaf, first_leaf), start, start))
        region = regions[-1]
        region.nodes = range(region.nodes.start, last_leaf + 1)
        region.end = last_start + tree.chars[last_leaf]
        region.edits.append(edit)
    return regions


def _apply_edits(text: str, start: int, end: int, edits: list[_Edit]) -> str:
    pieces = []
    for edit_start, edit_end, replacement in edits:
        pieces += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*pieces, text[start:end]])
