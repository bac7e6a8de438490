"""Online Viterbi segmentation of a character stream, without buffering the entire input."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

from flagfall.llm.piece_model import UNREACHABLE_SCORE, PieceModel, TrieNode

_TRACED_PER_CHARACTER = 16


@dataclass(slots=True)
class _LatticeNode:
    """The end of the best path to a position: its last piece, score and backpointer."""

    position: int
    piece: str
    score: float
    back: Self | None


def viterbi_segment(characters: Iterable[str], model: PieceModel) -> Iterator[str]:
    """Yield the pieces of the best path incrementally, once later input cannot change them.

    The window holds the lattice nodes from which a piece can still be completed, so its size is
    bounded by the longest piece. When all their backpointers converge on a common ancestor, the
    path up to that node is emitted and released. An out-of-vocabulary character is yielded on its
    own, and ties are broken in favor of the path with the longer last piece.
    """
    root, current, window, next_traceback = (
        model.root,
        _LatticeNode(0, "", 0.0, None),
        [],
        0,
    )
    for position, character in enumerate(characters, 1):
        candidates = [(start, prefix.longer.get(character)) for start, prefix in window]
        single_char = root.longer.get(character) or TrieNode(character)
        candidates.append((current, single_char))
        current, window = (
            _LatticeNode(position, character, UNREACHABLE_SCORE, current),
            [],
        )
        for start, prefix in candidates:
            if prefix is None:
                continue
            if prefix.is_piece or prefix is single_char:
                if (step_score := prefix.scores_after.get(start.piece)) is None:
                    step_score = model.score_step(start.piece, prefix)
                if start.score + step_score > current.score:
                    current.piece, current.score, current.back = (
                        prefix.text,
                        start.score + step_score,
                        start,
                    )
            if prefix.longer:
                window.append((start, prefix))
        if position >= next_traceback:
            ancestor = _find_common_ancestor(current, window)
            if ancestor.back:
                yield from _commit_path(ancestor)
            # Trace back less often while paths are slow to converge, to keep the runtime linear.
            next_traceback = (
                position + (position - ancestor.position) // _TRACED_PER_CHARACTER
            )
    yield from _commit_path(current)


def _find_common_ancestor(
    ancestor: _LatticeNode, window: list[tuple[_LatticeNode, TrieNode]]
) -> _LatticeNode:
    for node, _ in window:
        while node is not ancestor and ancestor.back:
            if node.position > ancestor.position:
                node = node.back
            else:
                ancestor = ancestor.back
    return ancestor


def _commit_path(end: _LatticeNode) -> list[str]:
    pieces, node = [], end
    while node.back:
        pieces.append(node.piece)
        node = node.back
    end.back = None
    return pieces[::-1]
