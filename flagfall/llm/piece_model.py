"""Load a SentencePiece model as a vocabulary trie with transition scores for lattice search."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Self

from sentencepiece import SentencePieceProcessor

UNREACHABLE_SCORE = -math.inf

# Field numbers and enum values from the public model format, sentencepiece_model.proto.
_PIECES, _TRAINER = 1, 2
_PIECE_TYPE = _MODEL_TYPE = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_STEPS = 2_000_000


@dataclass(slots=True)
class TrieNode:
    """A node in the vocabulary trie."""

    text: str
    is_piece: bool = False
    longer: dict[str, Self] = field(default_factory=dict)
    scores_after: dict[str, float] = field(default_factory=dict)


class PieceModel:
    """A unigram or BPE vocabulary. Loading and text normalisation are delegated to sentencepiece.

    A unigram model scores a path as the sum of its piece scores. BPE scores are only merge ranks,
    so maximising their sum does not give the BPE encoding. Instead, that encoding is the unique
    path in which every adjacent pair of pieces re-encodes to the same pair in isolation (Berglund
    and van der Merwe, 2023). Scoring those transitions as 0 and all others as unreachable lets the
    same Viterbi search handle both model types.
    """

    def __init__(self, model_proto: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        piece_types, trainer_spec = [], {}
        for field_number, message in _parse_protobuf_fields(model_proto):
            if field_number == _PIECES:
                piece_types.append(
                    dict(_parse_protobuf_fields(message)).get(_PIECE_TYPE, _NORMAL)
                )
            elif field_number == _TRAINER:
                trainer_spec |= _parse_protobuf_fields(message)
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(
            piece_types
        ):
            raise ValueError(
                "a unigram or BPE model without user-defined pieces is needed"
            )

        normal_ids = [
            index
            for index, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        ]
        self.ids = {
            _restore_spaces(self.processor.id_to_piece(index)): index
            for index in normal_ids
        }
        self._scores = dict(
            zip(self.ids, self.processor.get_score(normal_ids), strict=True)
        )
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._step_score = (
            self._merge_step if model_type == _BPE else self._unigram_step
        )
        self._room = _MAX_CACHED_STEPS
        self.root = TrieNode("")
        for piece in self.ids:
            node = self.root
            for character in piece:
                node = node.longer.setdefault(
                    character, TrieNode(node.text + character)
                )
            node.is_piece = True

    def score_step(self, previous: str, node: TrieNode) -> float:
        """Score the transition from `previous` to `node`, caching it unless the cache is full."""
        score = self._step_score(previous, node.text)
        if self._room:
            self._room -= 1
            node.scores_after[previous] = score
        return score

    def normalise(self, text: str) -> str:
        """Apply the model's normalisation and convert space markers back to spaces."""
        return _restore_spaces(self.processor.normalize(text))

    def ids_of_unknown(self, character: str) -> list[int]:
        """Return a character's byte-fallback ids, or the unknown id if the model has none."""
        utf8_bytes = character.replace(" ", _SPACE_MARK).encode()
        ids = self.processor.piece_to_id([f"<0x{byte:02X}>" for byte in utf8_bytes])
        return ids if self.processor.is_byte(ids[0]) else [self.processor.unk_id()]

    def _unigram_step(self, previous: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_step(self, previous: str, piece: str) -> float:
        symbols = list(previous + piece)
        while len(symbols) > 1:
            ranks = [
                self._scores.get(a + b, UNREACHABLE_SCORE) for a, b in pairwise(symbols)
            ]
            if (best_rank := max(ranks)) == UNREACHABLE_SCORE:
                break
            pos = ranks.index(best_rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return (
            0.0
            if symbols == ([previous, piece] if previous else [piece])
            else UNREACHABLE_SCORE
        )


def _restore_spaces(text: str) -> str:
    """Replace U+2581 space markers with plain spaces.

    The marker shares its leading UTF-8 byte with curly quotes, which would hide chunk boundaries.
    """
    return text.replace(_SPACE_MARK, " ")


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs. Needed because sentencepiece hides the model type."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
