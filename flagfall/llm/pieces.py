"""SentencePiece encoding with streaming Viterbi search, and decoding with a lookup table."""

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm import columnar
from flagfall.llm.chunk_cache import ChunkCache
from flagfall.llm.corpus import sanitize_text
from flagfall.llm.piece_model import PieceModel
from flagfall.llm.viterbi import viterbi_segment
from flagfall.llm.workers import apply_arrow_udf, shared_vocabulary, vocabulary_path

DEFAULT_MODEL = "piece_bpe_32k.model"
_CACHED_CHUNKS = 600_000


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `ids`, `n_ids` and `round_trips` per input row.

    The ids match the sentencepiece library's output, without BOS or EOS tokens. `round_trips` is
    true if decoding reproduces the original text. It is false if normalisation changes the text or
    the text contains the space marker U+2581.

    Null or empty text yields no ids, and long text is never truncated. Null and duplicate `doc_id`
    values are passed through. Other columns are ignored, and empty input returns no rows.
    """
    model = shared_vocabulary(
        docs.sparkSession, model_path or vocabulary_path(DEFAULT_MODEL)
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec = load_codec(model.value)
        ids = codec.encode(texts)
        round_trips = np.array(codec.decode(ids), object) == texts.to_numpy(
            zero_copy_only=False
        )
        n_ids = ids.value_lengths().cast(pa.int64())
        return columnar.records(ids=ids, n_ids=n_ids, round_trips=round_trips)

    schema = "ids array<int>, n_ids bigint, round_trips boolean"
    encoded = apply_arrow_udf(docs.sparkSession, encode_batch, schema, sanitize_text())
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the `ids` column, returning `doc_id` and `text` per input row.

    A null array decodes to an empty string. Null and control ids are skipped, out-of-vocabulary ids
    decode as the unknown piece, and each byte piece that is not valid UTF-8 becomes U+FFFD.
    """
    model = shared_vocabulary(
        encoded_df.sparkSession, model_path or vocabulary_path(DEFAULT_MODEL)
    )
    text = apply_arrow_udf(
        encoded_df.sparkSession,
        lambda ids: pa.array(load_codec(model.value).decode(ids), pa.string()),
        "string",
        F.coalesce(F.array_compact("ids"), F.array()),
    )
    return encoded_df.select("doc_id", text.alias("text"))


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        self._model = PieceModel(content)
        self._processor = processor = self._model.processor
        self._cache = ChunkCache(self._encode_chunk, _CACHED_CHUNKS)
        # Every segmentation splits between two bytes that are never adjacent within a piece. The
        # chunks between these boundaries are independent, so repeated chunks are encoded only once.
        self._parts_pieces = np.ones(1 << 16, bool)
        for piece in self._model.ids:
            self._parts_pieces[[a << 8 | b for a, b in pairwise(piece.encode())]] = (
                False
            )
        self._parts_pieces.reshape(256, 256)[:, 0x80:0xC0] = False

        all_ids = range(processor.get_piece_size())
        bytes_by_id = {
            index: piece.encode() for piece, index in self._model.ids.items()
        }
        surfaces = [
            bytes_by_id.get(index) or self._special_surface(index) for index in all_ids
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_visible = np.zeros(len(all_ids), bool)
        self._is_visible[
            [index for piece, index in self._model.ids.items() if piece.strip(" ")]
        ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalised = map(self._model.normalise, texts.to_numpy(zero_copy_only=False))
        data, offsets = columnar.flatten_bytes(pa.array(normalised, pa.large_string()))
        is_boundary = self._parts_pieces[data[:-1].astype(np.uint16) << 8 | data[1:]]
        encoded = self._cache.encode(data, offsets, is_boundary)
        ids, offsets = encoded.ids, encoded.text_ids()

        # Collapse consecutive unknown characters into a single unknown piece.
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != ids[:-1]) | (ids[1:] != self._processor.unk_id())
        keep_mask[offsets] = True
        n_dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        return columnar.to_list_array(ids[keep_mask[:-1]], offsets - n_dropped_before)

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        ids, offsets = columnar.flatten_lists(id_lists)
        ids = ids.to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        data, byte_offsets = columnar.flatten_bytes(self._surfaces.take(ids))
        # Stripping of leading spaces is model-specific, so let sentencepiece decode the prefix up
        # to and including the first visible piece.
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        prefix_ends = np.minimum(
            visible_indices[np.searchsorted(visible_indices, offsets[:-1])] + 1,
            offsets[1:],
        )
        return [
            self._processor.decode(ids[start:prefix_end].tolist())
            + _decode_utf8(data[byte_offsets[prefix_end] : byte_offsets[end]].tobytes())
            for start, prefix_end, end in zip(
                offsets[:-1], prefix_ends, offsets[1:], strict=True
            )
        ]

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        vocabulary, ids = self._model.ids, []
        for piece in viterbi_segment(chunk.decode(), self._model):
            ids += (
                (vocabulary[piece],)
                if piece in vocabulary
                else self._model.ids_of_unknown(piece)
            )
        return ids

    def _special_surface(self, piece_id: int) -> bytes:
        if self._processor.is_byte(piece_id):
            return bytes.fromhex(self._processor.id_to_piece(piece_id)[3:5])
        return self._processor.decode([piece_id]).encode()


@lru_cache(maxsize=1)
def load_codec(content: bytes) -> PieceCodec:
    """Load the codec once per Python worker so that its tasks share the chunk cache."""
    return PieceCodec(content)


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", content.decode(errors="surrogateescape")
        )
