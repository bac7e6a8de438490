import random
import struct
from collections import Counter
from itertools import cycle, islice, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flagfall.llm import queries
from flagfall.llm.piece_model import PieceModel
from flagfall.llm.pieces import DEFAULT_MODEL, PieceCodec, decode_pieces
from flagfall.llm.viterbi import viterbi_segment
from flagfall.llm.workers import vocabulary_path
from flagfall.session import create_local_df
from tests.llm.corpus import FRAGMENTS, count_rows, generate_prose


@pytest.fixture(scope="module")
def content():
    return Path(vocabulary_path(DEFAULT_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def codec(content):
    return PieceCodec(content)


def make_unigram_model(scores):
    """Serialize a minimal unigram model protobuf with an unknown piece and no byte pieces."""

    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        numeric_fields = struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        return encode_field(0x0A, encode_field(0x0A, text.encode()) + numeric_fields)

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    return (
        b"".join(pieces)
        + encode_field(0x12, b"\x18\x01")
        + encode_field(0x1A, encode_field(0x0A, b"identity"))
    )


def test_corpus_encoding_and_decoding_match_sentencepiece(spark, corpus, library):
    result = queries.sentencepiece_ids(spark, corpus.folder)
    encoded_docs = [
        (doc_id, text or "", library.encode(text or ""))
        for doc_id, text in corpus.documents
    ]
    actual = Counter(
        (i, tuple(ids), n_ids, round_trips)
        for i, ids, n_ids, round_trips in result.collect()
    )
    assert actual == Counter(
        (i, tuple(ids), len(ids), library.decode(ids) == text)
        for i, text, ids in encoded_docs
    )
    decoded = count_rows(decode_pieces(result))
    assert decoded == Counter((i, library.decode(ids)) for i, _, ids in encoded_docs)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_encode_matches_sentencepiece_for_arbitrary_text(library, codec, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(library.encode, texts))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 280) | st.integers(0, 31_999) | st.just(28_705)))
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(library, codec, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded == list(map(library.decode, id_lists))


def test_tie_breaking_on_repeated_characters_matches_sentencepiece(library, codec):
    texts = [character * length + "x" for character in " =a-" for length in range(70)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_segmentation_matches_sentencepiece():
    rng = random.Random(2)
    pieces = [
        "".join(letters) for n in (1, 2, 3, 4) for letters in product("▁abc", repeat=n)
    ]
    pieces = [piece for piece in pieces if len(piece) == 1 or rng.random() < 0.4]
    scores = {piece: -rng.randint(64, 640) / 64 for piece in pieces}
    content = make_unigram_model(scores)
    texts = ["".join(rng.choices("aabbcc ?", k=length)) for length in range(200)]
    codec = PieceCodec(content)
    library = SentencePieceProcessor(model_proto=content)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids) == list(map(library.decode, ids.to_pylist()))


def test_viterbi_finds_best_path_when_paths_never_converge():
    # Whether the input is segmented as ab|ab|a or a|ba|ba depends on its last character.
    model = PieceModel(
        make_unigram_model({"a": -9, "b": -9, "ab": -1, "ba": -1, "bac": -1, "c": -20})
    )
    assert list(viterbi_segment("ab" * 50_000, model)) == ["ab"] * 50_000
    assert list(viterbi_segment("ab" * 50_000 + "ac", model)) == [
        "a",
        *["ba"] * 49_999,
        "bac",
    ]


def test_viterbi_streams_pieces_with_bounded_lookahead(content, library):
    text, consumed = generate_prose(1, 500), []
    infinite_stream = (
        consumed.append(character) or character
        for character in cycle(library.normalize(text))
    )
    emitted_chars = 0
    for piece in islice(viterbi_segment(infinite_stream, PieceModel(content)), 5000):
        emitted_chars += len(piece)
        assert len(consumed) - emitted_chars <= 32


def test_decode_handles_null_empty_and_invalid_ids(spark):
    id_lists = [None, [], [1, None, 264, 2], [264, -1, 32_000], [264, 3 + 0xC3]]
    rows = [{"doc_id": doc_id, "ids": ids} for doc_id, ids in enumerate(id_lists)]
    decoded = decode_pieces(
        create_local_df(spark, rows, {"doc_id": "bigint", "ids": "array<int>"})
    )
    assert [row.text for row in sorted(decoded.collect())] == [
        "",
        "",
        "a",
        "a ⁇  ⁇ ",
        "a�",
    ]
