"""Byte-level BPE using the tokenizers library, with a cache to avoid re-encoding repeated words."""

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from flagfall.llm.chunk_cache import ChunkCache, EncodedBatch

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# A split point depends on at most this many characters of context on either side.
SPLIT_CONTEXT_CHARS = 2

# Non-ASCII whitespace code points, and the last two UTF-8 bytes of each as an integer.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
)
_UNICODE_SPACES += (0x205F, 0x3000)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES
]
_CACHED_CHUNKS = 1_200_000
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſЀ-џ]+")
# A byte-level vocabulary maps printable bytes to themselves, and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_SYMBOLS = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class ByteBpe:
    """A byte-level tokenizer with the GPT-2 split pattern, loaded from its JSON definition.

    That pattern always ends a pre-token between a word and whitespace, between a letter and
    punctuation, and between a single newline and a letter. Tokens before such a boundary do not
    depend on what follows it, so splitting there gives the same IDs as encoding the whole text.
    """

    def __init__(self, definition: bytes) -> None:
        _validate_tokenizer_config(json.loads(definition))
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._merge = self._tokenizer.model.tokenize
        self._cache = ChunkCache(self._encode_chunk, _CACHED_CHUNKS)
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> EncodedBatch:
        """Encode concatenated UTF-8 texts delimited by `offsets`, without adding special tokens."""
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_boundary = (prev_bytes > ord(" ")) & (
            (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
        )
        multibyte_ends = np.flatnonzero(is_boundary & (prev_bytes >= 0x80))
        suffixes = data[multibyte_ends - 1].astype(np.int64) << 8 | data[multibyte_ends]
        is_boundary[multibyte_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary |= (
            is_letter[:-1] & (next_bytes > ord(" ")) & (next_bytes < ord("0"))
        )
        is_boundary[1:] |= (
            is_boundary[:-1] & (prev_bytes[1:] == ord("\n")) & is_letter[2:]
        )
        return self._cache.encode(data, offsets, is_boundary)

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        text = chunk.decode()
        if _PLAIN_WORD.fullmatch(text):
            # Fast path: a single pre-token can go straight to the BPE merges, which halves its cost.
            symbols = chunk.decode("latin-1").translate(_BYTE_SYMBOLS)
            return [token.id for token in self._merge(symbols)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def load_byte_bpe(definition: bytes) -> ByteBpe:
    """Load the tokenizer once per Python worker, so that its tasks share the chunk cache."""
    return ByteBpe(definition)


def _validate_tokenizer_config(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    uses_gpt2_pattern = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_cross_boundary_tokens = any(
        token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s!-/]", token["content"])
        for token in definition["added_tokens"]
    )
    if definition["normalizer"] or has_cross_boundary_tokens or not uses_gpt2_pattern:
        raise ValueError(
            "a byte-level tokenizer with the GPT-2 split pattern is needed"
        )
