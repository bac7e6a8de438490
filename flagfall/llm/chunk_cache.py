"""Split texts into chunks at token boundaries and cache the encoding of repeated chunks."""

from array import array
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flagfall.llm.columnar import to_binary_array, flatten_bytes

_MAX_CACHED_CHUNK_BYTES = 32


class EncodedBatch(NamedTuple):
    """Token ids and chunk offsets for a batch of texts. Each offset array ends with the total."""

    ids: np.ndarray
    chunk_bytes: np.ndarray
    chunk_ids: np.ndarray
    text_chunks: np.ndarray

    def text_ids(self) -> np.ndarray:
        """Return the offsets of the texts in `ids`."""
        return self.chunk_ids[self.text_chunks]


class ChunkCache(dict[bytes, bytes]):
    """Cache of packed token ids keyed by chunk. Calls `encode_chunk` on a cache miss.

    The cache is trimmed to `capacity` entries (about 170 bytes each) before each batch, so memory
    use does not grow with the corpus.
    """

    def __init__(
        self, encode_chunk: Callable[[bytes], Iterable[int]], capacity: int
    ) -> None:
        super().__init__()
        self._encode_chunk = encode_chunk
        self.capacity = capacity

    def __missing__(self, chunk: bytes) -> bytes:
        packed_ids = array("i", self._encode_chunk(chunk)).tobytes()
        if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            self[chunk] = packed_ids
        return packed_ids

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> EncodedBatch:
        """Encode flattened texts. `is_boundary` marks token boundaries between adjacent bytes."""
        # Evict the newest entries (LIFO), since frequent chunks tend to be seen first.
        while len(self) > self.capacity:
            self.popitem()
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_boundary
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        chunks = to_binary_array(data, starts).dictionary_encode()
        packed_ids = [
            self[chunk] for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, byte_offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(chunks.indices)
        )
        return EncodedBatch(
            ids.view(np.int32),
            starts,
            byte_offsets >> 2,
            np.searchsorted(starts, offsets),
        )
