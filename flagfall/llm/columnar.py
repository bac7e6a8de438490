"""Helpers for working with variable-length Arrow values as flat NumPy arrays with offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the items and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from the items between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def records(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_point_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 text to code point offsets."""
    continuation_indices = np.flatnonzero((data & 0xC0) == 0x80)
    return offsets - np.searchsorted(continuation_indices, offsets)
