"""Ragged array helpers: variable-length rows stored as a flat array plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow string or binary array's bytes, and its row offsets."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    dtype = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    _, offsets_buf, data_buf = strings.buffers()
    offsets = np.frombuffer(offsets_buf, dtype, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    data = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def build_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from ``data`` and the byte ``offsets`` of its rows."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def build_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and row ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def gather_and_concat(
    lists: pa.ListArray, indices, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` by ``indices`` and concatenate them per row, as delimited by ``offsets``."""
    gathered = lists.take(indices)
    return build_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def scatter_parts(*parts: tuple[np.ndarray, pa.Array]) -> pa.Array:
    """Merge ``(indices, values)`` parts into one array, placing each value at its index."""
    positions = np.concatenate([indices for indices, _ in parts])
    order = np.empty(len(positions), np.int64)
    order[positions] = np.arange(len(positions))
    return pa.concat_arrays([values for _, values in parts]).take(order)


def numbered(values) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the indices and the dictionary."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of two aligned arrays of integers in ``[0, 2**31)``."""
    keys = np.sort(left.astype(np.int64) << 32 | right)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> 32, keys & 0xFFFFFFFF
