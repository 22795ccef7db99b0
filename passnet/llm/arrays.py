"""NumPy and Arrow helpers shared by executor-side code."""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and value of every integer in the given ranges."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, followed by the end offset of the last."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = reduce(
        np.logical_or, (values[1:] != values[:-1] for values in columns)
    )
    return np.flatnonzero(is_boundary)


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals and return them sorted. Adjacent intervals are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_stops[:-1]
    return starts[is_boundary[:-1]], max_stops[is_boundary[1:]]


def find_matching_indices(
    keys: pd.Index, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in the unique ``keys``, and the indices of the matching keys."""
    key_indices = keys.get_indexer(values)
    value_indices = np.flatnonzero(key_indices >= 0)
    return value_indices, key_indices[value_indices]


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    _, offsets, data = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numeric array at ``offsets`` into binary values, avoiding per-element conversion in Spark."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack``, returning the original values and offsets."""
    data, offsets = get_bytes_and_offsets(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize


def lists(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
