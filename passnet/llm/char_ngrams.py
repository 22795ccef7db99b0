"""Hashed character n-gram features, stored as a sparse matrix."""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passnet.llm.arrays import GOLDEN_GAMMA, get_bytes_and_offsets, run_offsets
from passnet.llm.words import PUNCTUATION_TO_SPACE

_HASH_FILTER_MASK = (1 << 18) - 1


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, columns: pa.ChunkedArray, values: np.ndarray) -> "SparseRows":
        """Build a matrix from per-row lists of column indices and the concatenated values of all rows."""
        rows = np.repeat(
            np.arange(len(columns), dtype=np.int32),
            pc.list_value_length(columns).to_numpy(),
        )
        return cls(len(columns), rows, pc.list_flatten(columns).to_numpy(), values)

    def offsets(self) -> np.ndarray:
        return np.searchsorted(
            self.rows, np.arange(self.height + 1, dtype=self.rows.dtype)
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], width)


def count_ngrams(
    texts: pa.Array,
    orders: Sequence[int],
    hash_bits: int,
    hash_filter: np.ndarray | None = None,
) -> SparseRows:
    """Count each text's n-grams by ``hash_bits``-bit hash, keeping only hashes that pass ``hash_filter`` if given.

    N-grams are taken from lowercased words padded with a space on each side. All non-alphanumeric ASCII characters
    are treated as spaces.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points = np.frombuffer(
        get_bytes_and_offsets(padded)[0]
        .translate(PUNCTUATION_TO_SPACE)
        .decode()
        .encode("utf-32-le"),
        np.uint32,
    )
    key_dtype = np.int32 if len(texts) << hash_bits < 1 << 31 else np.int64
    row_keys = np.repeat(
        np.arange(len(texts), dtype=key_dtype) << hash_bits,
        pc.utf8_length(padded).to_numpy(),
    )
    in_word = code_points != ord(" ")
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    keys = []
    for order, is_ngram in zip(range(1, max(orders) + 1), _ngram_starts(in_word)):
        hashes = (hashes[:-1] + code_points[order - 1 :]) * GOLDEN_GAMMA
        if order in orders:
            columns = (hashes >> 64 - hash_bits).view(np.int64)
            starts = np.flatnonzero(
                is_ngram
                if hash_filter is None
                else is_ngram & hash_filter.take(columns & _HASH_FILTER_MASK)
            )
            keys.append(row_keys[starts] | columns[starts].astype(key_dtype))
    keys = np.sort(np.concatenate(keys))
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    return SparseRows(
        len(texts), keys >> hash_bits, keys & (1 << hash_bits) - 1, np.diff(offsets)
    )


def build_hash_filter(hashes: np.ndarray) -> np.ndarray:
    """Build an approximate membership filter that accepts all ``hashes`` with few false positives."""
    hash_filter = np.zeros(_HASH_FILTER_MASK + 1, bool)
    hash_filter[hashes & _HASH_FILTER_MASK] = True
    return hash_filter


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _ngram_starts(in_word: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a mask of n-gram starts for each order from 1. N-grams overlap a word and have no interior spaces."""
    yield in_word
    is_start = in_word[:-1] | in_word[1:]
    for interior_offset in count(1):
        yield is_start
        is_start = is_start[:-1] & in_word[interior_offset:-1]
