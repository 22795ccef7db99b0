"""Vectorised word tokenization, word sequence fingerprinting, and word span removal."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from passnet.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    lists,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    pack,
    expand_ranges,
)
from passnet.llm.tasks import add_columns, sanitize_text

# Half-open ranges [first, stop) of zero-based word indices.
WORD_SPANS = "ARRAY<STRUCT<first: INT, stop: INT>>"


def _build_byte_mask(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches ``pattern`` and can therefore be part of a word."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_OR_NON_ASCII = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")
PUNCTUATION_TO_SPACE = bytes(
    byte if is_word else ord(" ")
    for byte, is_word in enumerate(ALPHANUMERIC_OR_NON_ASCII)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


class Words:
    """The words (maximal runs of ``alphabet`` bytes) in a batch of texts, indexed consecutively across the batch."""

    def __init__(
        self,
        texts: pa.Array,
        alphabet: bytes = NON_SPACE,
        ignore_ascii_case: bool = False,
    ):
        self._original, self._text_offsets = get_bytes_and_offsets(texts)
        self._data = self._original.lower() if ignore_ascii_case else self._original
        is_word_byte = np.frombuffer(self._data.translate(alphabet), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self._text_offsets] = False
        self._starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self._stops = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, self._text_offsets)
        self.counts = np.diff(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``length`` words within a text."""
        return expand_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of each word sequence, ignoring separators, in constant time per sequence."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the bytes of each span, from its first word through its last."""
        bounds = zip(self._starts[starts].tolist(), self._stops[stops - 1].tolist())
        return [self._data[start:stop] for start, stop in bounds]

    def read_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a ``WORD_SPANS`` column to batch-wide start and stop word indices."""
        base = np.repeat(
            self.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = spans.flatten().flatten()
        return starts.to_numpy() + base, stops.to_numpy() + base

    def write_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Convert sorted, disjoint spans to a count of covered words per text and a ``WORD_SPANS`` column."""
        text_indices = self.owners(starts)
        base = self.offsets[text_indices]
        covered_counts = np.bincount(
            text_indices, stops - starts, len(self.counts)
        ).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - base, stops - base], ["first", "stop"]
        )
        return covered_counts, lists(spans, text_indices, len(self.counts))

    def texts_without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the texts with sorted, disjoint spans removed. Surrounding separators are kept, so no words merge."""
        byte_starts = self._starts[starts]
        byte_stops = self._stops[stops - 1]
        retained_ranges = zip([0, *byte_stops.tolist()], [*byte_starts.tolist(), None])
        retained_bytes = b"".join(
            self._original[start:stop] for start, stop in retained_ranges
        )
        offset_shifts = lengths_to_offsets(byte_stops - byte_starts)[
            np.searchsorted(byte_starts, self._text_offsets)
        ]
        return pack(
            np.frombuffer(retained_bytes, np.uint8), self._text_offsets - offset_shifts
        ).view(pa.string())

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of the word hashes times increasing powers of a base, and those powers' modular inverses."""
        count = len(self._starts)
        prefix_sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            self._word_hashes() * np.cumprod(np.full(count, GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(count, _GOLDEN_INVERSE))

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in 8-byte blocks, mixing in each block's distance from the end of the word."""
        uint64_view = np.ndarray(
            len(self._data), "<u8", self._data + bytes(8), strides=1
        )

        def hash_blocks(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            remaining = stops - starts
            return mix64(
                (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self._starts, self._stops)
        long_words = np.flatnonzero(self._stops - self._starts > 8)
        parent_indices, block_indices = expand_ranges(
            1, (self._stops[long_words] - self._starts[long_words] - 1) // 8
        )
        words = long_words[parent_indices]
        np.add.at(
            hashes,
            words,
            hash_blocks(self._starts[words] + 8 * block_indices, self._stops[words]),
        )
        return hashes


def remove_word_spans(
    docs: DataFrame, spans: Column, text_col: str = "text", alphabet: bytes = NON_SPACE
) -> DataFrame:
    """Remove ``spans``, which may overlap or be null, from each text.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (with overlaps merged) and ``kept_text``.
    """

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple:
        words = Words(texts, alphabet)
        merged = merge_intervals(*words.read_spans(spans))
        return words.counts, *words.write_spans(*merged), words.texts_without(*merged)

    schema = f"n_words BIGINT, n_removed BIGINT, removed_spans {WORD_SPANS}, kept_text STRING"
    return add_columns(docs, [sanitize_text(text_col), spans], schema, remove_spans)
