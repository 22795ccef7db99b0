"""Build word shingle sets ordered by ascending frequency, and compute their pairwise overlap."""

from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.llm.arrays import (
    GOLDEN_GAMMA,
    lists,
    find_matching_indices,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
)
from passnet.llm.census import Corpus
from passnet.llm.words import Words

# A token is a shingle's frequency class followed by this many bits of its fingerprint.
_FINGERPRINT_BITS = 56
_CLASSES_PER_DOUBLING = 3

# Recursion depth of the suffix filter. Xiao et al. (2008) find that going deeper is not worth the cost.
_SUFFIX_DEPTH = 2


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per distinct text: ``text_id``, ``digest``, ``first_id`` (minimum id), ``n_shingles``, ``tokens``.

    Tokens are sorted by ascending document frequency, counted over the distinct texts of the whole corpus. Shingles
    unique to one text would sort first, but are omitted from ``tokens`` because they cannot be in any intersection.
    """
    corpus = Corpus(docs, text_col, F.min(id_col).alias("first_id"))
    id_type = corpus.texts.schema["first_id"].dataType.simpleString()
    return corpus.census(
        lambda block: _distinct_shingles(block["text"], shingle_words)[1],
        lambda repeated: repeated.groupby("fingerprint", sort=False)["count"].transform(
            "sum"
        ),
        partial(_sort_tokens_by_frequency, shingle_words),
        f"text_id BIGINT, digest BINARY, first_id {id_type}, n_shingles BIGINT, tokens ARRAY<BIGINT>",
    )


def overlaps(
    lefts: pa.ListArray, rights: pa.ListArray, joined_on: pa.Array, needed: pa.Array
) -> tuple[list]:
    """Return each pair's intersection size, or null if the suffix filter shows that it is below ``needed``."""
    return (
        list(
            map(
                _count_overlap,
                _rows(lefts),
                _rows(rights),
                joined_on.to_pylist(),
                needed.to_pylist(),
            )
        ),
    )


def overlap_upper_bound(
    left: np.ndarray, right: np.ndarray, depth: int = _SUFFIX_DEPTH
) -> int:
    """Return the suffix filter bound: on each side of a pivot, sorted sets overlap by at most the smaller part."""
    if not (depth and len(left) and len(right)):
        return min(len(left), len(right))
    mid = len(left) // 2
    split = right.searchsorted(left[mid])
    pivot_match = int(split < len(right) and right[split] == left[mid])
    bound_below = overlap_upper_bound(left[:mid], right[:split], depth - 1)
    return (
        bound_below
        + pivot_match
        + overlap_upper_bound(left[mid + 1 :], right[split + pivot_match :], depth - 1)
    )


def _count_overlap(
    left: np.ndarray, right: np.ndarray, joined_on: int, needed: int
) -> int | None:
    left_stop = left.searchsorted(joined_on, "right")
    right_stop = right.searchsorted(joined_on, "right")
    if (
        min(left_stop, right_stop)
        + overlap_upper_bound(left[left_stop:], right[right_stop:])
        < needed
    ):
        return None
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def _rows(column: pa.ListArray) -> list[np.ndarray]:
    values = column.flatten().to_numpy()
    return [
        values[start:stop]
        for start, stop in pairwise(lengths_to_offsets(column.value_lengths()))
    ]


def _distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and fingerprints of each text's distinct shingles. A short non-empty text is one shingle."""
    words = Words(texts, ignore_ascii_case=True)
    text_idx, starts = expand_ranges(
        words.offsets[:-1],
        np.maximum(words.counts - shingle_words + 1, words.counts > 0),
    )
    fingerprints = words.fingerprints(
        starts, np.minimum(words.counts, shingle_words)[text_idx]
    )
    dedup_keys = fingerprints + text_idx.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(dedup_keys)
    is_first = np.zeros(len(order), bool)
    is_first[order[run_offsets(dedup_keys[order])[:-1]]] = True
    return text_idx[is_first], fingerprints[is_first]


def _sort_tokens_by_frequency(
    shingle_words: int,
    block: pa.RecordBatch,
    repeated: pd.Index,
    frequencies: np.ndarray,
) -> dict:
    text_idx, fingerprints = _distinct_shingles(block["text"], shingle_words)
    shared, freq_idx = find_matching_indices(repeated, fingerprints)
    classes = (np.log2(frequencies + 0.5) * _CLASSES_PER_DOUBLING).astype(np.int64)
    tokens = classes[freq_idx] << _FINGERPRINT_BITS | (
        fingerprints[shared] >> 64 - _FINGERPRINT_BITS
    ).view(np.int64)
    return {
        **{name: block[name] for name in ("text_id", "digest", "first_id")},
        "n_shingles": np.bincount(text_idx, minlength=len(block)),
        "tokens": lists(
            tokens[np.lexsort((tokens, text_idx[shared]))], text_idx[shared], len(block)
        ),
    }
