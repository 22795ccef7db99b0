"""Detect and remove benchmark contamination in training documents.

Documents and benchmark items are normalised the same way: A-Z are lower-cased, and every non-alphanumeric ASCII
character is a word delimiter. The benchmark's word n-grams are broadcast as a hash set and probed with every document
n-gram. Matches are verified word by word to rule out hash collisions. The documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.llm.arrays import (
    find_matching_indices,
    merge_intervals,
    expand_ranges,
    run_offsets,
)
from passnet.llm.staging import materialize_with_metrics
from passnet.llm.tasks import add_columns, share, sanitize_text
from passnet.llm.words import (
    ALPHANUMERIC_OR_NON_ASCII,
    PUNCTUATION_TO_SPACE,
    WORD_SPANS,
    Words,
    remove_word_spans,
)
from passnet.scratch import IterationStateStore
from passnet.settings import IntSetting

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast n-gram set. Larger benchmarks are sharded, with one pass per shard.
BENCHMARK_SHARD_BYTES = IntSetting("spark.passnet.llm.benchmarkShardBytes", 16 << 20)

_ITEM_OVERHEAD_BYTES = 32
_OVERLAP_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, hit_spans {WORD_SPANS}, item_ids ARRAY<STRING>"
)

BenchmarkItem = tuple[str | None, str]


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``benchmark`` items (``item_id``, ``text``).

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Items without words
    have no n-grams. Adds ``n_words``, ``n_hit`` (the number of words covered by a match), ``hit_spans``, and the
    sorted, distinct matching ``item_ids`` as strings. Items with a null id still match but are not listed.
    """
    text = sanitize_text(text_col)
    state_store = IterationStateStore()
    previous_hits = [F.lit(None).cast(WORD_SPANS), F.array().cast("array<string>")]
    for shard_index, items in enumerate(_shard_benchmark(benchmark)):
        if shard_index:
            docs, _ = materialize_with_metrics(docs, state_store)
        ngrams = share(docs.sparkSession, NgramSet(items, window_words))
        docs = add_columns(
            docs, [text, *previous_hits], _OVERLAP_SCHEMA, partial(_scan, ngrams)
        )
        previous_hits = [F.col("hit_spans"), F.col("item_ids")]
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` with no ``benchmark_overlap`` match, unchanged. Null and empty texts are kept."""
    wrapped_df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        benchmark_overlap(wrapped_df, benchmark, window_words)
        .where(F.col("n_hit") == 0)
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Remove matched spans from each text, adding the columns of ``benchmark_overlap`` and ``remove_word_spans``."""
    overlap_df = benchmark_overlap(docs, benchmark, window_words, text_col)
    return remove_word_spans(
        overlap_df, F.col("hit_spans"), text_col, ALPHANUMERIC_OR_NON_ASCII
    )


class NgramSet:
    """Benchmark n-grams indexed by fingerprint, with their words retained to verify matches."""

    def __init__(self, items: list[BenchmarkItem], window_words: int):
        texts = pa.array([text for _, text in items], pa.string())
        words = _normalised_words(texts)
        item_indices, starts = expand_ranges(
            words.offsets[:-1],
            np.maximum(words.counts - window_words + 1, words.counts > 0),
        )
        lengths = np.minimum(words.counts, window_words)[item_indices]
        fingerprints = words.fingerprints(starts, lengths)
        order = np.argsort(fingerprints)

        self._ids = [item_id for item_id, _ in items]
        self._words = _normalised_words(texts)
        self._firsts = starts[order].astype(np.int32)
        self._stops = (starts + lengths)[order].astype(np.int32)
        self._offsets = run_offsets(fingerprints[order])
        self._fingerprints = pd.Index(fingerprints[order][self._offsets[:-1]])
        self._lengths = np.unique(lengths).tolist()

    def hits(
        self, words: Words
    ) -> Iterator[tuple[int, int, int, frozenset[str | None]]]:
        """Yield the text index, start and stop word offsets, and item ids of each verified match in ``words``."""
        for length in self._lengths:
            rows, starts = words.windows(length)
            matched, buckets = find_matching_indices(
                self._fingerprints, words.fingerprints(starts, length)
            )
            passages = words.passages(starts[matched], starts[matched] + length)
            bucket_by_passage = dict(zip(passages, buckets))
            item_ids = {
                passage: self._items_with(passage, bucket)
                for passage, bucket in bucket_by_passage.items()
            }
            for row, start, passage in zip(
                rows[matched].tolist(), starts[matched].tolist(), passages
            ):
                if item_ids[passage]:
                    yield row, start, start + length, item_ids[passage]

    def _items_with(self, passage: bytes, bucket: int) -> frozenset[str | None]:
        """Return the ids of items with an n-gram in this fingerprint bucket that matches ``passage`` word for word."""
        bucket_slice = slice(*self._offsets[bucket : bucket + 2])
        ngrams = self._words.passages(
            self._firsts[bucket_slice], self._stops[bucket_slice]
        )
        item_indices = self._words.owners(self._firsts[bucket_slice])
        target = _split_words(passage)
        return frozenset(
            self._ids[i]
            for i, ngram in zip(item_indices, ngrams)
            if _split_words(ngram) == target
        )


def _shard_benchmark(benchmark: DataFrame) -> Iterator[list[BenchmarkItem]]:
    """Yield the items in one or more shards, each within the size limit unless a single item exceeds it."""
    max_bytes = BENCHMARK_SHARD_BYTES.of(benchmark.sparkSession)
    shard, shard_bytes = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text")
    ).toLocalIterator():
        item_bytes = len(text.encode()) + _ITEM_OVERHEAD_BYTES
        if shard and shard_bytes + item_bytes > max_bytes:
            yield shard
            shard, shard_bytes = [], 0
        shard.append((item_id, text))
        shard_bytes += item_bytes
    yield shard


def _scan(
    ngrams: Broadcast,
    texts: pa.Array,
    earlier_spans: pa.ListArray,
    earlier_ids: pa.ListArray,
) -> tuple:
    """Match ``texts`` against one benchmark shard and merge the results with those of earlier passes."""
    words = _normalised_words(texts)
    starts, stops = (bounds.tolist() for bounds in words.read_spans(earlier_spans))
    id_sets = defaultdict(set)
    for text_index, start, stop, matched_ids in ngrams.value.hits(words):
        starts.append(start)
        stops.append(stop)
        id_sets[text_index].add(matched_ids)
    merged_spans = merge_intervals(
        np.array(starts, np.int64), np.array(stops, np.int64)
    )
    item_ids = [
        sorted(set(ids).union(*id_sets[row]) - {None})
        for row, ids in enumerate(earlier_ids.to_pylist())
    ]
    return words.counts, *words.write_spans(*merged_spans), item_ids


def _normalised_words(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC_OR_NON_ASCII, ignore_ascii_case=True)


def _split_words(passage: bytes) -> list[bytes]:
    return passage.translate(PUNCTUATION_TO_SPACE).split()
