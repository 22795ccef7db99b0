"""Exact substring deduplication: remove long repeated word sequences using matching statistics on suffix automata.

The corpus is matched against itself. Streaming every document through automata of the whole corpus would be quadratic,
so window fingerprint counts prune both sides first. The reference side keeps two occurrences of each repeated
fingerprint, in the shard of the first block that contains it, which bounds every shard by the block size. Each
candidate segment is streamed through the only shard that can match it. Fingerprints only select candidates: the
automata decide what is removed by comparing the actual words.

The automata of the hottest shards are broadcast, up to a size limit, so widely duplicated passages are matched without
a shuffle. The remaining shards, whose total size grows with the corpus, are shuffled together with their segments.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.llm.arrays import find_matching_indices, run_offsets
from passnet.llm.census import BLOCK_BYTES, Corpus
from passnet.llm.staging import materialize_to_table
from passnet.llm.suffix_automaton import SuffixAutomaton
from passnet.llm.tasks import text_digest, share, sanitize_text, unique_column_name
from passnet.llm.words import Words, remove_word_spans
from passnet.settings import IntSetting

MIN_WORDS = 35

# Size limit on the reference text whose automata are broadcast. They use about 50x as much memory in each worker.
BROADCAST_REFERENCE_BYTES = IntSetting(
    "spark.passnet.llm.broadcastReferenceBytes", 2 << 20
)

_MAX_BROADCAST_SHARDS = 1000

# Number of occurrences needed to confirm a duplicate.
_DUPLICATE_THRESHOLD = 2

_SEGMENT_SCHEMA = (
    "digest BINARY, first BIGINT, shard BIGINT, reference_copies BIGINT, passage BINARY"
)
_SPAN_SCHEMA = "digest BINARY, first INT, stop INT"


def remove_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, text_col: str = "text"
) -> DataFrame:
    """Remove every word inside a sequence of ``min_words`` words that also occurs elsewhere in the input.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first. The
    other occurrence may be in the same text, even overlapping, or in a duplicate row. Nothing is removed from shorter,
    empty or null texts. Adds ``n_words``, ``n_removed``, the maximal ``removed_spans`` and ``kept_text``.
    """
    hash_fn = partial(_window_fingerprints, min_words)
    segment_fn = partial(_build_candidate_segments, min_words)
    segments = materialize_to_table(
        Corpus(docs, text_col).census(
            hash_fn, _encode_shard_and_prior_count, segment_fn, _SEGMENT_SCHEMA
        )
    )
    join_key = unique_column_name(docs, "_digest")
    spans_col = unique_column_name(docs, "_spans")
    by_text = _find_duplicate_spans(segments, min_words).groupBy(
        F.col("digest").alias(join_key)
    )
    spans_df = materialize_to_table(
        by_text.agg(F.collect_list(F.struct("first", "stop")).alias(spans_col))
    )
    joined_df = docs.withColumn(join_key, text_digest(sanitize_text(text_col))).join(
        spans_df, join_key, "left"
    )
    return remove_word_spans(joined_df, F.col(spans_col), text_col).drop(
        join_key, spans_col
    )


def _find_duplicate_spans(segments: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicate spans in all candidate segments."""
    size = F.octet_length("passage")
    in_reference = F.col("reference_copies") > 0
    shard_stats = materialize_to_table(
        segments.groupBy("shard").agg(
            F.sum(F.when(in_reference, size).otherwise(0)).alias("reference_bytes"),
            F.sum(F.when(in_reference, 0).otherwise(size)).alias("demand_bytes"),
        )
    )
    is_broadcast = F.col("shard").isin(_select_broadcast_shards(shard_stats))
    spans_df = _match_by_broadcast(segments.where(is_broadcast), min_words)
    return spans_df.unionByName(
        _match_by_shuffle(
            segments.where(~is_broadcast).join(shard_stats, "shard"), min_words
        )
    )


def _select_broadcast_shards(shard_stats: DataFrame) -> list[int]:
    remaining_bytes = BROADCAST_REFERENCE_BYTES.of(shard_stats.sparkSession)
    shard_ids = []
    for row in (
        shard_stats.orderBy(F.desc("demand_bytes"), "shard")
        .limit(_MAX_BROADCAST_SHARDS)
        .collect()
    ):
        if row["reference_bytes"] <= remaining_bytes:
            remaining_bytes -= row["reference_bytes"]
            shard_ids.append(row["shard"])
    return shard_ids


def _match_by_broadcast(segments: DataFrame, min_words: int) -> DataFrame:
    references = defaultdict(list)
    for row in segments.where(F.col("reference_copies") > 0).collect():
        references[row["shard"]].append(row)
    automata = share(
        segments.sparkSession,
        {shard: _build_automaton(rows) for shard, rows in references.items()},
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _match_segments(batch.to_pylist(), automata.value, min_words)

    return segments.mapInArrow(match_batches, _SPAN_SCHEMA)


def _match_by_shuffle(segments: DataFrame, min_words: int) -> DataFrame:
    """Match segments by shard, salting hot shards: each salt gets the full reference and a subset of the segments."""
    n_salts = F.floor(F.col("demand_bytes") / BLOCK_BYTES.of(segments.sparkSession)) + 1
    salt = F.pmod(F.xxhash64("digest", "first"), n_salts)
    target_salts = F.when(
        F.col("reference_copies") > 0, F.sequence(F.lit(0), n_salts - 1)
    ).otherwise(F.array(salt))
    salted_df = segments.withColumn("slice", F.explode(target_salts)).withColumn(
        "is_streamed", F.col("slice") == salt
    )

    def match_group(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        automata = {
            rows[0]["shard"]: _build_automaton(
                row for row in rows if row["reference_copies"]
            )
        }
        return pa.table(
            _match_segments(
                (row for row in rows if row["is_streamed"]), automata, min_words
            )
        )

    return salted_df.groupBy("shard", "slice").applyInArrow(match_group, _SPAN_SCHEMA)


def _build_automaton(reference_rows: Iterable[Mapping]) -> SuffixAutomaton:
    return SuffixAutomaton(
        (bytes(row["passage"]).split(), row["reference_copies"])
        for row in reference_rows
    )


def _match_segments(
    segments: Iterable[Mapping], automata: Mapping[int, SuffixAutomaton], min_words: int
) -> pa.RecordBatch:
    spans = [
        {
            "digest": row["digest"],
            "first": row["first"] + start,
            "stop": row["first"] + stop,
        }
        for row in segments
        for start, stop in zip(
            *automata[row["shard"]].repeated_spans(row["passage"].split(), min_words)
        )
    ]
    schema = pa.schema({"digest": pa.binary(), "first": pa.int32(), "stop": pa.int32()})
    return pa.RecordBatch.from_pylist(spans, schema)


def _window_fingerprints(min_words: int, block: pa.RecordBatch) -> np.ndarray:
    words = Words(block["text"])
    text_idx, starts = words.windows(min_words)
    return np.repeat(
        words.fingerprints(starts, min_words), _capped_copy_counts(block)[text_idx]
    )


def _encode_shard_and_prior_count(repeated: pd.DataFrame) -> pd.Series:
    """Pack a fingerprint's first block and its capped occurrence count in earlier blocks into one integer."""
    by_fingerprint = repeated.groupby("fingerprint", sort=False)
    prior_counts = (by_fingerprint["count"].cumsum() - repeated["count"]).clip(
        upper=_DUPLICATE_THRESHOLD
    )
    return (
        by_fingerprint["block"].transform("min") * (_DUPLICATE_THRESHOLD + 1)
        + prior_counts
    )


def _build_candidate_segments(
    min_words: int, block: pa.RecordBatch, repeated: pd.Index, answers: np.ndarray
) -> dict:
    """Merge consecutive candidate windows with the same shard and reference copy count into segments."""
    words = Words(block["text"])
    text_idx, starts = words.windows(min_words)
    candidate_idx, fingerprint_idx = find_matching_indices(
        repeated, words.fingerprints(starts, min_words)
    )
    text_idx = text_idx[candidate_idx]
    starts = starts[candidate_idx]
    shards, prior_counts = np.divmod(answers[fingerprint_idx], _DUPLICATE_THRESHOLD + 1)
    copies = _capped_copy_counts(block)[text_idx]
    prior_counts += (
        pd.Series(copies).groupby(fingerprint_idx, sort=False).cumsum().to_numpy()
        - copies
    )
    reference_copies = np.where(prior_counts < _DUPLICATE_THRESHOLD, copies, 0)
    offsets = run_offsets(
        text_idx, starts - np.arange(len(starts)), shards, reference_copies
    )
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    return {
        "digest": block["digest"].take(text_idx[first_idx]),
        "first": starts[first_idx] - words.offsets[text_idx[first_idx]],
        "shard": shards[first_idx],
        "reference_copies": reference_copies[first_idx],
        "passage": words.passages(starts[first_idx], starts[last_idx] + min_words),
    }


def _capped_copy_counts(block: pa.RecordBatch) -> np.ndarray:
    return np.minimum(block["copies"].to_numpy(), _DUPLICATE_THRESHOLD)
