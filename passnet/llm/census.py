"""Find which of each text's fingerprints occur more than once in the corpus.

One row per fingerprint would be several times the size of the corpus and prone to skew: a passage shared by a third of
all documents would send a third of those rows to one task. Instead, the distinct texts are stored in blocks of roughly
equal size. Each block pre-aggregates its fingerprints and shuffles them, packed, to buckets of roughly equal size.
A bucket therefore receives a fingerprint at most once per block, and returns results only for the duplicates.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passnet.llm.arrays import pack, run_offsets, unpack
from passnet.llm.staging import materialize_to_table, materialize_with_metrics
from passnet.llm.tasks import text_digest, release_memory, sanitize_text
from passnet.settings import IntSetting

# Bytes of text that a task holds in memory at once. A bucket receives the fingerprints of twice as much text.
BLOCK_BYTES = IntSetting("spark.passnet.llm.blockBytes", 2 << 20)

_BLOCKS_PER_BUCKET = 2
_ROW_OVERHEAD_BYTES = 64

FingerprintFn = Callable[[pa.RecordBatch], np.ndarray]
ResolveFn = Callable[[pd.DataFrame], pd.Series]
FinaliseFn = Callable[[pa.RecordBatch, pd.Index, np.ndarray], dict]


class Corpus:
    """The distinct texts of ``docs``, materialized with ``digest``, ``copies``, ``text_id`` and any ``aggregates``."""

    def __init__(self, docs: DataFrame, text_col: str, *aggregates: Column):
        distinct_texts = docs.groupBy(sanitize_text(text_col).alias("text")).agg(
            F.count("*").alias("copies"), *aggregates
        )
        # Sorting by digest gives a pseudo-random order, so long texts do not cluster in one block.
        sorted_texts = distinct_texts.withColumn(
            "digest", text_digest(F.col("text"))
        ).sortWithinPartitions("digest")
        total_bytes = F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)
        texts, metrics = materialize_with_metrics(
            sorted_texts.withColumn("text_id", F.monotonically_increasing_id()),
            size=total_bytes,
        )
        num_blocks = (metrics["size"] or 0) // BLOCK_BYTES.of(docs.sparkSession) + 1
        self._buckets = num_blocks // _BLOCKS_PER_BUCKET + 1
        self.texts = texts.withColumn(
            "block", F.expr(f"text_id DIV {metrics['rows'] // num_blocks + 1}")
        )

    def census(
        self,
        fingerprint_fn: FingerprintFn,
        resolve_fn: ResolveFn,
        finalise_fn: FinaliseFn,
        schema: str,
    ) -> DataFrame:
        """Count fingerprints across all blocks, then process each block with its duplicate fingerprints.

        ``fingerprint_fn`` returns a block's unsigned 64-bit fingerprints, one per occurrence to be counted.
        ``resolve_fn`` receives the ``block``, ``fingerprint`` and ``count`` of duplicate fingerprints, with all
        rows for each fingerprint and sorted by block, and returns one integer per row.
        ``finalise_fn`` receives a block, its duplicate fingerprints and their resolved values, and returns the
        columns of ``schema`` (DDL) keyed by name.
        """
        num_buckets = self._buckets
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def count_fingerprints(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in pairwise(run_offsets(batch["block"].to_numpy())):
                    yield _partition_by_bucket(
                        batch["block"][start].as_py(),
                        fingerprint_fn(batch[start:stop]),
                        num_buckets,
                    )
            release_memory()

        def resolve_bucket(partial_counts: pa.Table) -> pa.Table:
            duplicates = _find_duplicate_fingerprints(partial_counts)
            return _partition_by_block(
                duplicates, resolve_fn(duplicates).to_numpy(np.int64)
            )

        def finalise_block(block: pa.Table, resolved: pa.Table) -> pa.Table:
            fingerprints, _ = unpack(resolved["fingerprints"], np.uint64)
            resolved_values, _ = unpack(resolved["answers"], np.int64)
            [texts] = block.combine_chunks().to_batches()
            return pa.table(
                finalise_fn(texts, pd.Index(fingerprints), resolved_values)
            ).cast(arrow_schema)

        partial_counts = self.texts.mapInArrow(
            count_fingerprints,
            "bucket BIGINT, block BIGINT, fingerprints BINARY, counts BINARY",
        )
        resolved = partial_counts.groupBy("bucket").applyInArrow(
            resolve_bucket, "block BIGINT, fingerprints BINARY, answers BINARY"
        )
        return (
            self.texts.groupBy("block")
            .cogroup(materialize_to_table(resolved).groupBy("block"))
            .applyInArrow(finalise_block, schema)
        )


def _partition_by_bucket(
    block_id: int, fingerprints: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    fingerprints, counts = np.unique(fingerprints, return_counts=True)
    bucket_ids = ((fingerprints >> 32) * num_buckets >> 32).view(np.int64)
    offsets = run_offsets(bucket_ids)
    key_columns = {
        "bucket": bucket_ids[offsets[:-1]],
        "block": np.full(len(offsets) - 1, block_id),
    }
    packed_columns = {
        "fingerprints": pack(fingerprints, offsets),
        "counts": pack(counts.astype(np.uint32), offsets),
    }
    return pa.record_batch(key_columns | packed_columns)


def _find_duplicate_fingerprints(partial_counts: pa.Table) -> pd.DataFrame:
    fingerprints, offsets = unpack(partial_counts["fingerprints"], np.uint64)
    counts, _ = unpack(partial_counts["counts"], np.uint32)
    block_ids = np.repeat(partial_counts["block"].to_numpy(), np.diff(offsets))
    entries = pd.DataFrame(
        {
            "block": block_ids,
            "fingerprint": fingerprints,
            "count": counts.astype(np.int64),
        }
    )
    duplicates = entries[entries["fingerprint"].duplicated(keep=False) | (counts > 1)]
    # A block that spans two Arrow batches emits two sets of partial counts, so sum them.
    return duplicates.groupby(["block", "fingerprint"], as_index=False).sum()


def _partition_by_block(
    duplicates: pd.DataFrame, resolved_values: np.ndarray
) -> pa.Table:
    block_ids = duplicates["block"].to_numpy()
    fingerprints = duplicates["fingerprint"].to_numpy()
    offsets = run_offsets(block_ids)
    packed_columns = {
        "fingerprints": pack(fingerprints, offsets),
        "answers": pack(resolved_values, offsets),
    }
    return pa.table({"block": block_ids[offsets[:-1]], **packed_columns})
