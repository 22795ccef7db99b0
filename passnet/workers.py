"""Helpers that bound Python worker memory regardless of a task's input size."""

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maximum size of an Arrow batch sent between Spark and Python. A row that exceeds it is still sent whole.
MAX_BATCH_BYTES = 2 << 20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``MAX_BATCH_BYTES``. Spark's default suits narrow rows, not whole files or networks.

    Spark reads this setting at execution time, so it must stay set. A value already set on the session takes precedence.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def map_wide_rows(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on rows that may hold megabytes, using small batches and releasing worker memory afterwards."""

    def map_batches(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(ctypes.c_size_t(0))
