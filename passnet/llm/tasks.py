"""Helpers for running Python UDFs over texts in size-bounded chunks, with broadcast and caching utilities."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passnet.llm.arrays import run_offsets
from passnet.workers import release_memory

# Input size per chunk. Intermediate arrays are many times larger, and should still fit in the CPU cache.
_CHUNK_BYTES = 512 << 10

# Fixed overhead per row, which bounds the row count of a chunk even when its rows are empty.
_ROW_BYTES = 64


def sanitize_text(column: str) -> Column:
    """Cast ``column`` to a valid UTF-8 string, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of ``text``, for use as a compact join key."""
    return F.unhex(F.sha2(text, 256))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema_ddl: str,
    func: Callable[..., Sequence],
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` without a shuffle. Only ``inputs`` are serialized to Python.

    ``func`` takes one Arrow array per input and returns one array or list per output column.
    The size of the first input determines how many rows it receives per call.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch.field(0)):
                results = zip(func(*batch[chunk].flatten()), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [_as_array(*result) for result in results], fields=fields
                )
        release_memory()

    # explode blocks predicate pushdown, so the optimizer never duplicates the UDF call into a downstream filter.
    udf_result = F.explode(
        F.array(
            compute_udf(
                F.struct(*(col.alias(f"input{n}") for n, col in enumerate(inputs)))
            )
        )
    )
    temp_col = unique_column_name(df, "_added")
    return (
        df.select("*", udf_result.alias(temp_col))
        .drop(*schema.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def chunk_slices(values: pa.Array) -> list[slice]:
    """Split a string, binary or list array into consecutive slices that exceed the size limit by at most one value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    ends = np.cumsum(sizes.fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64)
    return [
        slice(start, stop)
        for start, stop in pairwise(run_offsets(ends // _CHUNK_BYTES).tolist())
    ]


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast ``value`` together with the code of its class, so that executors don't need this package installed."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))


class BoundedCache(dict):
    """Memoizes ``compute`` by key. A miss clears the whole cache once it holds ``limit`` entries."""

    def __init__(self, compute: Callable[[Any], Any], limit: int):
        self._compute, self._limit = compute, limit

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class _CodeShippingWrapper:
    """Serializes the wrapped value with cloudpickle and unpickles as that value."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _as_array(values: pa.Array | np.ndarray | Sequence, field: pa.Field) -> pa.Array:
    return (
        values.cast(field.type)
        if isinstance(values, pa.Array)
        else pa.array(values, field.type)
    )
