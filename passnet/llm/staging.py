"""Staging tables for the intermediate results of corpus-scale jobs, and size-bounded sampling."""

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passnet.scratch import IterationStateStore, materialize_measured
from passnet.session import applied_settings

# A step's shuffle files can be as large as the corpus, so delete them as soon as its result is materialized.
_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Oversample by this factor, because row counts are approximate and the sample size varies.
_OVERSAMPLING_FACTOR = 1.5
_OVERSAMPLING_MARGIN = 30
_HASH_BUCKETS = 1 << 52


def materialize_to_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a table in the shared directory and clean up its shuffle files."""
    return materialize_with_metrics(df)[0]


def materialize_with_metrics(
    df: DataFrame, state_store: IterationStateStore | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_to_table``, but also return metrics from the same pass, including ``rows``.

    If ``state_store`` is given, the result supersedes its previous state.
    """
    with applied_settings(df.sparkSession, _LOW_DISK_SETTINGS):
        return (state_store.advance if state_store else materialize_measured)(
            df, **metrics
        )


def bounded_sample(df: DataFrame, limit: int, by: str | None = None) -> DataFrame:
    """Sample at most ``limit`` distinct rows, stratified equally over the values of the non-null column ``by``.

    Rows are sampled by content hash, so the result is independent of row order and partitioning.
    Only sampled rows are shuffled. Raises ``ValueError`` if ``by`` has more than ``limit`` distinct values.
    """
    stratum = F.col(by) if by else F.lit("")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_BUCKETS))
    sizes = (
        df.groupBy(stratum)
        .agg(F.approx_count_distinct(bucket))
        .limit(limit + 1)
        .collect()
    )
    if len(sizes) > limit:
        raise ValueError(f"a sample of {limit} rows cannot hold every value of {by}")
    if not sizes:
        return df.limit(0)
    quota = limit // len(sizes)
    fractions = [
        (_OVERSAMPLING_FACTOR * quota + _OVERSAMPLING_MARGIN) / size
        for _, size in sizes
    ]
    fraction = F.map_from_arrays(
        F.lit([value for value, _ in sizes]), F.lit(fractions)
    )[stratum]
    sampled = df.filter(bucket < fraction * _HASH_BUCKETS).distinct()
    rank = F.row_number().over(Window.partitionBy(stratum).orderBy(bucket, *df.columns))
    return (
        sampled.select(F.struct("*").alias("row"), rank.alias("place"))
        .filter(F.col("place") <= quota)
        .select("row.*")
    )
