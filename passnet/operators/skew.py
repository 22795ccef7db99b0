"""Data skew detection, plus joins and ordered windows that spread hot keys across tasks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from passnet.operators.frames import join_null_safe, union_all
from passnet.scratch import materialize, materialize_measured
from passnet.settings import MAX_GROUP_ROWS


class GroupSplit(NamedTuple):
    """Rows split by group size. An empty side is None, but at least one side is always set."""

    ordinary: DataFrame | None
    oversized: DataFrame | None
    total_size: int


def split_groups_by_size(
    df: DataFrame,
    keys: Sequence[str],
    row_size: Column,
    limit: int,
    total_size: int | None = None,
) -> GroupSplit:
    """Split out the groups whose ``row_size`` sums to more than ``limit``.

    ``df`` is materialized once. If it is already materialized, pass its ``total_size`` to skip that step.
    """
    if total_size is None:
        df, metrics = materialize_measured(df, size=F.sum(row_size))
        total_size = metrics["size"] or 0
    if total_size <= limit:
        return GroupSplit(df, None, total_size)
    if not keys:
        return GroupSplit(None, df, total_size)
    group_sizes = df.groupBy(*keys).agg(F.sum(row_size).alias("_size"))
    hot_keys, metrics = materialize_measured(
        group_sizes.filter(F.col("_size") > limit), size=F.sum("_size")
    )
    if not metrics["rows"]:
        return GroupSplit(df, None, total_size)
    if metrics["size"] == total_size:
        return GroupSplit(None, df, total_size)
    return GroupSplit(
        join_null_safe(df, hot_keys, keys, "left_anti"),
        join_null_safe(df, hot_keys, keys, "left_semi"),
        total_size,
    )


def join_aggregate_skew_safe(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, handling skewed join keys."""
    return df.join(prepare_for_skew_join(agg_df), list(keys), how)


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate if adaptive query execution (AQE) is on, so a join can spread hot keys across tasks.

    AQE cannot split a skewed join if one side is the direct output of an aggregation. Once materialized, the
    aggregate is broadcast if its actual size allows; otherwise the other side's skewed partitions are split.
    """
    aqe_enabled = (
        agg_df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return materialize(agg_df) if aqe_enabled else agg_df


def with_ordered_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Callable[[WindowSpec], dict[str, Column]] = lambda window: {},
    reach: int = 1,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and window ``columns`` that read at most ``reach`` rows away.

    Ordinary groups use a plain window. Skewed groups are split into blocks of consecutive rows that
    overlap their neighbours by ``reach`` rows, which gives the same result.
    """
    max_rows = MAX_GROUP_ROWS.of(df.sparkSession)
    split = split_groups_by_size(df, keys, F.lit(1), max_rows)
    results = []
    if split.ordinary is not None:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        position = F.row_number().over(window).cast("bigint")
        results.append(
            split.ordinary.withColumns({"position": position, **columns(window)})
        )
    if split.oversized is not None:
        numbered = _number_by_ranges(
            split.oversized, keys, order_by, ranges=split.total_size // max_rows + 1
        )
        first_block, own_block, last_block = (
            F.floor((F.col("position") + offset) / max_rows)
            for offset in (-reach, 0, reach)
        )
        blocks = numbered.withColumn(
            "_block", F.explode(F.sequence(first_block, last_block))
        )
        window = Window.partitionBy(*keys, "_block").orderBy("position")
        results.append(
            blocks.withColumns(columns(window))
            .filter(F.col("_block") == own_block)
            .drop("_block")
        )
    return union_all(results)


def _number_by_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], ranges: int
) -> DataFrame:
    """Number each group's rows within range partitions, then offset by its row count in the preceding partitions."""
    partitioned = materialize(
        df.repartitionByRange(ranges, *keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    range_counts = partitioned.groupBy(*keys, "_range").count()
    offsets = range_counts.select(
        *keys, "_range", (running_total - F.col("count")).alias("_offset")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    with_offsets = join_null_safe(partitioned, offsets, [*keys, "_range"])
    return with_offsets.withColumn(
        "position", F.col("_offset") + local_row_number
    ).drop("_range", "_offset")
