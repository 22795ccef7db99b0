"""Keyed merges. All are idempotent, because none deletes a key or increments a stored value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.operators.frames import join_null_safe, union_all
from passnet.operators.skew import prepare_for_skew_join
from passnet.scratch import materialize_measured
from passnet.settings import MAX_BROADCAST_BYTES

ACTIONS = ("inserted", "modified", "unchanged", "untouched")

# Flag column: true for a written row whose key is known to be new, otherwise null or false.
IS_NEW = "_is_new"

# Memory overhead per broadcast key, in addition to the key's own bytes.
_KEY_OVERHEAD_BYTES = 48

_MAX_PUSHDOWN_RANGES = 32


def classify_changes(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    how: str = "full",
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return the key, the ``old`` and ``new`` rows as structs, and the ``action`` that an upsert would take.

    The batch's columns, except ``ignore``, are compared using null-safe equality. With ``how='left'``,
    stored rows with no match in the batch ('untouched') are omitted.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *key,
            F.struct(*(column for column in df.columns if column not in key)).alias(
                name
            ),
        )

    compare_cols = [name for name in batch.columns if name not in (*key, *ignore)]
    old, new = (
        F.struct(*(f"{side}.{name}" for name in compare_cols))
        for side in ("old", "new")
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "untouched")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("modified")
    )
    return (
        pack_values(batch, "new")
        .join(pack_values(stored, "old"), list(key), how)
        .withColumn("action", action)
    )


def changed_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], revision: str | None = None
) -> DataFrame:
    """Return the rows that an upsert must write, with their ``action``.

    Batch values, including nulls, overwrite stored ones; columns found only in ``stored`` are preserved. With
    ``revision``, only a higher revision overwrites, so batches may arrive out of order. A higher revision is written
    even if no other value changes, so that late-arriving older batches cannot overwrite the row.
    """
    changes = classify_changes(
        stored, batch, key, "left", ignore=[revision] if revision else []
    )
    if revision:
        old_revision = F.col(f"old.{revision}")
        new_revision = F.col(f"new.{revision}")
        should_write = old_revision.isNull() | (new_revision > old_revision)
    else:
        should_write = F.col("action") != "unchanged"
    batch_cols = [f"new.{name}" for name in batch.columns if name not in key]
    stored_only_cols = [
        f"old.{name}" for name in stored.columns if name not in batch.columns
    ]
    return changes.filter(should_write).select(
        *key, *batch_cols, *stored_only_cols, "action"
    )


def action_counts(changes: DataFrame, name: str = "rows") -> DataFrame:
    """Return the row count for each of the four actions, including zero counts."""
    counts = changes.agg(
        *(F.count_if(F.col("action") == action).alias(action) for action in ACTIONS)
    )
    return counts.unpivot([], list(ACTIONS), "action", name)


def may_replace() -> Column:
    """Check whether a written row may replace an older one."""
    return ~F.col(IS_NEW).eqNullSafe(True)


def key_bytes(key: Sequence[str]) -> Column:
    """Estimate the memory, in bytes, that a row's key uses when broadcast."""
    return F.octet_length(F.concat_ws("", *key)) + _KEY_OVERHEAD_BYTES


def merge_layers(
    layers: Sequence[DataFrame], key: Sequence[str], replacing_bytes: int
) -> DataFrame:
    """Return each key's rows from the latest layer that contains that key.

    ``replacing_bytes`` is the total ``key_bytes`` of the rows after the first layer that ``may_replace`` another.
    If it is zero, this is a plain union. The keys are broadcast if small enough; otherwise the layers are shuffled.
    """
    if not replacing_bytes:
        return union_all(layers)
    indexed_layers = [
        layer.withColumn("_layer", F.lit(index)) for index, layer in enumerate(layers)
    ]
    latest_by_key = (
        union_all(indexed_layers[1:])
        .filter(may_replace())
        .groupBy(*key)
        .agg(F.max("_layer").alias("_newest"))
    )
    can_broadcast = replacing_bytes <= MAX_BROADCAST_BYTES.of(
        latest_by_key.sparkSession
    )
    latest_by_key = (
        F.broadcast(latest_by_key)
        if can_broadcast
        else prepare_for_skew_join(latest_by_key)
    )
    older_rows = join_null_safe(
        union_all(indexed_layers[:-1]), latest_by_key, key, "left"
    )
    current_rows = older_rows.filter(F.col("_layer") >= F.coalesce("_newest", "_layer"))
    return current_rows.drop("_layer", "_newest").unionByName(layers[-1])


def narrow_to(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Prune stored rows whose ``column`` value is not in the batch, as far as possible without shuffling ``stored``.

    Range predicates covering the batch's values are pushed down to the scan for file skipping.
    If the distinct values are small enough to broadcast, a semi join then filters the rows exactly.
    """
    values, metrics = materialize_measured(
        batch.select(column).distinct(), bytes=F.sum(key_bytes([column]))
    )
    partitioned = values.repartitionByRange(_MAX_PUSHDOWN_RANGES, column).withColumn(
        "_piece", F.spark_partition_id()
    )
    bounds = partitioned.groupBy("_piece").agg(F.min(column), F.max(column)).collect()
    in_range = stored.filter(
        _within(
            F.col(column),
            [(low, high) for _, low, high in sorted(bounds) if low is not None],
        )
    )
    if (metrics["bytes"] or 0) > MAX_BROADCAST_BYTES.of(stored.sparkSession):
        return in_range
    return in_range.join(F.broadcast(values), column, "left_semi").select(
        *stored.columns
    )


def _within(value: Column, ranges: Sequence[tuple]) -> Column:
    """Check whether ``value`` is in one of the ascending ``ranges``, using binary search to limit comparisons."""

    def exclude_gaps(in_bounds: Column, subranges: Sequence[tuple]) -> Column:
        if len(subranges) == 1:
            return in_bounds
        lower = subranges[: len(subranges) // 2]
        upper = subranges[len(subranges) // 2 :]
        return in_bounds & (
            exclude_gaps(value <= lower[-1][1], lower)
            | exclude_gaps(value >= upper[0][0], upper)
        )

    return (
        exclude_gaps(value.between(ranges[0][0], ranges[-1][1]), ranges)
        if ranges
        else F.lit(False)
    )
