"""Streaming jobs that maintain tables from a live event feed.

Late data is included regardless of its delay. Jobs that need individual past events store them in a table, from which
each micro-batch reads only its own matches. This avoids Spark state that would grow with the feed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from passnet.functions import events as event
from passnet.operators.frames import join_null_safe
from passnet.operators.keys import has_null
from passnet.operators.merge import IS_NEW
from passnet.operators.passes import completed_passes
from passnet.operators.skew import join_aggregate_skew_safe
from passnet.schemas import FACT_KEY, PASS_COUNTS_SCHEMA
from passnet.scratch import materialize, scratch_scope
from passnet.sources.tables import InsertOnlyTable, Table
from passnet.streaming.runner import run_stream

_MATCH_TEAM_KEY = ("match_id", "team")
_WINDOWS_SCHEMA = "match_id STRING, team STRING, window_start TIMESTAMP, attempts BIGINT, completed BIGINT, late BIGINT"
_SPELLS_SCHEMA = "match_id STRING, team STRING, first_time TIMESTAMP, last_time TIMESTAMP, passes BIGINT"
_RECEIPTS_SCHEMA = (
    "match_id STRING, pass_event_id BIGINT, receipt_event_id BIGINT, recipient STRING"
)
_SEEN_PASSES_SCHEMA = (
    "match_id STRING, passer STRING, recipient STRING, team STRING, event_id BIGINT"
)
_SEEN_TOUCHES_SCHEMA = "match_id STRING, recipient STRING, slot BIGINT, is_pass BOOLEAN, event_id BIGINT, event_time TIMESTAMP"

_SECONDS_PER_DAY = 86_400

# Width of the time buckets used to join passes to receipts, as a multiple of the maximum delay between them.
_DELAYS_PER_SLOT = 6


def get_live_count_table(spark: SparkSession, table_dir: str) -> Table:
    """Return the output table of ``keep_pass_counts``."""
    return Table(
        spark, table_dir, PASS_COUNTS_SCHEMA, (*FACT_KEY, "team"), unique=False
    )


def get_window_table(spark: SparkSession, table_dir: str) -> Table:
    """Return the output table of ``keep_team_windows``."""
    return Table(
        spark,
        table_dir,
        _WINDOWS_SCHEMA,
        (*_MATCH_TEAM_KEY, "window_start"),
        unique=False,
    )


def get_spell_table(spark: SparkSession, table_dir: str) -> Table:
    """Return the output table of ``keep_passing_spells``."""
    return Table(spark, table_dir, _SPELLS_SCHEMA, _MATCH_TEAM_KEY, unique=False)


def read_receipts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the pass-receipt pairs written by ``keep_pass_receipts``."""
    return _get_distinct_rows_table(spark, table_dir, _RECEIPTS_SCHEMA).read()


def keep_pass_counts(
    events: DataFrame, table_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count completed passes per match, passer, recipient and team, deduplicating redelivered events.

    Each micro-batch recounts the affected matches from their distinct passes, so replays are idempotent.
    Passes are stored before they are counted, so a group without a prior pass has no count to replace.
    """
    spark = events.sparkSession
    seen_table = _get_distinct_rows_table(
        spark, f"{table_dir}/seen", _SEEN_PASSES_SCHEMA
    )
    count_table = get_live_count_table(spark, table_dir)

    def upsert_counts(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            incoming_df = materialize(batch_df.distinct())
            prior_df = _insert_and_get_prior_rows(seen_table, incoming_df)
            new_df = join_null_safe(incoming_df, prior_df, seen_table.key, "left_anti")
            passes_df = prior_df.withColumn(IS_NEW, F.lit(False)).unionByName(
                new_df.withColumn(IS_NEW, F.lit(True))
            )
            grouped = passes_df.filter(F.col("match_id").isNotNull()).groupBy(
                *count_table.key
            )
            count_table.upsert(
                grouped.agg(
                    F.count("*").alias("pass_count"), F.bool_and(IS_NEW).alias(IS_NEW)
                )
            )

    return run_stream(
        spark,
        completed_passes(events, "event_id").writeStream.foreachBatch(upsert_counts),
        table_dir,
        interval,
    )


def keep_team_windows(
    events: DataFrame,
    table_dir: str,
    interval: str | None = None,
    max_lateness: str | None = None,
    minutes: int = 15,
    grace_minutes: int = 10,
) -> StreamingQuery:
    """Count each team's passes per event-time window, and those received more than ``grace_minutes`` after it ends.

    Spark keeps three counters in state per window. If the feed guarantees a maximum delay, ``max_lateness``, such
    as '8 days', sets a watermark that evicts older windows. Rows that arrive behind the watermark may be dropped.
    """
    window_end = (event.time_bucket("event_time", 60 * minutes) + 1) * (60 * minutes)
    is_late = F.col("received_at") > F.timestamp_seconds(
        window_end + 60 * grace_minutes
    )
    windows_df = (
        (events.withWatermark("event_time", max_lateness) if max_lateness else events)
        .filter(event.is_pass())
        .groupBy(
            event.match_id(), event.team(), F.window("event_time", f"{minutes} minutes")
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(event.has_no_outcome()).alias("completed"),
            F.count_if(is_late).alias("late"),
        )
    )
    totals_df = windows_df.withColumn("window_start", F.col("window.start")).drop(
        "window"
    )
    return _upsert_streaming_totals(
        totals_df, get_window_table(events.sparkSession, table_dir), interval
    )


def keep_passing_spells(
    events: DataFrame,
    table_dir: str,
    interval: str | None = None,
    gap_seconds: int = 15,
) -> StreamingQuery:
    """Sessionize each team's completed passes into spells, with consecutive passes at most ``gap_seconds`` apart.

    A late pass can merge two spells that were written long ago, which Spark's session windows cannot retract.
    The table therefore serves as the state: each micro-batch rewrites the spells of the affected teams and matches.
    """
    spark = events.sparkSession
    spell_table = get_spell_table(spark, table_dir)

    def upsert_spells(batch_df: DataFrame, batch_id: int) -> None:
        # Passes in the same gap-sized time bucket always share a spell, so pre-aggregating bounds a team's rows per day.
        buckets_df = batch_df.groupBy(
            *_MATCH_TEAM_KEY, event.time_bucket("event_time", gap_seconds).alias("slot")
        ).agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("passes"),
        )
        with scratch_scope(spark):
            incoming_df = materialize(buckets_df.drop("slot"))
            spell_table.upsert(
                _merge_spells(
                    _get_matching_rows(
                        spell_table, incoming_df, _MATCH_TEAM_KEY
                    ).unionByName(incoming_df),
                    gap_seconds,
                ),
                step=batch_id,
            )

    passes_df = completed_passes(events, "event_time").filter(
        ~has_null(["team", "event_time"])
    )
    return run_stream(
        spark,
        passes_df.select(*_MATCH_TEAM_KEY, "event_time").writeStream.foreachBatch(
            upsert_spells
        ),
        table_dir,
        interval,
    )


def keep_pass_receipts(
    events: DataFrame,
    table_dir: str,
    interval: str | None = None,
    within_seconds: int = 5,
) -> StreamingQuery:
    """Join each completed pass to its recipient's ball receipts in the next ``within_seconds``, deduplicating pairs.

    The join key includes a time bucket (``slot``) as well as match and player, so a pass is only compared with nearby
    receipts. A receipt near the start of a bucket is replicated into the previous one. A micro-batch therefore needs
    only the stored touches between its first and last bucket in each match.
    """
    spark = events.sparkSession
    join_keys = ["match_id", "recipient", "slot"]
    seen_table = _get_distinct_rows_table(
        spark, f"{table_dir}/seen", _SEEN_TOUCHES_SCHEMA
    )
    pair_table = _get_distinct_rows_table(spark, table_dir, _RECEIPTS_SCHEMA)
    in_time_range = F.expr(
        f"receipt_time >= pass_time AND receipt_time <= pass_time + INTERVAL {within_seconds} SECONDS"
    )

    def insert_pairs(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            incoming_df = materialize(batch_df.distinct())
            candidates_df = _insert_and_get_prior_rows(
                seen_table, incoming_df, along="slot"
            ).unionByName(incoming_df)
            passes_df, receipts_df = (
                candidates_df.filter(
                    F.col("is_pass") == (kind == "pass")
                ).withColumnsRenamed(
                    {"event_id": f"{kind}_event_id", "event_time": f"{kind}_time"}
                )
                for kind in ("pass", "receipt")
            )
            pairs_df = (
                passes_df.join(receipts_df, join_keys)
                .filter(in_time_range)
                .select(*pair_table.key)
                .distinct()
            )
            pair_table.insert_missing(pairs_df, among=pair_table.read_for(incoming_df))

    bucket_seconds = _DELAYS_PER_SLOT * within_seconds
    is_pass = event.is_completed_pass()
    earliest_pass_time = F.unix_seconds("event_time") - F.when(is_pass, 0).otherwise(
        within_seconds
    )
    buckets = F.sequence(
        F.floor(earliest_pass_time / bucket_seconds),
        event.time_bucket("event_time", bucket_seconds),
    )
    is_receipt = F.col("type.name") == "Ball Receipt"
    recipient = F.when(is_pass, F.col("pass.recipient.name")).when(
        is_receipt, F.col("player.name")
    )
    derived_cols = {
        "recipient": recipient,
        "slot": F.explode(buckets),
        "is_pass": is_pass,
    }
    touches_df = events.filter(
        recipient.isNotNull() & F.col("event_time").isNotNull()
    ).select(
        event.match_id(),
        *(column.alias(name) for name, column in derived_cols.items()),
        "event_id",
        "event_time",
    )
    return run_stream(
        spark, touches_df.writeStream.foreachBatch(insert_pairs), table_dir, interval
    )


def _get_distinct_rows_table(spark: SparkSession, table_dir: str, schema: str) -> Table:
    """Return an insert-only table keyed on all of its columns."""
    return InsertOnlyTable(
        spark, table_dir, schema, tuple(StructType.fromDDL(schema).names), unique=False
    )


def _insert_and_get_prior_rows(
    seen_table: Table, incoming_df: DataFrame, along: str | None = None
) -> DataFrame:
    """Insert unseen rows into ``seen_table`` and return its prior rows for the same matches, using a single scan."""
    prior_df = (
        materialize(_get_matching_rows(seen_table, incoming_df, ["match_id"], along))
        if seen_table.version()
        else seen_table.read()
    )
    seen_table.insert_missing(incoming_df, among=prior_df)
    return prior_df


def _get_matching_rows(
    table: Table, incoming_df: DataFrame, keys: Sequence[str], along: str | None = None
) -> DataFrame:
    """Return the rows of ``table`` that match ``incoming_df`` on ``keys``.

    With ``along``, keep only rows whose value in that column is within the incoming min/max range for their key.
    """
    existing_df = table.read_for(incoming_df)
    if along is None:
        return join_aggregate_skew_safe(
            existing_df, incoming_df.select(*keys).distinct(), keys, "left_semi"
        )
    bounds_df = incoming_df.groupBy(*keys).agg(
        F.min(along).alias("_first"), F.max(along).alias("_last")
    )
    in_range = F.col(along).between(F.col("_first"), F.col("_last"))
    return (
        join_aggregate_skew_safe(existing_df, bounds_df, keys)
        .filter(in_range)
        .drop("_first", "_last")
    )


def _upsert_streaming_totals(
    totals_df: DataFrame, table: Table, interval: str | None
) -> StreamingQuery:
    """Upsert the totals updated by each micro-batch. They are absolute totals, not deltas, so replays are idempotent."""
    writer = totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return run_stream(table.spark, writer, table.path, interval)


def _merge_spells(spells_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge partial spells within each day, then across midnight, so that no task sorts all rows of a skewed team."""
    first_day, last_day = (
        event.time_bucket(time_col, _SECONDS_PER_DAY)
        for time_col in ("first_time", "last_time")
    )
    exploded_df = spells_df.withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    counted_once_df = exploded_df.withColumn(
        "passes", F.when(F.col("day") == first_day, F.col("passes")).otherwise(0)
    )
    daily_df = _merge_spells_within_days(counted_once_df, gap_seconds)

    day_start = F.col("day") * _SECONDS_PER_DAY
    seconds_to_boundary = F.least(
        F.unix_seconds("first_time") - day_start,
        day_start + _SECONDS_PER_DAY - F.unix_seconds("last_time"),
    )
    regrouped_df = daily_df.withColumn(
        "day", F.when(seconds_to_boundary > gap_seconds, F.col("day"))
    )
    return _merge_spells_within_days(regrouped_df, gap_seconds).drop("day")


def _merge_spells_within_days(spells_df: DataFrame, gap_seconds: int) -> DataFrame:
    window_spec = Window.partitionBy(*_MATCH_TEAM_KEY, "day").orderBy(
        "first_time", "last_time"
    )
    previous_end = F.max("last_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = (
        F.unix_micros("first_time") - F.unix_micros(previous_end)
        > gap_seconds * 1_000_000
    )
    numbered_df = spells_df.withColumn("opens", is_new_spell).withColumn(
        "spell", F.count_if("opens").over(window_spec)
    )
    merged_df = numbered_df.groupBy(*_MATCH_TEAM_KEY, "day", "spell").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("passes").alias("passes"),
    )
    return merged_df.drop("spell")
