"""Aggregate events into pass counts, and convert the counts to fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.operators.keys import has_null
from passnet.schemas import FACT_KEY


def completed_passes(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, match, passer, recipient and team per completed pass, keeping nulls and duplicates."""
    completed = events.filter(event.is_completed_pass())
    return completed.select(
        *extra_cols, event.match_id(), event.passer(), event.recipient(), event.team()
    )


def pass_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count completed passes per match, passer, recipient and team, within each ``by`` group."""
    return (
        completed_passes(events, *by)
        .groupBy(*by, *FACT_KEY, "team")
        .agg(F.count("*").alias("pass_count"))
    )


def validate_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a rejection ``reason``, null for valid rows. The fact key excludes team and must be non-null and unique.

    If a player pair appears under several teams in one match, the highest count is valid, with ties broken by team
    descending. The others are marked 'duplicate_key', and rows with a null key column are marked 'null_key'.
    """
    # Window partitions stay small: a key has one row per team, regardless of its number of passes.
    dedup_window = Window.partitionBy(*by, *FACT_KEY).orderBy(
        F.desc("pass_count"), F.desc("team")
    )
    reason = F.when(has_null(FACT_KEY), "null_key").when(
        F.row_number().over(dedup_window) > 1, "duplicate_key"
    )
    return counts.withColumn("reason", reason)


def filter_valid_counts(validated_counts: DataFrame) -> DataFrame:
    """Return the counts that passed validation."""
    return validated_counts.filter(F.col("reason").isNull()).drop("reason")


def filter_invalid_counts(validated_counts: DataFrame) -> DataFrame:
    """Return the counts that failed validation, with their ``reason``."""
    return validated_counts.filter(F.col("reason").isNotNull())


def counts_to_facts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one count per match, passer and recipient within each ``by`` group; see ``validate_counts``."""
    return filter_valid_counts(validate_counts(counts, by))
