"""Incrementally maintain mergeable summaries of the event feed."""

from pyspark.sql import DataFrame

from passnet.reports.sketches import (
    LINK_SUMMARIES_SCHEMA,
    LINK_SUMMARY_KEY,
    build_link_summaries,
    merge_link_summaries,
)
from passnet.sources.tables import Table


def add_link_summaries(events: DataFrame, table_dir: str, delivery: int) -> DataFrame:
    """Merge a batch of events into the stored summaries per team and year, and return the updated summaries.

    ``delivery`` is an increasing sequence number. Batches at or below the last applied number are skipped.
    """
    table = Table(
        events.sparkSession,
        table_dir,
        LINK_SUMMARIES_SCHEMA,
        LINK_SUMMARY_KEY,
        unique=False,
    )
    table.upsert(
        merge_link_summaries(table.read(), build_link_summaries(events)), step=delivery
    )
    return table.read()
