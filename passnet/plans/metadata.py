"""Load bronze match lists into the match metadata table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.operators.matches import has_valid_match_id, match_metadata
from passnet.plans.lake import match_table, quarantine_table
from passnet.scratch import materialize_measured, scratch_scope
from passnet.sources import documents
from passnet.sources.bronze import BronzeLayer, get_latest_files
from passnet.sources.tables import MergeCounts, Table

log = logging.getLogger(__name__)


def rejected_matches(matches: Table) -> Table:
    """Return the quarantine table for unreadable match lists and documents that are malformed or have no id."""
    return quarantine_table(
        matches, "lists", documents.REJECTS_SCHEMA, ("batch_id", "object_key")
    )


def load_match_metadata(
    spark: SparkSession,
    bronze_dir: str,
    table_dir: str,
    competition_id: int | None = None,
    season_id: int | None = None,
) -> MergeCounts:
    """Upsert each match list from its latest completed batch, optionally filtered by competition or season."""
    bronze = BronzeLayer(spark, bronze_dir)
    matches = match_table(spark, table_dir)
    match_lists = documents.filter_match_lists(
        get_latest_files(bronze.files("matches")), competition_id, season_id
    )
    with scratch_scope(spark):
        merge_counts = matches.merge(
            parse_match_lists(bronze.read(match_lists), matches).drop("revision")
        )
    log.info("match metadata: %d inserted, %d modified", *merge_counts)
    return merge_counts


def parse_match_lists(match_lists: DataFrame, target_table: Table) -> DataFrame:
    """Parse match lists into one row per match, quarantining malformed input and documents without an id."""
    reason = F.coalesce("reason", F.when(~has_valid_match_id(), "no_match_id"))
    parsed, metrics = materialize_measured(
        documents.scan_matches(match_lists).withColumn("reason", reason),
        bad=F.count("reason"),
    )
    if metrics["bad"]:
        log.warning("%d match lists or documents were set aside", metrics["bad"])
        rejected_matches(target_table).upsert(documents.rejected(parsed))
    return match_metadata(documents.filter_valid_records(parsed))
