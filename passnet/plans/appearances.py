"""Build player appearances from bronze lineups and events: a lineup entry and pass counts per player and match."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.concurrency import run_concurrently
from passnet.functions import json
from passnet.functions.events import is_completed_pass
from passnet.functions.paths import match_id_from_path
from passnet.operators.ranking import greatest_per_key
from passnet.plans.lake import appearance_table, quarantine_table
from passnet.schemas import APPEARANCE_KEY, RAW_EVENT_WITH_IDS_SCHEMA
from passnet.scratch import materialize, materialize_measured, scratch_scope
from passnet.sources import documents
from passnet.sources.bronze import BronzeLayer, filter_json_files, get_latest_files
from passnet.sources.tables import Table

log = logging.getLogger(__name__)

_LINEUP_COLUMNS = ("team", "player", "jersey_number", "pitch_role")
_PASS_PLAYER_ID_FIELDS = {
    "passes_made": "player.id",
    "passes_received": "pass.recipient.id",
}


def rejected_lineups(appearances: Table) -> Table:
    """Return the quarantine table for unreadable lineup files, and for team sheets and entries with no player."""
    return quarantine_table(
        appearances,
        "lineups",
        f"{documents.REJECTS_SCHEMA}, entry_index INT",
        ("batch_id", "object_key"),
    )


def load_appearances(spark: SparkSession, bronze_dir: str, table_dir: str) -> DataFrame:
    """Upsert the latest fully ingested version of every lineup file, and return the table.

    Players are keyed by source id here, so those who share a name stay distinct. A player's last entry per match is
    kept. Completed pass counts are null, not 0, while the match has no readable event file.
    """
    bronze = BronzeLayer(spark, bronze_dir)
    table = appearance_table(spark, table_dir)
    with scratch_scope(spark):
        entries, (passes, covered_matches) = run_concurrently(
            spark, lambda: _entries(bronze, table), lambda: _count_player_passes(bronze)
        )
        joined = entries.join(passes, list(APPEARANCE_KEY), "left").join(
            covered_matches, "match_id", "left"
        )
        count_cols = (
            F.when(F.col("is_covered"), F.coalesce(name, F.lit(0))).alias(name)
            for name in _PASS_PLAYER_ID_FIELDS
        )
        table.merge(
            materialize(joined.select(*APPEARANCE_KEY, *_LINEUP_COLUMNS, *count_cols))
        )
    return table.read()


def _entries(bronze: BronzeLayer, table: Table) -> DataFrame:
    files = bronze.read(get_latest_files(bronze.files("lineups")))
    scanned, metrics = materialize_measured(
        documents.scan_lineups(files), bad=F.count("reason")
    )
    if metrics["bad"]:
        log.warning(
            "%d lineup files, team sheets or entries were set aside", metrics["bad"]
        )
        rejected_lineups(table).upsert(documents.rejected(scanned, "entry_index"))
    entries = _with_match_id(documents.filter_valid_records(scanned))
    return greatest_per_key(
        entries, APPEARANCE_KEY, ["object_key", "element_index", "entry_index"]
    )


def _count_player_passes(bronze: BronzeLayer) -> tuple[DataFrame, DataFrame]:
    """Return completed pass counts by match and player id, and the matches with a readable event file, in one scan."""
    files = materialize(filter_json_files(get_latest_files(bronze.files("events"))))
    is_valid_pass = F.isnull("reason") & is_completed_pass()
    is_unreadable = F.isnull("element_index")
    events = documents.scan_events(
        bronze.read(files), RAW_EVENT_WITH_IDS_SCHEMA
    ).filter(is_valid_pass | is_unreadable)
    endpoints = F.posexplode(
        F.array(
            *(
                json.integer_value(F.col(field))
                for field in _PASS_PLAYER_ID_FIELDS.values()
            )
        )
    )
    touches = events.select(
        "object_key",
        is_unreadable.alias("is_unreadable"),
        endpoints.alias("end", "player_id"),
    )
    count_aggs = (
        F.count_if(F.col("end") == index).alias(name)
        for index, name in enumerate(_PASS_PLAYER_ID_FIELDS)
    )
    counts_by_file = materialize(
        touches.groupBy("object_key", "is_unreadable", "player_id").agg(*count_aggs)
    )
    readable_files = _with_match_id(
        files.join(counts_by_file.filter("is_unreadable"), "object_key", "left_anti")
    )
    passes = (
        _with_match_id(counts_by_file)
        .groupBy(*APPEARANCE_KEY)
        .agg(*(F.sum(name).alias(name) for name in _PASS_PLAYER_ID_FIELDS))
    )
    return passes, materialize(
        readable_files.select("match_id", F.lit(True).alias("is_covered")).distinct()
    )


def _with_match_id(df: DataFrame) -> DataFrame:
    return df.withColumn("match_id", match_id_from_path("object_key"))
