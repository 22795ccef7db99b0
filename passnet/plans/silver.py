"""Aggregate bronze event files into silver: completed passes per match, passer, recipient and team."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.functions.paths import match_id_from_path
from passnet.operators.passes import pass_counts
from passnet.plans.lake import quarantine_table, silver_table
from passnet.schemas import FACT_COLUMNS, FACT_KEY
from passnet.scratch import materialize, materialize_measured, scratch_scope
from passnet.sources import documents
from passnet.sources.bronze import BronzeLayer, get_latest_files
from passnet.sources.edge_csv import export_csv
from passnet.sources.tables import Table

log = logging.getLogger(__name__)

_FILE_KEY = ("batch_id", "object_key")


class NoEventData(RuntimeError):
    """Raised when bronze has no readable JSON or Parquet events."""


def read_silver(silver: Table) -> DataFrame:
    """Read the pass counts, excluding the zero-count marker rows that track each match's latest batch."""
    return silver.read().filter(F.col("pass_count") > 0).select(*FACT_COLUMNS)


def rejected_events(silver: Table) -> Table:
    """Return the quarantine table for unreadable event files and malformed events, with their raw content."""
    return quarantine_table(silver, "events", documents.REJECTS_SCHEMA, _FILE_KEY)


def build_silver(spark: SparkSession, bronze_dir: str, silver_dir: str) -> DataFrame:
    """Overwrite silver with the pass counts from each event file's latest completed batch, and return them.

    Falls back to per-match Parquet files only if no JSON event is readable. Exports a CSV copy to ``<silver_dir>/csv``.
    """
    bronze = BronzeLayer(spark, bronze_dir)
    silver = silver_table(spark, silver_dir)
    with scratch_scope(spark):
        files = get_latest_files(bronze.files("events"))
        per_file_counts, has_valid_events = _count_json_passes(bronze, files, silver)
        if has_valid_events:
            counts = _sum_file_counts(per_file_counts, by=())
        else:
            log.warning("no readable JSON event in %s; trying Parquet", bronze.folder)
            files, metrics = materialize_measured(_filter_parquet_files(files))
            if (
                not metrics["rows"]
                or (events := bronze.read_parquet_events(files)).isEmpty()
            ):
                raise NoEventData(bronze.folder)
            counts = _count_parquet_passes(events, files, by=())
        log.info("silver has %d rows", silver.replace(counts))
    export_csv(read_silver(silver), f"{silver_dir}/csv")
    return read_silver(silver)


def count_passes_by_batch(
    bronze: BronzeLayer, files: DataFrame, target_table: Table
) -> DataFrame:
    """Count passes in the listed event files by ``batch_id``. Each batch falls back to Parquet independently."""
    per_file_counts, _ = _count_json_passes(bronze, files, target_table)
    counts = _sum_file_counts(per_file_counts, ["batch_id"])
    fallback = _filter_parquet_files(files).join(
        per_file_counts.select("batch_id").distinct(), "batch_id", "left_anti"
    )
    if not fallback.isEmpty():
        counts = counts.unionByName(
            _count_parquet_passes(
                bronze.read_parquet_events(fallback), fallback, ["batch_id"]
            )
        )
    return counts


def update_silver(silver: Table, files: DataFrame, counts: DataFrame) -> None:
    """Upsert the latest batch's ``counts`` for each match in ``files``, unless silver has that batch or a newer one."""
    match_id = match_id_from_path(match_id_from_path("object_key", ".parquet")).alias(
        "match_id"
    )
    incoming = files.groupBy(match_id).agg(F.max("batch_id").alias("batch_id"))
    existing = (
        silver.read_for(incoming)
        .groupBy("match_id")
        .agg(F.max("batch_id").alias("held"))
    )
    joined = incoming.join(existing, "match_id", "left")
    updates = materialize(
        joined.filter(
            F.col("held").isNull() | (F.col("batch_id") > F.col("held"))
        ).drop("held")
    )
    marker_rows = updates.withColumn("pass_count", F.lit(0))
    silver.upsert(
        counts.join(updates, updates.columns).unionByName(
            marker_rows, allowMissingColumns=True
        )
    )


def _count_json_passes(
    bronze: BronzeLayer, files: DataFrame, target_table: Table
) -> tuple[DataFrame, bool]:
    """Parse the JSON files and count passes in a single scan, quarantining invalid files and events.

    Returns each file's pass counts, with a zero-count row for its other valid events, and whether any event is valid.
    """
    is_invalid = F.col("reason").isNotNull()
    link = F.when(
        ~is_invalid & event.is_completed_pass(),
        F.struct(event.passer(), event.recipient(), event.team()),
    )
    reject = F.when(is_invalid, F.struct("element_index", "reason", "raw"))
    grouped = documents.scan_events(bronze.read(files)).groupBy(
        *_FILE_KEY, link.alias("link"), reject.alias("reject")
    )
    counts = grouped.agg(F.count(link).alias("pass_count")).select(
        *_FILE_KEY, "link.*", "reject.*", "pass_count"
    )
    per_file_counts, metrics = materialize_measured(counts, bad=F.count_if(is_invalid))
    if metrics["bad"]:
        log.warning("%d event files or elements were set aside", metrics["bad"])
        rejected_events(target_table).upsert(documents.rejected(per_file_counts))
    valid_df = documents.filter_valid_records(per_file_counts).withColumn(
        "match_id", match_id_from_path("object_key")
    )
    return valid_df, metrics["rows"] > metrics["bad"]


def _sum_file_counts(per_file_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum pass counts across files, since several files may map to the same match."""
    nonzero_counts = per_file_counts.filter(F.col("pass_count") > 0)
    return nonzero_counts.groupBy(*by, *FACT_KEY, "team").agg(
        F.sum("pass_count").alias("pass_count")
    )


def _filter_parquet_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("object_key").endswith(".parquet"))


def _count_parquet_passes(
    events: DataFrame, files: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count passes in Parquet events, pre-aggregating per file so that only counts are joined to ``files``."""
    with_source = events.withColumn(
        "source_file", match_id_from_path("object_key", ".parquet")
    )
    return _sum_file_counts(
        pass_counts(with_source, _FILE_KEY).join(
            files.select(*_FILE_KEY), list(_FILE_KEY)
        ),
        by,
    )
