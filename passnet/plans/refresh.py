"""Full and incremental refreshes of a lake's tables from bronze."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.concurrency import run_concurrently
from passnet.operators.frames import frame_from_strings, empty_frame
from passnet.operators.passes import (
    filter_valid_counts,
    validate_counts,
    filter_invalid_counts,
)
from passnet.operators.ranking import greatest_per_key
from passnet.plans.gold import rejected_counts, upsert_facts
from passnet.plans.graph import merge_facts, score_graph
from passnet.plans.lake import Lake
from passnet.plans.lease import exclusive
from passnet.plans.metadata import parse_match_lists, load_match_metadata
from passnet.plans.silver import build_silver, count_passes_by_batch, update_silver
from passnet.schemas import FACT_KEY
from passnet.scratch import materialize, scratch_scope
from passnet.sources.storage import Storage

log = logging.getLogger(__name__)

ProgressCallback = Callable[[str], None]


def log_progress(table: str) -> None:
    log.info("%s is loaded", table)


class BatchCommitLog:
    """Commit log with one record per batch that a bronze consumer has fully applied."""

    _SCHEMA = "batch_id STRING, acknowledged_at TIMESTAMP"

    def __init__(self, spark: SparkSession, consumer_dir: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = f"{consumer_dir}/acknowledged"

    def __contains__(self, batch_id: str) -> bool:
        return self._storage.exists(f"{self._folder}/batch-{batch_id}.json")

    def add(self, batch_id: str) -> None:
        record = {
            "batch_id": batch_id,
            "acknowledged_at": datetime.now(UTC).isoformat(),
        }
        self._storage.create_json(f"{self._folder}/batch-{batch_id}.json", record)

    def read(self) -> DataFrame:
        if not self._storage.exists(self._folder):
            return empty_frame(self._spark, self._SCHEMA)
        return self._spark.read.schema(self._SCHEMA).json(self._folder)


def full_refresh(spark: SparkSession, lake_dir: str, pivots: int | None = None) -> None:
    """Rebuild silver from all completed batches and merge it into gold and the graph, while loading match metadata.

    The refresh is idempotent and fails if any load fails. See ``score_players`` for ``pivots``.
    """
    lake = Lake(spark, lake_dir)

    def load_passes() -> None:
        validated = materialize(
            validate_counts(build_silver(spark, lake.bronze.folder, lake.silver.path))
        )
        facts = filter_valid_counts(validated)
        run_concurrently(
            spark,
            lambda: upsert_facts(lake.facts, validated),
            lambda: _load_graph(lake, facts, pivots),
        )

    with exclusive(spark, lake_dir), scratch_scope(spark):
        run_concurrently(
            spark,
            load_passes,
            lambda: load_match_metadata(spark, lake.bronze.folder, lake.matches.path),
        )


def apply_batches(
    lake: Lake,
    batch_ids: Sequence[str],
    pivots: int | None = None,
    on_loaded: ProgressCallback = log_progress,
) -> None:
    """Merge completed batches into every table, reading only their files, then record them in the commit log.

    Rows store their batch id and are never overwritten by an older batch, so batches can be applied in any order
    or grouping and an interrupted run is safe to retry. ``on_loaded`` is called with each table's name after its load.
    """
    spark, bronze = lake.spark, lake.bronze
    commit_log = BatchCommitLog(spark, lake.folder)

    def load_matches(batches: DataFrame) -> None:
        match_lists = bronze.read(bronze.files("matches", batches))
        lake.matches.merge(
            parse_match_lists(match_lists, lake.matches), revision="revision"
        )
        on_loaded("matches")

    with exclusive(spark, lake.folder), scratch_scope(spark):
        pending = [batch_id for batch_id in batch_ids if batch_id not in commit_log]
        if not pending:
            return
        batches = frame_from_strings(spark, "batch_id", pending)
        run_concurrently(
            spark,
            lambda: _load_passes(lake, batches, pivots, on_loaded),
            lambda: load_matches(batches),
        )
        for batch_id in pending:
            commit_log.add(batch_id)


def batch_ledger(lake: Lake) -> DataFrame:
    """Return the fact totals, edge totals and commit record count for each completed batch."""
    batch_stats = lake.bronze.manifests().select("batch_id")
    for table, agg_exprs in (
        (lake.facts, {"fact_rows": F.count("*"), "fact_passes": F.sum("pass_count")}),
        (lake.graph.edges, {"edge_rows": F.count("*"), "edge_weight": F.sum("weight")}),
        (BatchCommitLog(lake.spark, lake.folder), {"acknowledgements": F.count("*")}),
    ):
        totals = (
            table.read()
            .groupBy("batch_id")
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        )
        batch_stats = batch_stats.join(totals, "batch_id", "left")
    return batch_stats.fillna(0)


def _load_passes(
    lake: Lake, batches: DataFrame, pivots: int | None, on_loaded: ProgressCallback
) -> None:
    files = materialize(lake.bronze.files("events", batches))
    validated = materialize(
        validate_counts(
            count_passes_by_batch(lake.bronze, files, lake.silver), ["batch_id"]
        )
    )

    def load_silver() -> None:
        update_silver(lake.silver, files, validated.drop("reason"))
        rejected_counts(lake.facts).upsert(filter_invalid_counts(validated))
        on_loaded("silver")

    def load_gold_then_graph() -> None:
        facts = materialize(
            greatest_per_key(filter_valid_counts(validated), FACT_KEY, ["batch_id"])
        )
        lake.facts.merge(facts, revision="batch_id")
        on_loaded("gold")
        _load_graph(lake, facts, pivots, revision="batch_id")
        on_loaded("graph")

    run_concurrently(lake.spark, load_gold_then_graph, load_silver)


def _load_graph(
    lake: Lake, facts: DataFrame, pivots: int | None, revision: str | None = None
) -> None:
    merge_facts(lake.graph, facts, revision)
    score_graph(lake.spark, lake.graph.folder, pivots)
