"""Ingest the match feed into bronze."""

import logging
import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.operators.frames import frame_from_strings, union_all
from passnet.operators.requests import (
    REQUEST_COLUMNS,
    catalogue_requests,
    filter_matches,
    listed_match_ids,
    match_requests,
)
from passnet.scratch import materialize, materialize_measured, scratch_scope
from passnet.sources.bronze import BronzeLayer
from passnet.sources.feed import Feed, with_status
from passnet.sources.tables import Table

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "source_path STRING, object_key STRING, status STRING, byte_count BIGINT, sha256 STRING"


class IngestionFailed(RuntimeError):
    """Raised when ingestion aborts before writing a manifest. ``report`` holds the status of each request made."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def ingest(
    feed: Feed,
    seasons: DataFrame,
    bronze_dir: str,
    batch_id: str | None = None,
    match_ids: Sequence[int] | None = None,
    match_limit: int | None = None,
) -> DataFrame:
    """Ingest the catalogues, events and lineups of ``seasons`` as one batch and return one report row per request.

    Failed matches are reported without stopping the run, but a failed catalogue or an empty match list raises
    ``IngestionFailed``. The manifest is written last. Rerunning an interrupted ``batch_id`` fetches only the
    missing files, and rerunning a completed one is a no-op. Batch ids must increase over time; the default is
    the current timestamp. ``match_ids`` and ``match_limit`` restrict the run to a subset of the listed matches
    and set ``narrowed`` in the manifest.
    """
    spark = seasons.sparkSession
    batch_id = batch_id or datetime.now(UTC).strftime("%Y%m%dT%H%M%S%fZ")
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch_id):
        raise ValueError(f"{batch_id!r} cannot name a batch folder")
    bronze = BronzeLayer(spark, bronze_dir)
    report = Table(
        spark,
        f"{bronze.folder}/reports/{batch_id}",
        _REPORT_SCHEMA,
        ("source_path",),
        unique=False,
    )
    if bronze.is_finished(batch_id):
        return report.read()

    def save_report(*results: DataFrame) -> DataFrame:
        report.replace(union_all(results).select(*report.read().columns))
        return report.read()

    with scratch_scope(spark):
        batch = _Batch(feed, bronze, batch_id)
        requests = catalogue_requests(seasons)
        catalogues = batch.land(requests)
        if not catalogues.filter(F.col("status") != "landed").isEmpty():
            raise IngestionFailed(
                "a catalogue could not be fetched", save_report(catalogues)
            )

        # A season requested twice is ingested once but counted twice.
        match_lists = catalogues.join(
            requests.filter(F.col("kind") == "matches").select("source_path"),
            "source_path",
        )
        matches, metrics = materialize_measured(
            filter_matches(
                listed_match_ids(bronze.read(match_lists)), match_ids, match_limit
            )
        )
        if not metrics["rows"]:
            raise IngestionFailed(
                "the chosen seasons list no match", save_report(catalogues)
            )

        events = batch.land(match_requests(matches, "events"))
        lineups = batch.land(
            match_requests(events.filter(F.col("status") == "landed"), "lineups")
        )
        # Lineups are requested only after the events have landed, so each match has at most one failed request.
        failed_count = (
            save_report(catalogues, events, lineups)
            .filter(F.col("status") != "landed")
            .count()
        )

    if failed_count:
        log.warning(
            "%d matches of batch %s failed; see %s", failed_count, batch_id, report.path
        )
    bronze.finish(
        {
            "batch_id": batch_id,
            "ingested_at": datetime.now(UTC).isoformat(),
            "source": feed.name,
            "layer": "bronze",
            "total_matches": metrics["rows"],
            "failed_matches": failed_count,
            **({} if match_ids is None and match_limit is None else {"narrowed": True}),
        }
    )
    return report.read()


class _Batch:
    """Writer for the bronze batch folder of one ingestion run."""

    def __init__(self, feed: Feed, bronze: BronzeLayer, batch_id: str):
        self._feed = feed
        self._bronze = bronze
        self._batch_id = batch_id
        self._landed_before = None
        if bronze.is_started(batch_id):
            self._landed_before = materialize(
                bronze.files(
                    "", frame_from_strings(bronze.spark, "batch_id", [batch_id])
                )
            )

    def land(self, requests: DataFrame) -> DataFrame:
        """Eagerly fetch, validate and write the response to each distinct request, and return the results."""
        requests = (
            requests.select(*REQUEST_COLUMNS)
            .distinct()
            .withColumn("batch_id", F.lit(self._batch_id))
        )
        if self._landed_before is None:
            return self._fetch(requests)
        join_keys = ["batch_id", "object_key"]
        existing_files = self._bronze.read(
            self._landed_before.join(requests, join_keys, "left_semi")
        ).select(
            *join_keys,
            F.lit("landed").alias("status"),
            F.length("payload").alias("byte_count"),
            F.sha2("payload", 256).alias("sha256"),
        )
        fetched = self._fetch(
            requests.join(self._landed_before, join_keys, "left_anti")
        )
        return fetched.unionByName(
            materialize(requests.join(existing_files, join_keys))
        )

    def _fetch(self, requests: DataFrame) -> DataFrame:
        responses = with_status(self._feed.fetch(requests))
        payload = F.when(F.col("status") == "landed", F.col("body")).alias("payload")
        return self._bronze.land(responses.select(*requests.columns, "status", payload))
