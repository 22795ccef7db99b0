"""Refresh the lake whenever an ingestion batch completes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from passnet.plans.ingestion import ingest
from passnet.plans.lake import Lake
from passnet.plans.refresh import ProgressCallback, apply_batches, log_progress
from passnet.sources.bronze import BronzeLayer
from passnet.sources.feed import Feed
from passnet.streaming.runner import run_stream

BATCHES_PER_TRIGGER = 100


def stream_completed_batches(
    bronze: BronzeLayer,
    handler: Callable[[list[str]], None],
    output_dir: str,
    interval: str | None,
    per_trigger: int,
) -> StreamingQuery:
    """Stream the manifests and call ``handler`` with up to ``per_trigger`` newly completed batch ids at a time."""

    def process_manifests(manifests_df: DataFrame, _: int) -> None:
        handler(
            sorted({row.batch_id for row in manifests_df.select("batch_id").collect()})
        )

    writer = bronze.manifest_stream(per_trigger).writeStream.foreachBatch(
        process_manifests
    )
    return run_stream(bronze.spark, writer, output_dir, interval)


def refresh_on_arrival(
    spark: SparkSession,
    lake_dir: str,
    interval: str | None = None,
    per_trigger: int = BATCHES_PER_TRIGGER,
    pivots: int | None = None,
    on_loaded: ProgressCallback = log_progress,
) -> StreamingQuery:
    """Apply each completed batch to the lake's tables as its manifest arrives; see ``apply_batches``."""
    lake = Lake(spark, lake_dir)
    handler = partial(apply_batches, lake, pivots=pivots, on_loaded=on_loaded)
    return stream_completed_batches(
        lake.bronze, handler, lake_dir, interval, per_trigger
    )


def ingest_and_refresh(
    feed: Feed, seasons_df: DataFrame, lake_dir: str, batch_id: str | None = None
) -> None:
    """Ingest one batch into bronze, then process its manifest to refresh the lake through to gold."""
    spark = seasons_df.sparkSession
    ingest(feed, seasons_df, Lake(spark, lake_dir).bronze.folder, batch_id)
    refresh_on_arrival(spark, lake_dir)
