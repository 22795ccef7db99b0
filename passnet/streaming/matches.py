"""Maintain match metadata from a stream of match documents."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from passnet.concurrency import run_concurrently
from passnet.operators.matches import has_valid_match_id, match_metadata
from passnet.plans.lake import match_table, quarantine_table
from passnet.schemas import MATCH_DOCUMENTS_SCHEMA
from passnet.scratch import scratch_scope
from passnet.sources.tables import Table
from passnet.streaming.runner import run_stream


def get_quarantine_table(metadata_table: Table) -> Table:
    """Return the quarantine table for streamed documents without a valid match id."""
    return quarantine_table(
        metadata_table,
        "documents",
        MATCH_DOCUMENTS_SCHEMA,
        ("source_file", "doc_index"),
    )


def keep_match_metadata(
    documents: DataFrame, table_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest document for each match, by source order rather than arrival time."""
    spark = documents.sparkSession
    metadata_table = match_table(spark, table_dir)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            run_concurrently(
                spark,
                lambda: metadata_table.merge(
                    match_metadata(batch_df), revision="revision"
                ),
                lambda: get_quarantine_table(metadata_table).upsert(
                    batch_df.filter(~has_valid_match_id())
                ),
            )

    return run_stream(
        spark, documents.writeStream.foreachBatch(merge_batch), table_dir, interval
    )
