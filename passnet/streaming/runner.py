"""Helpers for reading feeds as streams and starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from passnet.session import applied_settings

# Accepting arbitrarily late data can make state large, so it is kept on disk in RocksDB with
# changelog checkpointing. Values already set on the session take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(input_dir)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start ``writer``, checkpointing in ``output_dir``. Without ``interval``, block until available input is processed."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    missing_settings = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with applied_settings(spark, missing_settings):
        query = (
            writer.option("checkpointLocation", f"{output_dir}/_progress")
            .trigger(**trigger)
            .start()
        )
    if not interval:
        query.awaitTermination()
    return query
