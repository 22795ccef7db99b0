"""The bronze layer: raw source files, stored in one folder per ingestion batch.

    batch_id=<id>/competitions.json
    batch_id=<id>/matches/competition_id=<c>/season_id=<s>/matches.json
    batch_id=<id>/events/<match_id>.json
    batch_id=<id>/lineups/<match_id>.json
    manifests/<id>.json

A batch is committed once it has a manifest. A manifest without a batch id commits files stored
directly in the bronze folder; they form the batch '', which is treated as the oldest.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet import schemas
from passnet.operators.frames import empty_frame
from passnet.operators.ranking import greatest_per_key
from passnet.sources.objects import ObjectFolder
from passnet.sources.storage import Storage

_BATCH_AND_KEY_PATTERN = r"(?s)\A(?:batch_id=([^/]*)/)?(.*)\z"

# Parquet files, checksums and success markers. All other landed files are parsed as JSON and reported if invalid.
_NON_JSON_FILE_PATTERN = r"(\.parquet|\.crc|/_SUCCESS)\z"


def get_latest_files(files_df: DataFrame) -> DataFrame:
    """Return the file from the latest batch for each object key."""
    return greatest_per_key(files_df, ["object_key"], ["batch_id"])


def filter_json_files(files_df: DataFrame) -> DataFrame:
    """Filter a listing to the files that are read as JSON."""
    return files_df.filter(~F.col("object_key").rlike(_NON_JSON_FILE_PATTERN))


def _parse_batch_and_key(path: Column) -> dict[str, Column]:
    """Extract ``batch_id`` and ``object_key`` from a path relative to the bronze folder."""
    return {
        "batch_id": F.regexp_extract(path, _BATCH_AND_KEY_PATTERN, 1),
        "object_key": F.regexp_extract(path, _BATCH_AND_KEY_PATTERN, 2),
    }


def _build_batch_path(key: Column) -> Column:
    return F.when(F.col("batch_id") == "", key).otherwise(
        F.format_string("batch_id=%s/%s", "batch_id", key)
    )


def _with_path(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("path", _build_batch_path(F.col("object_key")))


class BronzeLayer:
    """Writes, lists and reads the raw files under ``folder`` and manages their batch manifests."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._objects = ObjectFolder(spark, folder)
        self.folder = self._objects.root
        self._manifests = f"{self.folder}/manifests"

    def land(self, objects_df: DataFrame) -> DataFrame:
        """Write each non-null ``payload`` under its ``batch_id`` and ``object_key``; see ``ObjectFolder.write``."""
        return self._objects.write(_with_path(objects_df)).drop("path")

    def files(self, kind: str, batches_df: DataFrame | None = None) -> DataFrame:
        """List the files of one kind, such as 'events', in the given batches (default: all committed batches)."""
        batches_df = self.manifests() if batches_df is None else batches_df
        listing_df = self._objects.list(
            batches_df.select(_build_batch_path(F.lit(kind)).alias("folder")).distinct()
        )
        return listing_df.withColumns(_parse_batch_and_key(F.col("path"))).drop("path")

    def read(self, files_df: DataFrame) -> DataFrame:
        """Read the JSON files in a listing as ``batch_id``, ``object_key`` and ``payload``."""
        json_files_df = filter_json_files(files_df).select(
            "batch_id", "object_key", "byte_count"
        )
        return self._objects.read(_with_path(json_files_df)).select(
            "batch_id", "object_key", "payload"
        )

    def read_parquet_events(self, files_df: DataFrame) -> DataFrame:
        """Read every ``events/*.parquet`` in a listing's batches, adding ``batch_id`` and ``object_key``."""
        folders = [
            row[0]
            for row in files_df.select(_build_batch_path(F.lit("events")))
            .distinct()
            .collect()
        ]
        reader = (
            self.spark.read.format("parquet")
            .schema(schemas.RAW_EVENT_SCHEMA)
            .option("pathGlobFilter", "*.parquet")
        )
        events_df = self._objects.scan(reader, _with_path(files_df), folders)
        return events_df.withColumns(_parse_batch_and_key(F.col("path"))).drop("path")

    def is_started(self, batch_id: str) -> bool:
        """Return whether any file has been written for the batch."""
        return Storage(self.spark).exists(f"{self.folder}/batch_id={batch_id}")

    def is_finished(self, batch_id: str) -> bool:
        """Return whether the batch's manifest exists."""
        return Storage(self.spark).exists(f"{self._manifests}/{batch_id}.json")

    def finish(self, manifest: dict[str, Any]) -> None:
        """Commit a batch by writing its manifest. Write all its files first, as readers pick it up immediately."""
        Storage(self.spark).create_json(
            f"{self._manifests}/{manifest['batch_id']}.json", manifest
        )

    def manifests(self) -> DataFrame:
        """Return one manifest row per committed batch."""
        if not Storage(self.spark).exists(self._manifests):
            return empty_frame(self.spark, schemas.MANIFEST_SCHEMA)
        return self._read_manifests(self.spark.read)

    def batch_sizes(self) -> DataFrame:
        """Return the manifests with the file count and total size of each batch folder."""
        sizes_df = (
            self.files("")
            .groupBy("batch_id")
            .agg(
                F.count("*").alias("landed_files"),
                F.sum("byte_count").alias("landed_bytes"),
            )
        )
        return (
            self.manifests()
            .join(sizes_df, "batch_id", "left")
            .fillna(0, ["landed_files", "landed_bytes"])
        )

    def manifest_stream(self, max_files: int) -> DataFrame:
        """Read the manifests as a stream, with at most ``max_files`` per trigger."""
        Storage(self.spark).make_folder(self._manifests)
        # Override maxFileAge: by default, Spark ignores files more than a week older than the newest one.
        return self._read_manifests(
            self.spark.readStream.options(
                maxFilesPerTrigger=max_files, maxFileAge="36500d"
            )
        )

    def _read_manifests(self, reader: Any) -> DataFrame:
        manifests_df = (
            reader.schema(schemas.MANIFEST_SCHEMA)
            .options(multiLine=True, mode="FAILFAST")
            .json(self._manifests)
        )
        return manifests_df.fillna({"batch_id": ""})
