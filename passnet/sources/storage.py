"""Manage data folders and the metadata files that commit them, on any file system accessible to Spark."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_write_guard: ContextVar[Callable[[], None]] = ContextVar("guard", default=lambda: None)


@contextmanager
def guarded(check: Callable[[], None]) -> Iterator[None]:
    """Run ``check`` before each metadata file is committed in this context, so it can raise to abort the commit."""
    token = _write_guard.set(check)
    try:
        yield
    finally:
        _write_guard.reset(token)


def write_parquet(df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder. No success marker is needed, as the path is only published after the write."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        folder, mode="append"
    )


class Storage:
    """Wraps the Hadoop FileSystem API, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def locate(self, path: str) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified ``path``, using Spark's default scheme if it has none."""
        filesystem, hadoop_path = self.locate(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        filesystem, hadoop_path = self.locate(path)
        return filesystem.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        filesystem, hadoop_path = self.locate(path)
        filesystem.mkdirs(hadoop_path)

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last file name in ``folder`` matching the glob ``pattern``, or None."""
        filesystem, hadoop_path = self.locate(f"{folder}/{pattern}")
        sorted_statuses = filesystem.globStatus(hadoop_path)
        return (
            sorted_statuses[len(sorted_statuses) - 1].getPath().getName()
            if sorted_statuses
            else None
        )

    def read_json(self, path: str) -> dict[str, Any]:
        filesystem, hadoop_path = self.locate(path)
        stream = filesystem.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: dict[str, Any]) -> None:
        """Atomically create a single-line JSON file. Raise ``FileExistsError`` if the path already exists."""
        filesystem, hadoop_path = self.locate(path)
        if filesystem.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = self._path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.tmp")
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode() + b"\n")
        finally:
            stream.close()
        _write_guard.get()()
        if filesystem.exists(hadoop_path) or not filesystem.rename(
            temp_path, hadoop_path
        ):
            raise FileExistsError(path)


class ManagedFolder:
    """Creates a uniquely named folder under ``parent``. It can only delete the folder it created."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "passnet-job"):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._filesystem, self._location = Storage(spark).locate(self.path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)


class VersionLog:
    """A folder's versioned metadata log. The highest version is current; publishing supersedes it atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark)
        self._notes = f"{folder}/_versions"

    def current(self) -> tuple[int, dict[str, Any] | None]:
        """Return the current version and its metadata, or ``(0, None)`` if nothing has been published."""
        file_name = self._storage.last_name(self._notes, "*.json")
        if file_name is None:
            return 0, None
        return int(file_name.removesuffix(".json")), self._storage.read_json(
            f"{self._notes}/{file_name}"
        )

    def publish(self, version: int, metadata: dict[str, Any]) -> None:
        """Publish ``metadata`` as ``version``. Raise ``FileExistsError`` if another writer published it first."""
        self._storage.create_json(f"{self._notes}/{version:010d}.json", metadata)
