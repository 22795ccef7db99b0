"""List, read and write files on executors, with one DataFrame row per file.

Spark's built-in writers cannot set file names, and its readers skip empty files, which here indicate
failed downloads that must be reported. A DataFrame listing can also be joined and filtered
before any content is read, so superseded files are never opened and no content is shuffled.
"""

import hashlib
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passnet.functions.paths import decode_uri
from passnet.operators.frames import frame_from_strings
from passnet.scratch import materialize, materialize_measured, new_scratch_path
from passnet.settings import compute_task_count
from passnet.sources.storage import Storage
from passnet.workers import MAX_BATCH_BYTES, map_wide_rows

# File systems that expose partially written files. Object stores expose a file only once it is complete.
_IN_PLACE_WRITE_FILESYSTEMS = ("local", "hdfs")

_URI_SCHEME_PATTERN = r"\A[^:/]*:/*"
_LISTED_AT_ONCE = 10_000


def open_filesystem(uri: str) -> fs.SubTreeFileSystem:
    """Return an Arrow file system rooted at a fully qualified Hadoop path."""
    scheme, _, location = uri.partition(":")
    filesystem, path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
    return fs.SubTreeFileSystem(path, filesystem)


def is_hidden() -> Column:
    """Return whether Spark's readers would silently skip ``path`` as a hidden file."""
    return F.col("path").rlike(r"(\A|/)[_.]")


class ObjectFolder:
    """Provides access to the files under ``root``, each identified by its relative ``path``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Storage(spark).qualify(root)

    def list(self, folders_df: DataFrame) -> DataFrame:
        """List the ``path`` and ``byte_count`` of every file under each ``folder``, ignoring missing folders."""
        num_partitions = folders_df.sparkSession.sparkContext.defaultParallelism
        return self._listed(folders_df.select("folder").repartition(num_partitions))

    def list_all(self, spark: SparkSession) -> DataFrame:
        """List the ``path`` and ``byte_count`` of every file under the root."""
        return self._listed(frame_from_strings(spark, "folder", [""]))

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add each listed file's content as ``payload``."""
        schema = StructType(listing_df.schema.fields[:]).add("payload", "binary")
        return map_wide_rows(
            repartition_listing(listing_df),
            partial(_read_files, self.root),
            schema.toNullable(),
        )

    def scan(
        self,
        reader: DataFrameReader,
        listing_df: DataFrame,
        folders: Sequence[str] = ("",),
    ) -> DataFrame:
        """Read ``folders`` with a Spark reader, adding the source file's ``path`` to each row.

        Spark skips hidden files, so those in ``listing_df`` are read from renamed scratch copies.
        """
        visible_df = self._rows(reader, folders).filter(~is_hidden())
        hidden_files_df = listing_df.filter(is_hidden())
        if hidden_files_df.isEmpty():
            return visible_df
        scratch_folder = ObjectFolder(
            listing_df.sparkSession, new_scratch_path(listing_df.sparkSession, "copies")
        )
        renamed_df = repartition_listing(hidden_files_df).select(
            "path", F.regexp_replace("path", r"(\A|/)", "$1x").alias("copy")
        )
        materialize(
            renamed_df.mapInArrow(
                partial(_copy_files, self.root, scratch_folder.root), renamed_df.schema
            )
        )
        copied_df = scratch_folder._rows(reader, [""]).withColumn(
            "path", F.regexp_replace("path", r"(\A|/)x", "$1")
        )
        return visible_df.unionByName(copied_df)

    def write(self, objects_df: DataFrame) -> DataFrame:
        """Eagerly write each non-null ``payload`` to its ``path``. Each file is written atomically.

        Returns the other columns plus ``byte_count`` and ``sha256``, computed by reading the file back.
        Writes are idempotent, so task retries are safe.
        """
        schema = (
            StructType(objects_df.drop("payload").schema.fields[:])
            .add("byte_count", "long")
            .add("sha256", "string")
        )
        return materialize(
            map_wide_rows(
                objects_df, partial(_write_files, self.root), schema.toNullable()
            )
        )

    def _listed(self, folders_df: DataFrame) -> DataFrame:
        return map_wide_rows(
            folders_df,
            partial(_list_files, self.root),
            "path STRING, byte_count BIGINT",
        )

    def _rows(self, reader: DataFrameReader, folders: Sequence[str]) -> DataFrame:
        df = reader.option("recursiveFileLookup", True).load(
            [f"{self.root}/{folder}" for folder in folders]
        )
        location = F.regexp_replace(
            decode_uri("_metadata.file_path"), _URI_SCHEME_PATTERN, ""
        )
        return df.withColumn(
            "path",
            F.substr(
                location,
                F.lit(len(re.sub(_URI_SCHEME_PATTERN, "", self.root).rstrip("/")) + 2),
            ),
        )


def repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Materialize a listing and repartition it based on the total size of its files."""
    listing_df, metrics = materialize_measured(listing_df, bytes=F.sum("byte_count"))
    num_partitions = min(
        metrics["rows"],
        compute_task_count(listing_df.sparkSession, metrics["bytes"] or 0),
    )
    return listing_df.repartition(max(num_partitions, 1))


def _list_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = open_filesystem(root)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            for entries in batched(
                _iter_file_sizes(filesystem, folder), _LISTED_AT_ONCE
            ):
                paths, sizes = zip(*entries)
                yield pa.record_batch({"path": paths, "byte_count": sizes})


def _iter_file_sizes(
    filesystem: fs.SubTreeFileSystem, folder: str
) -> Iterator[tuple[str, int]]:
    """Iterate over file paths and sizes. Arrow loads a listing all at once, so local folders are walked lazily."""
    if filesystem.base_fs.type_name == "local":
        return _walk_local_dir(filesystem.base_path, folder)
    entries = filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=True, recursive=True)
    )
    return ((entry.path, entry.size) for entry in entries if entry.is_file)


def _walk_local_dir(root: str, folder: str) -> Iterator[tuple[str, int]]:
    with suppress(FileNotFoundError), os.scandir(root + folder) as entries:
        for entry in entries:
            path = posixpath.join(folder, entry.name)
            # A concurrent rename must not abort the traversal.
            with suppress(FileNotFoundError):
                if entry.is_dir():
                    yield from _walk_local_dir(root, path)
                elif entry.is_file():
                    yield path, entry.stat().st_size


def _copy_files(
    root: str, target_root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    source_fs = open_filesystem(root)
    target_fs = open_filesystem(target_root)
    for batch in batches:
        for path, target_path in zip(*batch.to_pydict().values()):
            target_fs.base_fs.create_dir(
                posixpath.dirname(target_fs.base_path + target_path)
            )
            with source_fs.open_input_stream(
                path, None
            ) as source, target_fs.open_output_stream(target_path, None) as target:
                shutil.copyfileobj(source, target)
        yield batch


def _read_file(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = open_filesystem(root)
    for batch in batches:
        payloads, buffered_bytes = [], 0
        for num_read, path in enumerate(batch["path"].to_pylist(), start=1):
            payloads.append(_read_file(filesystem, path))
            buffered_bytes += len(payloads[-1])
            if buffered_bytes >= MAX_BATCH_BYTES or num_read == len(batch):
                yield batch[num_read - len(payloads) : num_read].append_column(
                    "payload", pa.array(payloads, pa.binary())
                )
                payloads, buffered_bytes = [], 0


def write_file_atomically(
    filesystem: fs.SubTreeFileSystem, path: str, payload: bytes
) -> None:
    """Atomically write ``payload`` to ``path``, which must be inside the root folder."""
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"{path!r} leads out of its folder")
    write_path = path
    if filesystem.base_fs.type_name in _IN_PLACE_WRITE_FILESYSTEMS:
        write_path = f"_incoming/{uuid.uuid4().hex}"
        filesystem.create_dir("_incoming")
        if "/" in path:
            filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.write(payload)
    if write_path != path:
        filesystem.move(write_path, path)


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = open_filesystem(root)
    for batch in batches:
        sizes = [None] * len(batch)
        digests = [None] * len(batch)
        for row_index, (path, payload) in enumerate(
            zip(batch["path"].to_pylist(), batch["payload"])
        ):
            if payload.is_valid:
                write_file_atomically(filesystem, path, payload.as_py())
                content = _read_file(filesystem, path)
                sizes[row_index], digests[row_index] = (
                    len(content),
                    hashlib.sha256(content).hexdigest(),
                )
        yield (
            batch.drop_columns("payload")
            .append_column("byte_count", pa.array(sizes, pa.int64()))
            .append_column("sha256", pa.array(digests, pa.string()))
        )
