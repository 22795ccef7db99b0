"""Keyed Parquet tables with atomic writes.

Each write creates a new folder and then commits a version log entry that lists the table's current folders. Incomplete
writes are never visible, and files that readers may be using are never overwritten. An upsert writes only its own rows,
so loading a day's matches does not rewrite all earlier seasons. Folders are compacted periodically.
Large folders are range-partitioned by match, so that a merge or a lookup reads only the relevant files.
"""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from passnet.operators.frames import empty_frame, join_null_safe
from passnet.operators.keys import validate_key
from passnet.operators.merge import (
    IS_NEW,
    changed_rows,
    key_bytes,
    may_replace,
    narrow_to,
    merge_layers,
)
from passnet.settings import MAX_GROUP_ROWS
from passnet.sources.storage import ManagedFolder, Storage, VersionLog, write_parquet

# Compact the whole table once the delta folders exceed this fraction of the base folder's row count.
_COMPACTION_RATIO = 0.5

# Below that ratio, compact the delta folders into one whenever there are more than this many.
_FOLD_FOLDERS = 15

# Above this many tasks' worth of rows, a folder is range-partitioned and a table is pre-filtered before a join.
_LARGE_TASKS = 5


class MergeCounts(NamedTuple):
    """The number of rows inserted and modified by a merge."""

    inserted: int
    modified: int


class _TablePart(NamedTuple):
    folder: str
    rows: int
    replacing_bytes: int = 0
    # Set only for adopted folders: maps table column names to source column names, where they differ.
    adopted_names: dict[str, str] | None = None


class _TableState(NamedTuple):
    version: int
    schema: StructType
    parts: list[_TablePart]
    last_step: int = -1


@dataclass(frozen=True)
class Table:
    """A versioned table stored at ``path``. It reads as empty until the first write.

    The table has at least the columns of ``schema`` (DDL) and evolves to include any others that are written.
    An upsert replaces all existing rows with a matching ``key``. If ``unique``, a write with null
    or duplicate keys fails before it is committed.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    unique: bool = True

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist."""
        return self._state().version

    def current_folders(self) -> list[str]:
        """Return the current version's data folders. Any others only serve readers of earlier versions."""
        return [self._location(part) for part in self._state().parts]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._rows(self._state())

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Read the table for a join with ``batch_df``. A large table is filtered to the batch's matches."""
        return self._rows_for(self._state(), batch_df)

    def adopt(
        self, folder: str, schema: str, renamed: Mapping[str, str] | None = None
    ) -> None:
        """Create a table from existing Parquet data, which is validated but never copied or modified.

        ``schema`` (DDL) selects the columns to read from ``folder``, and ``renamed`` maps them to table column names.
        """
        renamed = dict(renamed or {})
        rows = _align_to_schema(
            self.schema,
            self.spark.read.schema(schema).parquet(folder).withColumnsRenamed(renamed),
        )
        count = validate_key(rows, self.key, self.path) if self.unique else rows.count()
        source_names = {target: source for source, target in renamed.items()}
        self._publish(
            _TableState(
                1,
                rows.schema,
                [
                    _TablePart(
                        Storage(self.spark).qualify(folder), count, 0, source_names
                    )
                ],
            )
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        return self._upsert(
            _TableState(self.version(), StructType.fromDDL(self.schema), []),
            rows,
            even_if_empty=True,
        )

    def insert_missing(self, rows: DataFrame, among: DataFrame | None = None) -> int:
        """Insert the rows whose key does not exist yet, using null-safe equality, and return the number inserted.

        Pass ``among`` to avoid a table scan. It must contain every existing row that shares a key with ``rows``.
        """
        state = self._state()
        existing_df = self._rows_for(state, rows) if among is None else among
        missing_df = join_null_safe(
            rows, existing_df.select(*self.key), self.key, "left_anti"
        )
        return self._upsert(state, missing_df.withColumn(IS_NEW, F.lit(True)))

    def upsert(self, rows: DataFrame, step: int | None = None) -> int:
        """Insert ``rows``, replacing existing rows with the same keys, and return the number of rows written.

        An increasing ``step``, such as a micro-batch id, makes the write idempotent: steps already applied are skipped.
        """
        state = self._state()
        if step is None:
            return self._upsert(state, rows)
        return (
            self._upsert(state._replace(last_step=step), rows)
            if step > state.last_step
            else 0
        )

    def merge(self, batch_df: DataFrame, revision: str | None = None) -> MergeCounts:
        """Upsert the new and changed rows of ``batch_df``, preserving existing columns that it lacks.

        With ``revision``, a row never replaces one that has a greater value in that column.
        """
        state = self._state()
        action = F.col("action")
        observation = Observation()
        changes_df = changed_rows(
            self._rows_for(state, batch_df), batch_df, self.key, revision
        ).observe(
            observation,
            *(F.count_if(action == name).alias(name) for name in MergeCounts._fields),
        )
        self._upsert(
            state, changes_df.withColumn(IS_NEW, action == "inserted").drop("action")
        )
        return MergeCounts(**observation.get)

    def _upsert(
        self, state: _TableState, rows: DataFrame, even_if_empty: bool = False
    ) -> int:
        rows = _align_to_schema(state.schema, rows)
        folder = self._new_folder()
        new_part = self._write(rows, folder)
        if self.unique and new_part.rows:
            # Existing rows were validated on write and are replaced on a key match, so only new rows need validation.
            validate_key(self._scan(rows.schema, new_part), self.key, self.path)
        parts = []
        if new_part.rows or even_if_empty or not state.version:
            schema = rows.drop(IS_NEW).schema
            parts = self._fold(
                schema, [*(part for part in state.parts if part.rows), new_part]
            )
            self._publish(
                _TableState(state.version + 1, schema, parts, state.last_step)
            )
        if new_part not in parts:
            folder.remove()
        return new_part.rows

    def _fold(self, schema: StructType, parts: list[_TablePart]) -> list[_TablePart]:
        base, *deltas = parts
        if sum(part.rows for part in deltas) > _COMPACTION_RATIO * base.rows:
            return [self._rewrite(schema, parts)]
        if len(deltas) > _FOLD_FOLDERS:
            return [base, self._rewrite(schema, deltas)]
        return (
            [*parts[:-1], self._rewrite(schema, parts[-1:])]
            if self._is_large(parts[-1:])
            else parts
        )

    def _rewrite(self, schema: StructType, parts: list[_TablePart]) -> _TablePart:
        rows = self._combine(schema, parts)
        if self._is_large(parts):
            # Salt with a hash so that a skewed match can span several range partitions.
            hash_cols = (
                field.name
                for field in schema
                if isinstance(field.dataType, NumericType | StringType)
            )
            rows = rows.repartitionByRange(
                self._lookup_column(), F.xxhash64(*self.key, *hash_cols)
            )
        return self._write(rows, self._new_folder())

    def _is_large(self, parts: list[_TablePart]) -> bool:
        return sum(part.rows for part in parts) > _LARGE_TASKS * MAX_GROUP_ROWS.of(
            self.spark
        )

    def _state(self) -> _TableState:
        version, log_entry = VersionLog(self.spark, self.path).current()
        if log_entry is None:
            return _TableState(version, StructType.fromDDL(self.schema), [])
        parts = [_TablePart(**part) for part in log_entry["parts"]]
        return _TableState(
            version,
            StructType.fromJson(log_entry["schema"]),
            parts,
            log_entry["last_step"],
        )

    def _publish(self, state: _TableState) -> None:
        parts = [part._asdict() for part in state.parts]
        log_entry = {
            "parts": parts,
            "last_step": state.last_step,
            "schema": state.schema.jsonValue(),
        }
        VersionLog(self.spark, self.path).publish(state.version, log_entry)

    def _rows(self, state: _TableState) -> DataFrame:
        if not state.parts:
            return empty_frame(self.spark, state.schema)
        return self._combine(state.schema, state.parts).drop(IS_NEW)

    def _rows_for(self, state: _TableState, batch_df: DataFrame) -> DataFrame:
        rows = self._rows(state)
        return (
            narrow_to(rows, batch_df, self._lookup_column())
            if self._is_large(state.parts)
            else rows
        )

    def _lookup_column(self) -> str:
        """Return the column that batches and lookups filter on. Files are sorted by it for Parquet data skipping."""
        return "match_id" if "match_id" in self.key else self.key[0]

    def _location(self, part: _TablePart) -> str:
        return (
            f"{self.path}/{part.folder}" if part.adopted_names is None else part.folder
        )

    def _scan(self, schema: StructType, part: _TablePart) -> DataFrame:
        source_names = part.adopted_names or {}
        file_schema = StructType(
            [
                StructField(source_names.get(field.name, field.name), field.dataType)
                for field in schema
            ]
        )
        return (
            self.spark.read.schema(file_schema)
            .parquet(self._location(part))
            .toDF(*schema.names)
        )

    def _combine(self, schema: StructType, parts: list[_TablePart]) -> DataFrame:
        layers = [
            self._scan(StructType(list(schema)).add(IS_NEW, "boolean"), part)
            for part in parts
        ]
        return merge_layers(
            layers, self.key, sum(part.replacing_bytes for part in parts[1:])
        )

    def _new_folder(self) -> ManagedFolder:
        return ManagedFolder(self.spark, self.path, "data")

    def _write(self, rows: DataFrame, folder: ManagedFolder) -> _TablePart:
        observation = Observation()
        replacing_bytes = (
            F.when(may_replace(), key_bytes(self.key))
            if IS_NEW in rows.columns
            else key_bytes(self.key)
        )
        sorted_df = rows.sortWithinPartitions(self._lookup_column())
        observed_df = sorted_df.observe(
            observation,
            F.count("*").alias("rows"),
            F.sum(replacing_bytes).alias("bytes"),
        )
        write_parquet(observed_df, folder.path)
        metrics = observation.get
        return _TablePart(
            posixpath.basename(folder.path), metrics["rows"], metrics["bytes"] or 0
        )


class InsertOnlyTable(Table):
    """A table whose rows are never replaced. Compaction drops no rows, so it is deferred until there are many folders."""

    def _fold(self, schema: StructType, parts: list[_TablePart]) -> list[_TablePart]:
        *existing_parts, new_part = parts
        if len(existing_parts) > _FOLD_FOLDERS:
            return super()._fold(schema, parts)
        return [*existing_parts, *super()._fold(schema, [new_part])]


def _align_to_schema(schema: StructType | str, rows: DataFrame) -> DataFrame:
    """Return ``rows`` with the columns of ``schema`` first, filling missing columns with nulls."""
    return empty_frame(rows.sparkSession, schema).unionByName(
        rows, allowMissingColumns=True
    )
