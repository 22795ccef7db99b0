"""Read and write pass counts as RFC 4180 CSV for exchange with other tools."""

import csv
import io
import uuid
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.functions.numbers import parse_integer
from passnet.operators.frames import empty_frame
from passnet.operators.keys import has_null
from passnet.operators.merge import key_bytes
from passnet.schemas import FACT_COLUMNS, FACT_KEY, PASS_COUNTS_SCHEMA
from passnet.scratch import materialize_measured
from passnet.settings import MAX_BROADCAST_BYTES
from passnet.sources.objects import ObjectFolder, is_hidden, open_filesystem
from passnet.sources.storage import VersionLog

CSV_RECORDS_SCHEMA = (
    f"file_name STRING, {PASS_COUNTS_SCHEMA}, count_text STRING, status STRING"
)

# Success markers, checksums, in-progress uploads, and the staging and metadata folders of Spark and this library.
_NON_DATA_FILE_PATTERN = (
    r"(\A|/)_SUCCESS\z|\.(crc|_COPYING_)\z|(\A|/)_(incoming|temporary|versions)/"
)

# Set lineSep explicitly; otherwise Spark also normalizes line breaks inside quoted fields.
_RFC_4180_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "lineSep": "\n"}


def export_csv(counts_df: DataFrame, folder: str) -> str:
    """Write ``counts_df`` as the folder's current export, superseding any previous version, and return its path."""
    version_log = VersionLog(counts_df.sparkSession, folder)
    version, _ = version_log.current()
    export_dir = f"export-{version + 1:06d}-{uuid.uuid4().hex[:8]}"
    counts_df.select(*FACT_COLUMNS).write.csv(
        f"{folder}/{export_dir}",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    version_log.publish(version + 1, {"folder": export_dir})
    return f"{folder}/{export_dir}"


def read_edge_csv(
    spark: SparkSession,
    folder: str,
    strict: bool = False,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the records from the CSV files in ``folder``; see ``EdgeCsvReader``."""
    return EdgeCsvReader(spark, folder, header_names).records(strict)


class EdgeCsvReader:
    """Reads the CSV files in ``folder`` or its current export, resolving column positions from each file's header.

    ``header_names`` maps this library's column names to the CSV header names where they differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        header_names: Mapping[str, str] | None = None,
    ):
        column_mapping = {column: column for column in FACT_COLUMNS} | dict(
            header_names or {}
        )
        if len(column_mapping) > len(FACT_COLUMNS):
            raise ValueError(f"only {', '.join(FACT_COLUMNS)} can have other names")
        _, export = VersionLog(spark, folder).current()
        self._spark = spark
        self._folder = ObjectFolder(
            spark, f"{folder}/{export['folder']}" if export else folder
        )
        listing_df = self._folder.list_all(spark).filter(
            ~F.col("path").rlike(_NON_DATA_FILE_PATTERN)
        )
        headers_df = listing_df.repartition(
            spark.sparkContext.defaultParallelism
        ).mapInArrow(
            partial(_with_headers, self._folder.root),
            f"{listing_df.schema.toDDL()}, header ARRAY<STRING>, line INT",
        )
        expected_names = F.lit(list(column_mapping.values()))
        header = F.col("header")
        reverse_positions = (
            F.nullifzero(F.array_position(F.reverse(header), name))
            for name in column_mapping.values()
        )
        layouts_df = headers_df.select(
            *listing_df.columns,
            F.array(
                *(
                    F.size(header) - position.cast("int")
                    for position in reverse_positions
                )
            ).alias("places"),
            F.array_except(expected_names, header).alias("missing"),
            F.when(F.col("line") > 1, header).alias("late_header"),
            F.size(header).alias("width"),
        )
        self._layouts, self._measured = materialize_measured(
            layouts_df,
            width=F.max("width"),
            bytes=F.sum(key_bytes(["path", "late_header"])),
            hidden=F.count_if(is_hidden()),
        )

    def files(self) -> DataFrame:
        """Return each ``file_name`` with the expected columns that are ``missing`` from its header."""
        return self._layouts.select(F.col("path").alias("file_name"), "missing")

    def records(
        self, strict: bool = False, complete_files_only: bool = False
    ) -> DataFrame:
        """Return all records with a ``status``: 'null_key', 'bad_count' or 'ok'. If ``strict``, fail on a bad count.

        Values are not trimmed, and empty or missing fields become null. Spark reads all files in a single scan,
        by column position. Quoted fields may contain line breaks, so a file cannot be split across tasks.
        """
        if not self._measured["width"]:
            return empty_frame(self._spark, CSV_RECORDS_SCHEMA)
        layouts_df = (
            self._layouts.filter(F.size("missing") == 0)
            if complete_files_only
            else self._layouts
        )
        # As long as one declared column is pruned, the reader accepts records with any number of fields.
        *selected_columns, _ = declared_columns = [
            f"field{index}" for index in range(self._measured["width"] + 2)
        ]
        reader = self._spark.read.format("csv").schema(
            ", ".join(f"{name} STRING" for name in declared_columns)
        )
        scanned_df = self._folder.scan(
            reader.options(**_RFC_4180_OPTIONS),
            layouts_df.filter(F.lit(self._measured["hidden"] > 0)),
        )
        fields_df = scanned_df.select("path", F.array(selected_columns).alias("fields"))
        can_broadcast = self._measured["bytes"] <= MAX_BROADCAST_BYTES.of(self._spark)
        joined_df = fields_df.join(
            F.broadcast(layouts_df) if can_broadcast else layouts_df, "path"
        ).filter(_is_record())
        field_values = (
            _get_field(F.col("places")[index]) for index in range(len(FACT_COLUMNS))
        )
        records_df = joined_df.select("path", *field_values).toDF(
            "file_name", *FACT_KEY, "team", "count_text"
        )
        records_df = records_df.withColumn(
            "pass_count", parse_integer(F.col("count_text"))
        )
        has_valid_count = F.col("pass_count").isNotNull()
        if strict:
            error_message = F.format_string(
                "bad pass count %s in %s", "count_text", "file_name"
            )
            records_df = records_df.filter(
                F.assert_true(has_valid_count, error_message).isNull()
            )
        status = (
            F.when(has_null(FACT_KEY), "null_key")
            .when(has_valid_count, "ok")
            .otherwise("bad_count")
        )
        return records_df.select(
            "file_name", *FACT_COLUMNS, "count_text", status.alias("status")
        )


def _get_field(index: Column) -> Column:
    """Return the field at ``index``, stripping the carriage return that a CRLF line ending leaves on the last field."""
    text = F.get("fields", index)
    trailing_fields = F.slice("fields", index + 2, F.size("fields"))
    is_line_end = text.endswith("\r") & (F.array_join(trailing_fields, "") == "")
    return F.when(
        is_line_end, F.nullif(F.left(text, F.length(text) - 1), F.lit(""))
    ).otherwise(text)


def _is_record() -> Column:
    """Exclude blank and header rows. Spark reads blank CRLF lines as rows and mistakes a leading one for the header."""
    line = F.array_join("fields", ",")
    is_blank = F.get("fields", 0).eqNullSafe("\r") & (line == "\r")
    is_header = F.isnotnull("late_header") & (
        F.rtrim(line, F.lit("\r")) == F.array_join("late_header", ",")
    )
    return ~is_blank & ~is_header


def _with_headers(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each file's ``header`` names and the ``line`` number where the header ends. Data rows are not parsed."""
    filesystem = open_filesystem(root)
    for batch in batches:
        headers, line_numbers = [], []
        for path in batch["path"].to_pylist():
            with io.TextIOWrapper(
                filesystem.open_input_stream(path), "utf-8-sig", "replace", newline=""
            ) as stream:
                reader = csv.reader(stream)
                headers.append(next(filter(None, reader), []))
                line_numbers.append(reader.line_num)
        header_batch = batch.append_column(
            "header", pa.array(headers, pa.list_(pa.string()))
        )
        yield header_batch.append_column("line", pa.array(line_numbers, pa.int32()))
