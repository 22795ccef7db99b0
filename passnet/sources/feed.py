"""Fetch the match feed's JSON files over HTTP or replay recorded responses."""

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passnet.functions.json import is_json
from passnet.functions.paths import join_url

FeedResponse = tuple[int | None, bytes | None]


class Feed(Protocol):
    """Interface for fetching source files. ``name`` is recorded in the manifest as the batch's source."""

    name: str

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Add ``http_status`` and ``body`` for each ``source_path``; both are null if there is no response."""


def http_get(url: str, timeout: float) -> FeedResponse:
    """Return the status and body of a GET. Request failures do not raise, so one match cannot abort the others."""
    request = urllib.request.Request(url, headers={"User-Agent": "passnet"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status or 200, response.read()
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class WebFeed:
    """Downloads files from ``base_url`` using ``concurrency`` tasks, each making one request at a time."""

    name: str
    base_url: str
    concurrency: int = 10
    timeout_seconds: float = 60
    get: Callable[[str, float], FeedResponse] = http_get

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        urls_df = requests_df.withColumn("url", join_url(self.base_url, "source_path"))
        schema = (
            StructType(urls_df.schema.fields[:])
            .add("http_status", "integer")
            .add("body", "binary")
        )
        return (
            urls_df.repartition(self.concurrency)
            .mapInArrow(self._download, schema.toNullable())
            .drop("url")
        )

    def _download(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, url in enumerate(batch["url"].to_pylist()):
                status, body = self.get(url, self.timeout_seconds)
                yield (
                    batch.slice(row_index, 1)
                    .append_column("http_status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.binary()))
                )


@dataclass(frozen=True)
class RecordedFeed:
    """Replays ``responses``, a table of ``source_path``, ``http_status`` and ``body`` with one row per path."""

    name: str
    responses: DataFrame

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        # An outer join would always shuffle the response bodies. An inner join avoids that for small request sets.
        matched_df = self.responses.join(requests_df, "source_path")
        unmatched_df = requests_df.join(
            self.responses.select("source_path"), "source_path", "left_anti"
        )
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def is_successful_response() -> Column:
    """Return whether the source responded without an HTTP error."""
    return F.col("http_status") < 400


def with_status(responses_df: DataFrame) -> DataFrame:
    """Add ``status``: 'unreachable', 'http_error', 'invalid' or 'landed' (a single complete UTF-8 JSON value)."""
    return responses_df.withColumn(
        "status",
        F.when(F.col("http_status").isNull(), "unreachable")
        .when(~is_successful_response(), "http_error")
        .when(~is_json(F.col("body")), "invalid")
        .otherwise("landed"),
    )
