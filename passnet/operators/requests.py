"""Build the source requests for an ingestion run.

A request is a row of ``kind``, ``match_id``, ``source_path`` (at the source) and ``object_key`` (in bronze).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.functions import json
from passnet.functions.paths import join_url, match_list_key, match_list_path
from passnet.operators.frames import frame_from_strings
from passnet.sources.feed import Feed, is_successful_response
from passnet.workers import limit_arrow_batch_size

COMPETITIONS_PATH = "competitions.json"
REQUEST_COLUMNS = ("kind", "match_id", "source_path", "object_key")
_SEASON_KEY = ("competition_id", "season_id")
_MATCH_KINDS = ("events", "lineups")


def catalogue_requests(seasons: DataFrame) -> DataFrame:
    """Build requests for the competition list and for one match list per row of ``seasons``."""
    competitions = frame_from_strings(
        seasons.sparkSession, "source_path", [COMPETITIONS_PATH]
    ).withColumns(
        {"kind": F.lit("competitions"), "object_key": F.lit(COMPETITIONS_PATH)}
    )
    match_lists = seasons.select(
        F.lit("matches").alias("kind"),
        match_list_path(*_SEASON_KEY).alias("source_path"),
        match_list_key(*_SEASON_KEY).alias("object_key"),
    )
    return (
        competitions.unionByName(match_lists)
        .withColumn("match_id", F.lit(None).cast("bigint"))
        .select(*REQUEST_COLUMNS)
    )


def match_requests(matches: DataFrame, *kinds: str) -> DataFrame:
    """Build one request of each kind, such as 'events' or 'lineups', per ``match_id``."""
    requests = matches.select(F.explode(F.lit(list(kinds))).alias("kind"), "match_id")
    return requests.withColumns(
        {"source_path": _match_path(), "object_key": _match_path()}
    )


def explode_match_lists(match_lists: DataFrame) -> DataFrame:
    """Explode each match list in ``payload`` into one row per element, with its ``position`` and integer ``match_id``.

    A list that is empty, or is not a JSON array, yields one row with both columns null.
    """
    limit_arrow_batch_size(match_lists.sparkSession)
    documents = json.document_elements(F.col("payload"), openers="[")
    match_ids = F.transform(
        documents, lambda document: json.integer_member(document, "match_id")
    )
    return match_lists.select(
        "*", F.posexplode_outer(match_ids).alias("position", "match_id")
    ).drop("payload")


def listed_match_ids(match_lists: DataFrame) -> DataFrame:
    """Return every non-null ``match_id`` in the match lists, including 0 and duplicates."""
    return explode_match_lists(match_lists).select("match_id").dropna()


def filter_matches(
    matches: DataFrame, match_ids: Sequence[int] | None, match_limit: int | None
) -> DataFrame:
    """Filter matches to ``match_ids``, then to the lowest ``match_limit`` ids. None disables that filter."""
    if match_ids is not None:
        matches = matches.filter(F.col("match_id").isin(list(match_ids)))
    if match_limit is not None:
        matches = matches.distinct().orderBy("match_id").limit(match_limit)
    return matches


def request_plan(seasons: DataFrame, feed: Feed, base_url: str) -> DataFrame:
    """List every request that ingesting ``seasons`` would make, including duplicates. Only match lists are fetched."""
    per_match_requests = match_requests(
        listed_match_ids(_fetch_match_lists(seasons, feed)), *_MATCH_KINDS
    )
    requests = catalogue_requests(seasons).unionByName(per_match_requests)
    return requests.select(
        "kind", "match_id", join_url(base_url, "source_path").alias("url"), "object_key"
    )


def backfill_plan(coverage: DataFrame, base_url: str) -> DataFrame:
    """Build a request for each file of a listed match whose coverage audit ``state`` is 'missing' or 'unreadable'."""
    listed_matches = coverage.filter("listed").select(
        F.col("match_id").try_cast("bigint"),
        *(F.col(f"{kind}_state").alias(kind) for kind in _MATCH_KINDS),
    )
    gaps = listed_matches.unpivot("match_id", _MATCH_KINDS, "kind", "state").filter(
        F.col("state") != "ok"
    )
    return gaps.withColumns(
        {"url": join_url(base_url, _match_path()), "object_key": _match_path()}
    )


def season_match_counts(seasons: DataFrame, feed: Feed) -> DataFrame:
    """Count documents, match ids and distinct match ids per season, plus a grand total row with a null season."""
    documents = explode_match_lists(
        _fetch_match_lists(seasons.select(*_SEASON_KEY).distinct(), feed)
    )
    return documents.groupingSets([list(_SEASON_KEY), []], *_SEASON_KEY).agg(
        F.count("position").alias("documents"),
        F.count("match_id").alias("match_ids"),
        F.count_distinct("match_id").alias("distinct_matches"),
    )


def _match_path() -> Column:
    return F.format_string("%s/%d.json", "kind", "match_id")


def _fetch_match_lists(seasons: DataFrame, feed: Feed) -> DataFrame:
    responses = feed.fetch(
        seasons.select(*_SEASON_KEY, match_list_path(*_SEASON_KEY).alias("source_path"))
    )
    return responses.select(
        *_SEASON_KEY, F.when(is_successful_response(), F.col("body")).alias("payload")
    )
