"""Queries that ingest the dataset's recorded match feed and audit its bronze files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from passnet.operators import requests
from passnet.operators.frames import repartition_small_scan
from passnet.operators.matches import select_with_string_id
from passnet.plans.ingestion import IngestionFailed, ingest
from passnet.plans.lake import Lake
from passnet.plans.silver import rejected_events
from passnet.queries.inputs import FEED_URL, recorded_feed
from passnet.reports import landings
from passnet.schemas import FACT_COLUMNS
from passnet.scratch import new_scratch_path
from passnet.sources import documents
from passnet.sources.dataset import read_table, read_tables
from passnet.streaming.arrivals import ingest_and_refresh

log = logging.getLogger(__name__)

_LISTED_MATCHES_CTE = """
    WITH texts AS (SELECT source_path, try(decode(body)) AS text FROM source_responses WHERE http_status < 400),
    lists AS (
        SELECT source_path, if(json_valid(text), text, '[]')::JSON AS list
        FROM texts WHERE source_path LIKE 'matches/%'),
    elements AS (SELECT source_path, unnest(json_extract(list, '$[*]')) AS element FROM lists),
    listed AS (
        SELECT source_path, if(json_type(element, '$.match_id') LIKE '%BIGINT',
                               TRY_CAST(element ->> '$.match_id' AS BIGINT), NULL) AS match_id
        FROM elements),
    asked AS (SELECT *, format('matches/{}/{}.json', competition_id, season_id) AS source_path FROM seasons)"""


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests needed to ingest the selected seasons."""
    return requests.request_plan(
        read_table(spark, data_dir, "seasons"), recorded_feed(spark, data_dir), FEED_URL
    )


REQUEST_PLAN_SQL = f"""{_LISTED_MATCHES_CTE}
    SELECT 'competitions' AS kind, NULL::BIGINT AS match_id,
           '{FEED_URL}competitions.json' AS url, 'competitions.json' AS object_key
    UNION ALL
    SELECT 'matches', NULL, '{FEED_URL}' || source_path,
           concat('matches/competition_id=', competition_id, '/season_id=', season_id, '/matches.json')
    FROM asked
    UNION ALL
    SELECT kind, match_id, concat('{FEED_URL}', kind, '/', match_id, '.json'), concat(kind, '/', match_id, '.json')
    FROM (SELECT unnest(['events', 'lineups']) AS kind, match_id FROM asked JOIN listed USING (source_path))
    WHERE match_id IS NOT NULL"""


def season_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches listed by the source for each selected season, with a grand total."""
    return requests.season_match_counts(
        read_table(spark, data_dir, "seasons"), recorded_feed(spark, data_dir)
    )


SEASON_MATCH_COUNTS_SQL = f"""{_LISTED_MATCHES_CTE}
    SELECT competition_id, season_id, count(l.source_path) AS documents, count(match_id) AS match_ids,
           count(DISTINCT match_id) AS distinct_matches
    FROM (SELECT DISTINCT * EXCLUDE (name) FROM asked) LEFT JOIN listed l USING (source_path)
    GROUP BY GROUPING SETS ((competition_id, season_id), ())"""


def bronze_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the selected seasons and return the per-request report, even if the run fails."""
    seasons = read_table(spark, data_dir, "seasons")
    try:
        return ingest(
            recorded_feed(spark, data_dir), seasons, new_scratch_path(spark, "bronze")
        )
    except IngestionFailed as exc:
        log.error("the ingestion failed: %s", exc)
        return exc.report


def source_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the selected seasons into a new lake and return its facts with match date, competition and season."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    try:
        ingest_and_refresh(
            recorded_feed(spark, data_dir),
            read_table(spark, data_dir, "seasons"),
            lake.folder,
        )
    except IngestionFailed as exc:
        log.error("the ingestion failed, so the lake is empty: %s", exc)
    metadata = select_with_string_id(
        lake.matches.read(), "match_date", "competition", "season"
    )
    return lake.facts.read().select(*FACT_COLUMNS).join(metadata, "match_id", "left")


def event_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid event files and records from all batches and return them with their rejection reasons."""
    quarantine = rejected_events(Lake(spark, new_scratch_path(spark, "lake")).silver)
    quarantine.upsert(
        documents.rejected(documents.scan_events(_read_bronze_files(spark, data_dir)))
    )
    return quarantine.read().drop("raw")


def bronze_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each match in bronze has a match list entry, events and lineups."""
    return landings.coverage_audit(
        _read_bronze_files(spark, data_dir), read_table(spark, data_dir, "manifests")
    )


def bronze_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests needed to backfill bronze without refetching existing data."""
    return requests.backfill_plan(bronze_coverage_audit(spark, data_dir), FEED_URL)


def bronze_landing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the files in each completed batch as new, changed or identical."""
    return landings.landing_changes(
        *read_tables(spark, data_dir, "bronze_files", "manifests")
    )


LANDING_CHANGES_SQL = """
    SELECT object_key, batch_id, lag(batch_id) OVER landings AS previous_batch_id,
           CASE WHEN previous_batch_id IS NULL THEN 'new'
                WHEN payload = lag(payload) OVER landings THEN 'identical' ELSE 'changed' END AS status,
           octet_length(payload) AS byte_count
    FROM bronze_files SEMI JOIN manifests USING (batch_id)
    WINDOW landings AS (PARTITION BY object_key ORDER BY batch_id)"""


def event_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in each batch's event JSON."""
    return landings.profile_event_schema(_read_bronze_files(spark, data_dir))


def _read_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "bronze_files"))
