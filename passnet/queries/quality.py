"""Data quality checks for the dataset."""

from pyspark.sql import DataFrame, SparkSession

from passnet.queries.fragments import COMPLETED, COUNTS, EVENTS
from passnet.reports import quality
from passnet.sources.dataset import read_table, read_tables


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate events, missing names and invalid values that distort each match's pass counts."""
    return quality.compute_event_quality_metrics(
        read_table(spark, data_dir, "match_events")
    )


EVENT_QUALITY_SQL = f"""
    SELECT match_id, count(*) AS event_rows, count(*) - count(DISTINCT event_id) AS repeated_rows,
           count(*) FILTER (done) AS completed,
           count(*) FILTER (done AND passer || recipient IS NULL) AS unnamed,
           count(*) FILTER (done AND team IS NULL) AS teamless,
           count(*) FILTER (done AND passer = recipient) AS self_passes,
           count(*) FILTER (kind <> 'Pass' AND trim(lower(kind), ' ') = 'pass') AS misspelt_type
    FROM (SELECT *, kind = 'Pass' AND no_outcome AS done FROM {EVENTS}) GROUP BY match_id"""


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate fact, match and player keys in the incoming rows."""
    return quality.find_incoming_key_violations(
        *read_tables(spark, data_dir, "match_events", "match_docs")
    )


KEY_VIOLATIONS_SQL = f"""
    WITH counts AS {COUNTS},
    candidates AS (
        SELECT 'facts' AS target, match_id, passer, recipient, passer || recipient IS NULL AS unfilled FROM counts
        UNION ALL SELECT 'matches', match_id::VARCHAR, NULL, NULL, match_id IS NULL FROM match_docs
        UNION ALL SELECT 'players', NULL, player, NULL, player IS NULL
                  FROM (SELECT DISTINCT unnest([passer, recipient]) AS player, team FROM counts))
    SELECT target, match_id, passer, recipient, if(unfilled, 'null_key', 'duplicate_key') AS violation,
           count(*) AS row_count
    FROM candidates GROUP BY target, match_id, passer, recipient, unfilled HAVING unfilled OR count(*) > 1"""


def player_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple player IDs and player IDs with multiple names."""
    return quality.find_name_conflicts(
        *read_tables(spark, data_dir, "match_events", "lineups")
    )


NAME_CONFLICTS_SQL = """
    SELECT player_id, player, count(*) OVER (PARTITION BY player) AS ids_of_name,
           count(*) OVER (PARTITION BY player_id) AS names_of_id, sum(is_event)::BIGINT AS event_rows
    FROM (SELECT player_id, e.player.name AS player, 1 AS is_event FROM match_events e
          UNION ALL SELECT player_id, player_name, 0 FROM lineups)
    WHERE player_id IS NOT NULL AND player IS NOT NULL
    GROUP BY player_id, player QUALIFY ids_of_name > 1 OR names_of_id > 1"""


def stale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts with no corresponding completed pass in the match's corrected events."""
    return quality.find_stale_facts(
        *read_tables(spark, data_dir, "stored_facts", "match_events")
    )


STALE_FACTS_SQL = f"""
    SELECT * FROM stored_facts ANTI JOIN {COMPLETED} USING (match_id, passer, recipient)
    WHERE match_id IN (SELECT match_id FROM {EVENTS})"""


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored facts, matches and players and report unmatched keys."""
    return quality.reconcile(
        *read_tables(
            spark, data_dir, "stored_facts", "stored_matches", "stored_players"
        )
    )


RECONCILIATION_SQL = """
    WITH ids AS (SELECT match_id::VARCHAR AS match_id FROM stored_matches),
    names AS (SELECT unnest(list_distinct([passer, recipient])) AS player FROM stored_facts)
    SELECT 'facts_without_match' AS problem, match_id AS subject, count(*) AS fact_rows
    FROM stored_facts ANTI JOIN ids USING (match_id) GROUP BY match_id
    UNION ALL SELECT 'match_without_facts', match_id, 0 FROM ids ANTI JOIN stored_facts USING (match_id)
    UNION ALL
    SELECT 'unknown_player', player, count(*) FROM names ANTI JOIN stored_players USING (player) GROUP BY player
    UNION ALL SELECT 'player_without_facts', player, 0 FROM stored_players ANTI JOIN names USING (player)"""
