"""Match metadata queries and lookups."""

from pyspark.sql import DataFrame, SparkSession

from passnet.operators import matches
from passnet.queries.fragments import MANAGER_NAMES, MATCH_COLUMNS, METADATA
from passnet.reports import quality
from passnet.sources.dataset import read_table, read_tables

TEAM = "Varnhollow Rovers"
OPPONENT = "Quelmarsh Athletic"
COMPETITION = "Ondrevale Cup"


def match_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest document for each match into one row."""
    return matches.with_manager_names(
        matches.match_metadata(read_table(spark, data_dir, "match_docs"))
    )


MATCH_METADATA_SQL = f"SELECT {MATCH_COLUMNS}, {MANAGER_NAMES} FROM {METADATA}"


def metadata_merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches that an upsert of the match documents would insert, update or leave unchanged."""
    return quality.count_metadata_changes(
        *read_tables(spark, data_dir, "stored_matches", "match_docs")
    )


METADATA_MERGE_STATS_SQL = f"""
    WITH batch AS {METADATA},
    same AS (SELECT * FROM batch INTERSECT SELECT * EXCLUDE (note) FROM stored_matches)
    SELECT 'inserted' AS action, count(*) AS matches FROM batch ANTI JOIN stored_matches USING (match_id)
    UNION ALL SELECT 'untouched', count(*) FROM stored_matches ANTI JOIN batch USING (match_id)
    UNION ALL SELECT 'unchanged', count(*) FROM same
    UNION ALL SELECT 'modified', count(*)
              FROM batch SEMI JOIN stored_matches USING (match_id) ANTI JOIN same USING (match_id)"""


def matches_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored metadata for every match that has a lineup."""
    return matches.matches_by_id(
        read_table(spark, data_dir, "stored_matches"),
        read_table(spark, data_dir, "lineups"),
    )


MATCHES_BY_ID_SQL = f"""
    SELECT {MATCH_COLUMNS}, m.match_id IS NOT NULL AS found
    FROM (SELECT DISTINCT match_id FROM lineups) LEFT JOIN stored_matches m USING (match_id)"""


def matches_between_teams(
    spark: SparkSession, data_dir: str, team: str = TEAM, opponent: str = OPPONENT
) -> DataFrame:
    """Return the stored matches between two teams, both home and away."""
    return matches.matches_between(
        read_table(spark, data_dir, "stored_matches"), team, opponent
    )


MATCHES_BETWEEN_TEAMS_SQL = f"""
    SELECT {MATCH_COLUMNS} FROM stored_matches
    WHERE home_team = '{TEAM}' AND away_team = '{OPPONENT}' OR home_team = '{OPPONENT}' AND away_team = '{TEAM}'"""


def competition_matches(
    spark: SparkSession, data_dir: str, competition: str = COMPETITION
) -> DataFrame:
    """Return the stored matches for the given competition."""
    return matches.competition_matches(
        read_table(spark, data_dir, "stored_matches"), competition
    )


COMPETITION_MATCHES_SQL = (
    f"SELECT {MATCH_COLUMNS} FROM stored_matches WHERE competition = '{COMPETITION}'"
)


def latest_matches(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the ``count`` most recent stored matches by match date."""
    return matches.latest_matches(read_table(spark, data_dir, "stored_matches"), count)


LATEST_MATCHES_SQL = f"""
    SELECT row_number() OVER (ORDER BY match_date DESC NULLS LAST, match_id)::INTEGER AS place, {MATCH_COLUMNS}
    FROM stored_matches QUALIFY place <= 100"""
