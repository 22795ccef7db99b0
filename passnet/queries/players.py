"""Player report queries."""

from pyspark.sql import DataFrame, SparkSession

from passnet.queries.fragments import COMPLETED, EVENTS, FACTS_WITH_MATCH, zone_sql
from passnet.reports import moves, players, zones
from passnet.sources.dataset import read_table, read_tables


def player_pass_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's passes made and received, matches and distinct passing partners."""
    return players.compute_player_pass_totals(
        read_table(spark, data_dir, "stored_facts")
    )


PLAYER_PASS_TOTALS_SQL = """
    SELECT player,
           sum(if(passer = player, pass_count, 0))::BIGINT AS passes_made,
           sum(if(recipient = player, pass_count, 0))::BIGINT AS passes_received,
           count(DISTINCT match_id) AS matches,
           count(DISTINCT recipient) FILTER (passer = player) AS recipients,
           count(DISTINCT passer) FILTER (recipient = player) AS suppliers
    FROM (SELECT *, unnest(list_distinct([passer, recipient])) AS player FROM stored_facts) GROUP BY player"""


def pass_map_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's average passing position per match, with a starter flag."""
    return players.compute_pass_map_positions(
        *read_tables(spark, data_dir, "match_events", "lineups")
    )


PASS_MAP_POSITIONS_SQL = f"""
    WITH points AS (
        SELECT match_id, team, passer AS player, start_xy[1] AS x, start_xy[2] AS y,
               x BETWEEN 0 AND 120 AND y BETWEEN 0 AND 80 AS on_pitch
        FROM {COMPLETED} WHERE team || passer IS NOT NULL),
    positions AS (
        SELECT match_id, team, player, count(*) AS passes,
               avg(x) FILTER (on_pitch) AS mean_x, avg(y) FILTER (on_pitch) AS mean_y
        FROM points GROUP BY ALL),
    sheets AS (
        SELECT match_id::VARCHAR AS match_id, team_name AS team, player_name AS player,
               bool_or(starter IS TRUE) AS starter
        FROM lineups GROUP BY ALL)
    SELECT * FROM positions LEFT JOIN sheets USING (match_id, team, player)"""


def buildup_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's involvement in team possessions, overall and in those that produce a shot."""
    return moves.compute_buildup_involvement(
        read_table(spark, data_dir, "match_events")
    )


BUILDUP_INVOLVEMENT_SQL = f"""
    WITH shots AS (SELECT DISTINCT match_id, possession, team, true AS shot FROM {EVENTS} WHERE kind = 'Shot'),
    parts AS (
        SELECT DISTINCT match_id, possession, team, shot, unnest([passer, recipient]) AS player
        FROM {COMPLETED} LEFT JOIN shots USING (match_id, possession, team)
        WHERE possession IS NOT NULL AND team IS NOT NULL),
    totals AS (SELECT team, count(DISTINCT (match_id, possession)) AS team_moves FROM parts WHERE shot GROUP BY team)
    SELECT team, player, count(*) AS moves, count(shot) AS shot_moves, count(shot) / max(team_moves) AS shot_move_share
    FROM parts LEFT JOIN totals USING (team) WHERE player IS NOT NULL GROUP BY team, player"""


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each player's consecutive appearances for the same team into spells."""
    return players.compute_player_team_spells(
        *read_tables(spark, data_dir, "stored_facts", "stored_matches")
    )


PLAYER_TEAM_SPELLS_SQL = f"""
    WITH appearances AS (
        SELECT DISTINCT unnest([passer, recipient]) AS player, match_id, team, match_date
        FROM {FACTS_WITH_MATCH} WHERE team || match_date IS NOT NULL),
    changes AS (
        SELECT *,
               team IS DISTINCT FROM lag(team) OVER (PARTITION BY player ORDER BY match_date, match_id, team) AS moved
        FROM appearances),
    numbered AS (
        SELECT *, sum(moved::INTEGER) OVER (PARTITION BY player ORDER BY match_date, match_id, team) AS spell
        FROM changes)
    SELECT player, spell::INTEGER AS spell_number, team,
           min(match_date) AS first_date, max(match_date) AS last_date, count(*) AS matches
    FROM numbered GROUP BY ALL"""


def player_threat_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each player's passes increase the probability of a shot within five actions."""
    return zones.compute_threat_added(read_table(spark, data_dir, "match_events"))


_THREAT_STEPS = "".join(
    f""", threat{step + 1} AS (
        SELECT from_zone AS zone, avg(if(kind = 'Shot', 1, coalesce(threat, 0))) AS threat
        FROM actions LEFT JOIN threat{step} t ON t.zone = to_zone GROUP BY from_zone)"""
    for step in range(5)
)
THREAT_ADDED_SQL = f"""
    WITH actions AS (
        SELECT team, passer, kind, {zone_sql("start_xy", 10)} AS from_zone,
               if(kind = 'Pass' AND no_outcome, {zone_sql("pass.end_xy", 10)}, NULL) AS to_zone
        FROM {EVENTS} WHERE kind IN ('Pass', 'Shot') AND from_zone IS NOT NULL),
    threat0 AS (SELECT 0 AS zone, 0::DOUBLE AS threat) {_THREAT_STEPS}
    SELECT team, passer AS player, count(*) AS passes, sum(coalesce(b.threat, 0) - a.threat) AS threat_added,
           threat_added / passes AS threat_per_pass
    FROM actions JOIN threat5 a ON a.zone = from_zone LEFT JOIN threat5 b ON b.zone = to_zone
    WHERE team || passer || to_zone IS NOT NULL GROUP BY team, passer"""
