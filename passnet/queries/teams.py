"""Team report queries."""

from pyspark.sql import DataFrame, SparkSession

from passnet.graph.pagerank import top_playmakers
from passnet.queries.fragments import (
    COMPLETED,
    COUNTS,
    EVENTS,
    FACTS_WITH_MATCH,
    METADATA,
    pagerank_sql,
    zone_sql,
)
from passnet.queries.inputs import stored_links
from passnet.reports import moves, teams, zones
from passnet.sources.dataset import read_table, read_tables


def team_match_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempted and completed passes per team and match."""
    return teams.compute_team_match_passing(
        *read_tables(spark, data_dir, "match_events", "match_docs")
    )


TEAM_MATCH_PASSING_SQL = f"""
    SELECT c.match_id, team, match_date, CASE team WHEN home_team THEN 'home' WHEN away_team THEN 'away' END AS venue,
           attempts, completed, completed / attempts AS completion_rate,
           completed / nullif(sum(completed) OVER (PARTITION BY c.match_id), 0) AS pass_share
    FROM (SELECT match_id, team, count(*) AS attempts, count(*) FILTER (no_outcome) AS completed
          FROM {EVENTS} WHERE kind = 'Pass' GROUP BY ALL) c
    LEFT JOIN {METADATA} m ON c.match_id = m.match_id::VARCHAR"""


def match_network_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network size, density, reciprocity and the top player's pass share per team and match."""
    return teams.compute_match_network_metrics(
        read_table(spark, data_dir, "match_events")
    )


MATCH_NETWORK_SHAPE_SQL = f"""
    WITH edges AS (SELECT * FROM {COUNTS} WHERE team IS NOT NULL AND passer <> recipient),
    touches AS (
        SELECT match_id, team, player, sum(pass_count) AS touches
        FROM (SELECT *, unnest([passer, recipient]) AS player FROM edges) GROUP BY ALL),
    people AS (SELECT match_id, team, count(*) AS players, max(touches) AS most FROM touches GROUP BY ALL),
    totals AS (
        SELECT e.match_id, e.team, count(*) AS links, sum(e.pass_count)::BIGINT AS passes, count(r.passer) AS mutual
        FROM edges e LEFT JOIN edges r
          ON e.match_id = r.match_id AND e.team = r.team AND e.passer = r.recipient AND e.recipient = r.passer
        GROUP BY ALL)
    SELECT match_id, team, players, links, passes, links / (players * (players - 1)) AS density,
           mutual / links AS reciprocity, most / passes AS top_player_share
    FROM totals JOIN people USING (match_id, team)"""


def half_time_network_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first-half and second-half passing networks per team and match."""
    return teams.compute_half_time_shift(read_table(spark, data_dir, "match_events"))


HALF_TIME_SHIFT_SQL = f"""
    WITH halves AS (
        SELECT match_id, team, passer, recipient, match_period, count(*) AS n
        FROM {COMPLETED} WHERE team || passer || recipient IS NOT NULL GROUP BY ALL)
    SELECT match_id, team, coalesce(sum(a.n), 0)::BIGINT AS first_half_passes,
           coalesce(sum(b.n), 0)::BIGINT AS second_half_passes, count(a.n + b.n) AS kept_links,
           count(a.n) - kept_links AS dropped_links, count(b.n) - kept_links AS added_links,
           coalesce(sum(a.n * b.n), 0) / sqrt(sum(a.n * a.n) * sum(b.n * b.n)) AS similarity
    FROM (FROM halves WHERE match_period = 1) a
    FULL JOIN (FROM halves WHERE match_period = 2) b USING (match_id, team, passer, recipient)
    GROUP BY match_id, team"""


def zone_pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each team's passing network over the 24 pitch zones, so it is comparable across lineups."""
    return zones.build_zone_network(read_table(spark, data_dir, "match_events"))


ZONE_NETWORK_SQL = f"""
    SELECT team, from_zone, to_zone, count(*) AS attempts, count(*) FILTER (no_outcome) AS completed,
           count(*) / sum(count(*)) OVER (PARTITION BY team, from_zone) AS share
    FROM (SELECT *, {zone_sql("start_xy", 20)} AS from_zone, {zone_sql("pass.end_xy", 20)} AS to_zone FROM {EVENTS})
    WHERE kind = 'Pass' AND team || from_zone || to_zone IS NOT NULL GROUP BY team, from_zone, to_zone"""


def playmaker_absence_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's passes per match with and without its top player by PageRank."""
    playmakers = top_playmakers(
        stored_links(spark, data_dir, "team"), ["team"], count=1
    )
    return teams.compute_playmaker_absence_effect(
        read_table(spark, data_dir, "stored_facts"), playmakers
    )


_TEAM_EDGES = "SELECT team AS network, * FROM stored_facts WHERE pass_count > 0 AND team IS NOT NULL"
PLAYMAKER_ABSENCE_SQL = f"""
    WITH playmakers AS (
        SELECT network AS team, first(player ORDER BY round(pagerank, 9) DESC, player) AS playmaker
        FROM {pagerank_sql(_TEAM_EDGES)} GROUP BY network),
    played AS (
        SELECT team, playmaker, match_id, sum(pass_count) AS passes, bool_or(playmaker IN (passer, recipient)) AS there
        FROM stored_facts JOIN playmakers USING (team) GROUP BY ALL)
    SELECT team, playmaker, count(*) FILTER (there) AS matches_with, count(*) FILTER (NOT there) AS matches_without,
           avg(passes) FILTER (there) AS passes_with, avg(passes) FILTER (NOT there) AS passes_without
    FROM played GROUP BY team, playmaker"""


def team_passing_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's pass count per match, with a five-match moving average."""
    return teams.compute_team_passing_form(
        *read_tables(spark, data_dir, "stored_facts", "stored_matches")
    )


TEAM_PASSING_FORM_SQL = f"""
    SELECT team, match_id, match_date, (row_number() OVER dated)::INTEGER AS match_number, passes,
           passes - lag(passes) OVER dated AS passes_change,
           avg(passes) OVER (dated ROWS 4 PRECEDING) AS moving_average
    FROM (SELECT team, match_id, match_date, sum(pass_count)::BIGINT AS passes
          FROM {FACTS_WITH_MATCH} WHERE team || match_date IS NOT NULL GROUP BY ALL)
    WINDOW dated AS (PARTITION BY team ORDER BY match_date, match_id)"""


def network_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each team's passing networks in consecutive matches."""
    return teams.compute_network_stability(
        *read_tables(spark, data_dir, "stored_facts", "stored_matches")
    )


NETWORK_STABILITY_SQL = f"""
    WITH edges AS (SELECT * FROM {FACTS_WITH_MATCH} WHERE pass_count > 0 AND team || match_date IS NOT NULL),
    steps AS (
        SELECT team, match_id, lag(match_id) OVER dated AS previous_match_id, norm * lag(norm) OVER dated AS norms
        FROM (SELECT team, match_id, match_date, sqrt(sum(pass_count ** 2)) AS norm FROM edges GROUP BY ALL)
        WINDOW dated AS (PARTITION BY team ORDER BY match_date, match_id))
    SELECT s.team, s.match_id, previous_match_id, count(b.passer) AS shared_links,
           coalesce(sum(a.pass_count::DOUBLE * b.pass_count / norms), 0) AS similarity
    FROM steps s JOIN edges a USING (team, match_id)
    LEFT JOIN edges b
      ON b.team = s.team AND b.match_id = previous_match_id AND b.passer = a.passer AND b.recipient = a.recipient
    WHERE previous_match_id IS NOT NULL GROUP BY ALL"""


def top_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top five partnerships by pass count."""
    return teams.find_top_partnerships(read_table(spark, data_dir, "stored_facts"))


TOP_PARTNERSHIPS_SQL = """
    SELECT team, row_number() OVER (PARTITION BY team ORDER BY passes DESC, player_a, player_b)::INTEGER AS place,
           * EXCLUDE (team)
    FROM (SELECT team, least(passer, recipient) AS player_a, greatest(passer, recipient) AS player_b,
                 sum(pass_count)::BIGINT AS passes, sum(if(passer < recipient, pass_count, 0))::BIGINT AS a_to_b,
                 count(DISTINCT match_id) AS matches
          FROM stored_facts WHERE team IS NOT NULL AND passer <> recipient GROUP BY ALL)
    QUALIFY place <= 5"""


def competition_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pass counts by competition, season and team, with subtotals."""
    return teams.build_competition_season_rollup(
        *read_tables(spark, data_dir, "stored_facts", "stored_matches")
    )


COMPETITION_SEASON_ROLLUP_SQL = f"""
    SELECT CASE grouping(competition, season, team)
               WHEN 0 THEN 'team' WHEN 1 THEN 'season' WHEN 3 THEN 'competition' ELSE 'all' END AS grain,
           competition, season, team, sum(pass_count)::BIGINT AS passes,
           count(DISTINCT match_id) AS matches, count(DISTINCT passer) AS passers
    FROM {FACTS_WITH_MATCH} GROUP BY ROLLUP (competition, season, team)"""


def manager_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pass counts by team and manager."""
    return teams.compute_manager_passing(
        *read_tables(spark, data_dir, "stored_facts", "stored_matches")
    )


MANAGER_PASSING_SQL = """
    WITH entries AS (
        SELECT match_id, home_team AS team, unnest(home_team_managers) AS manager FROM stored_matches
        UNION ALL SELECT match_id, away_team, unnest(away_team_managers) FROM stored_matches),
    managed AS (
        SELECT manager.id AS manager_id, team, match_id::VARCHAR AS match_id, min(manager.name) AS name
        FROM entries WHERE manager.id IS NOT NULL AND team IS NOT NULL GROUP BY ALL),
    played AS (SELECT team, match_id, sum(pass_count) AS made FROM stored_facts GROUP BY ALL)
    SELECT manager_id, team, min(name) AS manager_name, count(*) AS matches, count(made) AS matches_with_facts,
           coalesce(sum(made), 0)::BIGINT AS passes, passes / nullif(matches_with_facts, 0) AS passes_per_match
    FROM managed LEFT JOIN played USING (team, match_id) GROUP BY manager_id, team"""


def passing_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's three-pass sequences by motif."""
    return moves.count_passing_motifs(read_table(spark, data_dir, "match_events"))


PASSING_MOTIFS_SQL = f"""
    WITH passes AS (
        SELECT * FROM (
            SELECT DISTINCT match_id, possession, event_index, team, passer, recipient, no_outcome
            FROM {EVENTS} WHERE kind = 'Pass' AND event_index IS NOT NULL AND possession IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY match_id, event_index) = 1),
    sound AS (
        SELECT *, row_number() OVER (PARTITION BY match_id, possession ORDER BY event_index) AS n FROM passes
        QUALIFY n > 0 AND no_outcome AND passer <> recipient),
    holders AS (
        SELECT team, [a.passer, b.passer, c.passer, c.recipient] AS names
        FROM sound a JOIN sound b USING (match_id, possession, team) JOIN sound c USING (match_id, possession, team)
        WHERE b.n = a.n + 1 AND c.n = a.n + 2 AND a.recipient = b.passer AND b.recipient = c.passer)
    SELECT team,
           CASE list_position(names, names[3]) * 10 + list_position(names, names[4])
               WHEN 12 THEN 'ABAB' WHEN 14 THEN 'ABAC' WHEN 31 THEN 'ABCA' WHEN 32 THEN 'ABCB' WHEN 34 THEN 'ABCD'
           END AS motif,
           count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY team) AS share
    FROM holders GROUP BY team, motif"""
