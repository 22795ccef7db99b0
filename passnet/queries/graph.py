"""Player graph queries: vertices, edges and centrality scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.graph import betweenness, identities, pagerank
from passnet.graph.links import MATCH_TEAM_KEY, fact_links, match_links, project_graph
from passnet.operators import players
from passnet.operators.matches import select_with_string_id
from passnet.operators.passes import counts_to_facts, pass_counts
from passnet.plans.graph import score_graph
from passnet.plans.lake import PlayerGraph
from passnet.queries.fragments import (
    COUNTS,
    EVENTS,
    FACTS,
    FACTS_WITH_MATCH,
    pagerank_sql,
)
from passnet.queries.inputs import stored_graph, stored_links
from passnet.queries.matches import TEAM
from passnet.scratch import new_scratch_path
from passnet.sources.dataset import init_table_from_dataset, read_table, read_tables

DEFAULT_MATCH_ID = "7001"


def player_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored players after upserting new passers and recipients from the events."""
    table = init_table_from_dataset(
        PlayerGraph(spark, new_scratch_path(spark, "graph")).players,
        data_dir,
        "stored_players",
    )
    table.upsert(players.new_players(table.read(), _build_event_facts(spark, data_dir)))
    existing_players = read_table(spark, data_dir, "stored_players").select(
        "player", F.lit(False).alias("is_new")
    )
    return (
        table.read()
        .select("player", "team")
        .join(existing_players, "player", "left")
        .fillna({"is_new": True})
    )


MERGED_PLAYERS_SQL = f"""
    SELECT player, team, false AS is_new FROM stored_players
    UNION ALL
    SELECT player, first(team ORDER BY match_id, team NULLS LAST), true
    FROM (SELECT unnest([passer, recipient]) AS player, match_id, team FROM {FACTS})
    ANTI JOIN stored_players USING (player)
    GROUP BY player"""


def graph_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored graph to one link per ordered pair of players."""
    return project_graph(
        read_table(spark, data_dir, "stored_players"),
        _read_stored_edges(spark, data_dir),
    )


GRAPH_PROJECTION_SQL = """
    WITH links AS (
        SELECT passer AS src, recipient AS dst, sum(pass_count)::BIGINT AS weight, count(*) AS edge_count
        FROM stored_facts
        WHERE passer IN (SELECT player FROM stored_players) AND recipient IN (SELECT player FROM stored_players)
        GROUP BY ALL)
    SELECT * FROM links
    UNION ALL
    SELECT player, NULL, 0, 0 FROM stored_players WHERE player NOT IN (SELECT unnest([src, dst]) FROM links)"""


def team_players(spark: SparkSession, data_dir: str, team: str = TEAM) -> DataFrame:
    """Return the stored players for the given team."""
    return players.team_players(read_table(spark, data_dir, "stored_players"), team)


TEAM_PLAYERS_SQL = f"SELECT player, team FROM stored_players WHERE team = '{TEAM}'"


def match_network(
    spark: SparkSession, data_dir: str, match_id: str = DEFAULT_MATCH_ID
) -> DataFrame:
    """Extract the passing network for one match from the stored graph."""
    stored_players = read_table(spark, data_dir, "stored_players")
    return players.match_network(
        _read_stored_edges(spark, data_dir), stored_players, match_id
    )


MATCH_NETWORK_SQL = f"""
    SELECT passer AS src, recipient AS dst, pass_count AS weight, a.team AS src_team, b.team AS dst_team
    FROM stored_facts JOIN stored_players a ON a.player = passer JOIN stored_players b ON b.player = recipient
    WHERE match_id = '{DEFAULT_MATCH_ID}'"""


def graph_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored players after updating their PageRank and betweenness scores."""
    return score_graph(
        spark, stored_graph(spark, data_dir, new_scratch_path(spark, "graph")).folder
    )


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's PageRank across all matches directly from the events."""
    return pagerank.pagerank(fact_links(_build_event_facts(spark, data_dir)))


PLAYER_PAGERANK_SQL = f"SELECT player, pagerank FROM {pagerank_sql(f'SELECT 1 AS network, * FROM {FACTS}')}"


def match_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank within each team's passing network for each match."""
    return pagerank.pagerank(
        match_links(read_table(spark, data_dir, "match_events")), MATCH_TEAM_KEY
    )


_MATCH_EDGES = f"SELECT [match_id, team] AS network, * FROM {COUNTS} WHERE team || passer || recipient IS NOT NULL"
MATCH_PAGERANK_SQL = f"""
    SELECT network[1] AS match_id, network[2] AS team, player, pagerank FROM {pagerank_sql(_MATCH_EDGES)}"""


def identified_player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank by source player ID to separate players who share a name and merge spelling variants."""
    return identities.pagerank_by_player_id(
        *read_tables(spark, data_dir, "match_events", "lineups")
    )


_PERSON_EDGES = """
    SELECT 1 AS network, a.person AS passer, b.person AS recipient, pass_count
    FROM named JOIN people a USING (match_id, team) JOIN people b USING (match_id, team)
    WHERE a.name = named.passer AND b.name = named.recipient"""
IDENTIFIED_PAGERANK_SQL = f"""
    WITH named AS ({_MATCH_EDGES}),
    mentions AS (
        SELECT match_id, team, name, player_id, count(*) AS n
        FROM (SELECT match_id, team, passer AS name, player_id FROM {EVENTS}
              UNION ALL SELECT match_id::VARCHAR, team_name, player_name, player_id FROM lineups)
        WHERE player_id IS NOT NULL GROUP BY ALL),
    ids AS (SELECT match_id, team, name, first(player_id ORDER BY n DESC, player_id) AS id FROM mentions GROUP BY ALL),
    people AS (
        SELECT *, coalesce('id ' || id, 'name ' || name) AS person
        FROM (SELECT DISTINCT match_id, team, unnest([passer, recipient]) AS name FROM named)
        LEFT JOIN ids USING (match_id, team, name)),
    spellings AS (SELECT person, id, name, count(*) AS n FROM people GROUP BY ALL)
    SELECT id AS player_id, first(name ORDER BY n DESC, name) AS player, pagerank
    FROM {pagerank_sql(_PERSON_EDGES)} scores JOIN spellings ON scores.player = person GROUP BY person, id, pagerank"""


def season_playmakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five players by PageRank for each competition and season."""
    season_cols = ["competition", "season"]
    match_seasons = select_with_string_id(
        read_table(spark, data_dir, "stored_matches"), *season_cols
    )
    facts = read_table(spark, data_dir, "stored_facts").join(match_seasons, "match_id")
    return pagerank.top_playmakers(fact_links(facts, season_cols), season_cols)


_SEASON_EDGES = f"""
    SELECT [competition, season] AS network, * FROM {FACTS_WITH_MATCH}
    WHERE pass_count > 0 AND competition || season IS NOT NULL"""
SEASON_PLAYMAKERS_SQL = f"""
    SELECT network[1] AS competition, network[2] AS season,
           row_number() OVER (PARTITION BY network ORDER BY round(pagerank, 9) DESC, player)::INTEGER AS place,
           player, pagerank
    FROM {pagerank_sql(_SEASON_EDGES)} QUALIFY place <= 5"""


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's converged PageRank from the stored facts."""
    return pagerank.converged_pagerank(stored_links(spark, data_dir))


def personal_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's top three teammates by personalised PageRank."""
    return pagerank.personalised_pagerank(
        stored_links(spark, data_dir, "team"), ["team"]
    )


def player_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's exact betweenness centrality across all matches directly from the events."""
    return betweenness.betweenness(fact_links(_build_event_facts(spark, data_dir)))


def match_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute betweenness centrality within each team's passing network for each match."""
    return betweenness.betweenness(
        match_links(read_table(spark, data_dir, "match_events")), MATCH_TEAM_KEY
    )


def simple_graph_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute betweenness centrality from the stored facts, collapsing parallel edges from different matches."""
    return betweenness.betweenness(
        stored_links(spark, data_dir), parallel_edges="collapse"
    )


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's betweenness centrality from the stored facts."""
    return betweenness.estimated_betweenness(stored_links(spark, data_dir))


def pass_link_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge betweenness centrality within each team's passing network."""
    scores = betweenness.link_betweenness(
        stored_links(spark, data_dir, "team"), ["team"]
    )
    return scores.withColumnsRenamed({"src": "passer", "dst": "recipient"})


def _read_stored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.facts_to_edges(read_table(spark, data_dir, "stored_facts"))


def _build_event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_to_facts(pass_counts(read_table(spark, data_dir, "match_events")))
