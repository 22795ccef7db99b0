"""Player graph vertices and edges: players keyed by name alone, and one edge per player pair and match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.functions.numbers import rounded_score_desc
from passnet.operators.matches import select_with_string_id
from passnet.operators.ranking import greatest_per_key, top_n
from passnet.schemas import FACT_KEY


def explode_players() -> Column:
    """Explode passer and recipient into separate ``player`` rows; a self-pass yields a single row."""
    passer = F.col("passer")
    recipient = F.col("recipient")
    return F.explode(
        F.when(passer == recipient, F.array(passer)).otherwise(
            F.array(passer, recipient)
        )
    ).alias("player")


def extract_players(facts: DataFrame) -> DataFrame:
    """Return every passer and recipient with the team from their first match, preferring a non-null team on ties."""
    first_seen = F.min(
        F.struct("match_id", F.col("team").isNull().alias("unknown"), "team")
    )
    return (
        facts.select(explode_players(), "match_id", "team")
        .groupBy("player")
        .agg(first_seen["team"].alias("team"))
    )


def new_players(players: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the players in ``facts`` who are not stored yet. A stored player's team is never updated."""
    return extract_players(facts).join(players, "player", "left_anti")


def facts_to_edges(facts: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert facts to edges from ``src`` to ``dst``, weighted by pass count."""
    return facts.select(
        F.col("passer").alias("src"),
        F.col("recipient").alias("dst"),
        "match_id",
        F.col("pass_count").alias("weight"),
        *extra_cols,
    )


def records_to_edges(records: DataFrame) -> DataFrame:
    """Deduplicate CSV records to one edge per key, preferring the last file by name, then the highest count."""
    candidates = records.select(*FACT_KEY, "file_name", "pass_count")
    return facts_to_edges(
        greatest_per_key(candidates, FACT_KEY, ["file_name", "pass_count"])
    )


def filter_edges_by_players(edges: DataFrame, players: DataFrame) -> DataFrame:
    """Keep the edges, or links, whose endpoints are both in ``players``."""
    filtered = edges
    for endpoint in ("src", "dst"):
        filtered = filtered.join(
            players.select(F.col("player").alias(endpoint)), endpoint, "left_semi"
        )
    return filtered.select(*edges.columns)


def mark_unknown_players(records: DataFrame, players: DataFrame) -> DataFrame:
    """Change the status 'ok' to 'unknown_player' where a CSV record's passer or recipient is not in ``players``."""
    marked = records
    for role in ("passer", "recipient"):
        marked = marked.join(
            players.select(F.col("player").alias(role), F.lit(True).alias("known")),
            role,
            "left",
        )
        is_unknown = (F.col("status") == "ok") & F.col("known").isNull()
        marked = marked.withColumn(
            "status", F.when(is_unknown, "unknown_player").otherwise(F.col("status"))
        )
        marked = marked.drop("known")
    return marked.select(*records.columns)


def with_teams(edges: DataFrame, players: DataFrame) -> DataFrame:
    """Add the players' stored teams as ``src_team`` and ``dst_team``, dropping edges with an unknown player."""
    enriched = edges
    for endpoint in ("src", "dst"):
        enriched = enriched.join(
            players.select(
                F.col("player").alias(endpoint), F.col("team").alias(f"{endpoint}_team")
            ),
            endpoint,
        )
    return enriched.select(*edges.columns, "src_team", "dst_team")


def match_network(edges: DataFrame, players: DataFrame, match_id: str) -> DataFrame:
    """Return both teams' edges for one match, ready for plotting."""
    return with_teams(
        edges.filter(F.col("match_id") == match_id).select("src", "dst", "weight"),
        players,
    )


def team_players(players: DataFrame, team: str) -> DataFrame:
    """Return the players first seen with ``team``, regardless of any later teams."""
    return players.filter(F.col("team") == team).select("player", "team")


def normalize_lineups(lineups: DataFrame, *columns: Column | str) -> DataFrame:
    """Normalize lineups to the join keys used by passes: string ``match_id``, ``team`` and ``player``."""
    return select_with_string_id(
        lineups,
        F.col("team_name").alias("team"),
        F.col("player_name").alias("player"),
        *columns,
    )


def leaderboard(players: DataFrame, size: int = 5) -> DataFrame:
    """Return the top players by PageRank, excluding null scores and rounding to three decimal places."""
    top_players = top_n(
        players.filter(F.col("pagerank").isNotNull()),
        size,
        [rounded_score_desc("pagerank"), "player"],
    )
    return top_players.select(
        "place", "player", "team", F.round("pagerank", 3).alias("score")
    )
