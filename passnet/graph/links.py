"""Helpers for building and transforming graph links."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.operators.keys import has_null
from passnet.operators.passes import pass_counts
from passnet.operators.players import filter_edges_by_players, facts_to_edges
from passnet.operators.skew import join_aggregate_skew_safe
from passnet.scratch import materialize

MATCH_TEAM_KEY = ("match_id", "team")


def merge_parallel_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge parallel edges with positive weight, recording their count as ``edge_count``.

    Edges with a null endpoint or ``by`` key are dropped. Weights are cast to double so their sum cannot overflow.
    """
    valid_edges = edges.filter((F.col("weight") > 0) & ~has_null([*by, "src", "dst"]))
    return valid_edges.groupBy(*by, "src", "dst").agg(
        F.sum(F.col("weight").cast("double")).alias("weight"),
        F.count("*").alias("edge_count"),
    )


def fact_links(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build links from a fact table, as a single network or one per ``by`` group."""
    return merge_parallel_edges(
        facts_to_edges(facts, *(name for name in by if name != "match_id")), by
    )


def match_links(events: DataFrame) -> DataFrame:
    """Build links for each match and team directly from the events."""
    valid_counts = pass_counts(events).filter(
        ~has_null(["team", "passer", "recipient"])
    )
    return facts_to_edges(valid_counts, "team").withColumns(
        {"weight": F.col("weight").cast("double"), "edge_count": F.lit(1)}
    )


def project_graph(players: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per linked pair of known players, plus a row with a null ``dst`` for each isolated player."""
    merged = edges.groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("edge_count")
    )
    links = materialize(filter_edges_by_players(merged, players))
    isolated_players = players.join(
        distinct_players(links), "player", "left_anti"
    ).select(F.col("player").alias("src"))
    return links.unionByName(isolated_players, allowMissingColumns=True).fillna(
        0, ["weight", "edge_count"]
    )


def is_self_loop() -> Column:
    """Return whether a link connects a player to themselves."""
    return F.col("src") == F.col("dst")


def distinct_players(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct players in each network."""
    return links.select(
        *by, F.explode(F.array("src", "dst")).alias("player")
    ).distinct()


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every link."""
    return links.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def with_reverse_links(links: DataFrame) -> DataFrame:
    """Return every link and its reverse in a single scan."""
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return links.select(
        F.inline(both_directions),
        *(name for name in links.columns if name not in ("src", "dst")),
    )


def forward_and_reverse_networks(links: DataFrame) -> DataFrame:
    """Return the graph and its reverse as two networks, distinguished by the boolean ``forward`` column."""
    return links.withColumn("forward", F.lit(True)).unionByName(
        reverse_links(links).withColumn("forward", F.lit(False))
    )


def to_undirected(links: DataFrame) -> DataFrame:
    """Return symmetric links, with weights summed over both directions."""
    return (
        with_reverse_links(links.select("src", "dst", "weight"))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def unordered_pairs(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate linked pairs regardless of direction, with the name that sorts first as ``src``."""
    return links.select(
        *by, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def with_self_loops(
    links: DataFrame, by: Sequence[str] = (), **values: float
) -> DataFrame:
    """Add a self-loop with the given column ``values`` for every player.

    Self-loops carry each player's own state into the next iteration, which saves a join.
    """
    self_loops = distinct_players(links, by).select(
        *by, F.col("player").alias("src"), F.col("player").alias("dst")
    )
    return links.unionByName(
        self_loops.select(
            "*", *(F.lit(value).alias(name) for name, value in values.items())
        )
    )


def with_endpoint_values(
    links: DataFrame, players: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``column`` from ``players`` onto both endpoints of each link, as ``src_<column>`` and ``dst_<column>``."""
    for endpoint in ("src", "dst"):
        values = players.select(
            *by,
            F.col("player").alias(endpoint),
            F.col(column).alias(f"{endpoint}_{column}"),
        )
        links = links.join(values, [*by, endpoint])
    return links


def map_endpoints_to_leaders(
    links: DataFrame, leaders: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Replace both endpoints of every link with their ``leader``."""
    leader_links = with_endpoint_values(links, leaders, "leader", by).drop("src", "dst")
    return leader_links.withColumnsRenamed({"src_leader": "src", "dst_leader": "dst"})


def resolve_final_leaders(
    levels: Sequence[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Map first-level players to their final leader. Each level's players are the previous level's leaders."""
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        parent_leaders = resolved.select(
            *by, F.col("player").alias("leader"), F.col("leader").alias("above")
        )
        joined = level.join(parent_leaders, [*by, "leader"], "left")
        resolved = joined.select(
            *by, "player", F.coalesce("above", "leader").alias("leader")
        )
    return resolved


def label_groups(leaders: DataFrame, name_col: str, size_col: str) -> DataFrame:
    """Label each leader's group with its minimum player name (``name_col``) and player count (``size_col``)."""
    leaders = materialize(leaders)
    groups = leaders.groupBy("leader").agg(
        F.min("player").alias(name_col), F.count("*").alias(size_col)
    )
    return join_aggregate_skew_safe(leaders, groups, ["leader"]).drop("leader")
