"""Entity resolution for the passing graph: identify players by id instead of name.

Pass events have a recipient name but no id, so the stored graph is keyed by name. This merges players who share
a name and splits those with multiple spellings. Within a single match and team, however, a name maps to one id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.graph.links import (
    MATCH_TEAM_KEY,
    merge_parallel_edges,
    match_links,
    distinct_players,
    with_endpoint_values,
)
from passnet.graph.pagerank import pagerank
from passnet.operators.players import normalize_lineups
from passnet.operators.ranking import top_n
from passnet.scratch import materialize

_APPEARANCE_KEY = [*MATCH_TEAM_KEY, "player"]


def pagerank_by_player_id(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Compute ``pagerank`` per ``player_id``, labelled with the name used in the most matches.

    Passes with unresolved ids are kept: a name with no id in a match is keyed by name and has a null ``player_id``.
    """
    links = materialize(match_links(events))
    appearances = distinct_players(links, MATCH_TEAM_KEY).join(
        _resolve_player_ids(events, lineups), _APPEARANCE_KEY, "left"
    )
    person_key = F.coalesce(
        F.col("player_id").cast("string"), F.concat(F.lit("?"), "player")
    )
    identities = materialize(appearances.withColumn("person", person_key))

    edges = with_endpoint_values(links, identities, "person", MATCH_TEAM_KEY).select(
        "src_person", "dst_person", "weight"
    )
    scores = pagerank(
        merge_parallel_edges(edges.toDF("src", "dst", "weight"))
    ).withColumnRenamed("player", "person")
    names = top_n(
        identities.groupBy("person", "player_id", "player").count(),
        1,
        [F.desc("count"), "player"],
        ["person"],
    )
    return names.join(scores, "person").select("player_id", "player", "pagerank")


def _resolve_player_ids(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Return the most frequent id in events and lineups per match, team and name. Ties go to the smallest id."""
    event_players = events.select(
        event.match_id(),
        event.team(),
        F.col("player.name").alias("player"),
        "player_id",
    )
    id_counts = (
        event_players.unionByName(normalize_lineups(lineups, "player_id"))
        .dropna()
        .groupBy(*_APPEARANCE_KEY, "player_id")
        .count()
    )
    return top_n(id_counts, 1, [F.desc("count"), "player_id"], _APPEARANCE_KEY).select(
        *_APPEARANCE_KEY, "player_id"
    )
