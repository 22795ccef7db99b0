"""Possession-level reports: passing motifs and build-up involvement."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.operators.keys import has_null
from passnet.operators.players import explode_players
from passnet.operators.skew import with_ordered_window, join_aggregate_skew_safe
from passnet.scratch import materialize

_TEAM_POSSESSION_KEY = ["match_id", "possession", "team"]


def count_passing_motifs(events: DataFrame) -> DataFrame:
    """Count each team's motifs of three consecutive passes and compute each motif's share of the team total.

    The four ball holders are labelled in order of first appearance: ABAB, ABAC, ABCA, ABCB or ABCD.
    """

    def build_lag_columns(window: WindowSpec) -> dict:
        return {
            "first": F.lag("third", 2).over(window),
            "second": F.lag("third").over(window),
        }

    passes = _get_unambiguous_passes(events).withColumnRenamed("pass", "third")
    triples = with_ordered_window(
        passes, ["match_id", "possession"], ["event_index"], build_lag_columns, reach=2
    )
    a, b, c, d = (
        F.col(name)
        for name in ("first.passer", "second.passer", "third.passer", "third.recipient")
    )
    pass_chains = triples.filter(
        (F.col("first.team") == F.col("third.team"))
        & (F.col("second.team") == F.col("third.team"))
        & (F.col("first.recipient") == b)
        & (F.col("second.recipient") == c)
    )
    motif = (
        F.when(c == a, F.when(d == b, "ABAB").otherwise("ABAC"))
        .when(d == a, "ABCA")
        .when(d == b, "ABCB")
        .otherwise("ABCD")
    )
    counts = pass_chains.groupBy(
        F.col("third.team").alias("team"), motif.alias("motif")
    ).agg(F.count("*").alias("occurrences"))
    return counts.withColumn(
        "share",
        F.col("occurrences") / F.sum("occurrences").over(Window.partitionBy("team")),
    )


def _get_unambiguous_passes(events: DataFrame) -> DataFrame:
    """Deduplicate attempted passes, dropping any whose duplicates conflict.

    ``pass`` is null for a pass that breaks a sequence.
    """
    is_completed = event.has_no_outcome().alias("completed")
    pass_attributes = F.struct(
        "possession", event.team(), event.passer(), event.recipient(), is_completed
    )
    deduplicated_passes = (
        events.filter(event.is_pass() & ~has_null(["event_index", "possession"]))
        .select(event.match_id(), "event_index", pass_attributes.alias("delivered"))
        .groupBy("match_id", "event_index")
        .agg(F.min("delivered").alias("least"), F.max("delivered").alias("greatest"))
        .filter(F.col("least") == F.col("greatest"))
        .select("match_id", "event_index", "least.*")
    )
    continues_sequence = F.col("completed") & (F.col("passer") != F.col("recipient"))
    pass_struct = F.when(
        continues_sequence, F.struct("team", "passer", "recipient")
    ).alias("pass")
    return deduplicated_passes.select(
        "match_id", "possession", "event_index", pass_struct
    )


def compute_buildup_involvement(events: DataFrame) -> DataFrame:
    """Count the team moves each player is involved in, and how many of those include a shot.

    A move is one team's part of a possession, with at least one completed pass.
    """
    is_shot = F.col("type.name") == "Shot"
    actions = events.select(
        event.match_id(),
        "possession",
        event.team(),
        event.passer(),
        event.recipient(),
        event.is_completed_pass().alias("passed"),
        is_shot.alias("shot"),
    ).filter(~has_null(_TEAM_POSSESSION_KEY) & (F.col("passed") | F.col("shot")))
    moves = actions.groupBy(*_TEAM_POSSESSION_KEY).agg(
        (F.bool_or("passed") & F.bool_or("shot")).alias("brings_shot")
    )
    shot_moves = materialize(moves.filter("brings_shot"))
    participants = (
        actions.filter("passed")
        .select(*_TEAM_POSSESSION_KEY, explode_players())
        .filter(F.col("player").isNotNull())
        .distinct()
    )
    player_move_counts = (
        participants.join(shot_moves, _TEAM_POSSESSION_KEY, "left")
        .groupBy("team", "player")
        .agg(F.count("*").alias("moves"), F.count("brings_shot").alias("shot_moves"))
    )
    with_team_totals = join_aggregate_skew_safe(
        player_move_counts, shot_moves.groupBy("team").count(), ["team"], "left"
    )
    return with_team_totals.withColumn(
        "shot_move_share", F.col("shot_moves") / F.col("count")
    ).drop("count")
