"""Predict which pairs of starters will be linked by a completed pass.

The prior odds of a link are the odds for the role pair, multiplied by the passer's and the recipient's odds ratios
relative to the global average. The prior is then updated with the pair's own history. All of these estimates are
smoothed link rates. Their denominators are derived from lineup sizes, so the model trains on every earlier match
without enumerating the unlinked pairs.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.functions.numbers import sum_where
from passnet.operators.passes import completed_passes
from passnet.operators.players import normalize_lineups
from passnet.operators.skew import join_aggregate_skew_safe
from passnet.schemas import FACT_KEY
from passnet.scratch import materialize, materialize_measured
from passnet.settings import MAX_GROUP_ROWS

# Roles assigned to starters in a lineup. Any other value falls into a fifth category.
ROLES = ("goalkeeper", "defender", "midfielder", "forward")

# Pseudo-counts, in pairs, that shrink link rates toward the prior so that small samples are not overweighted.
_STATS_SMOOTHING = 20
_PAIR_SMOOTHING = 8

_LINEUP_KEY = ["match_id", "team"]
_PAIR_KEY = ["team", "passer", "recipient"]
_ROLE_PAIR_KEY = ["passer_role", "recipient_role"]


class _Model(NamedTuple):
    """The global link rate and the role, player and pair statistics computed from the training matches."""

    average: float
    roles: DataFrame
    players: DataFrame
    pairs: DataFrame


def predict_links(
    events: DataFrame, lineups: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict the ``probability`` that each ordered pair of a team's starters is ``linked`` by a completed pass.

    The model is trained on matches that began before ``train_before`` and scores the remaining matches.
    """
    starters = _get_starters(events, lineups, train_before)
    observed_links = (
        completed_passes(events)
        .filter(F.col("passer") != F.col("recipient"))
        .select(*FACT_KEY)
    )
    observed_links = materialize(observed_links.distinct())
    model = _fit_model(starters.filter("earlier"), observed_links)

    test_starters = starters.filter(~F.col("earlier")).join(
        model.players, ["team", "player"], "left"
    )
    pairs = (
        _build_candidate_pairs(test_starters)
        # Safe to broadcast: there are only five roles, so this table has at most 25 rows.
        .join(F.broadcast(model.roles), _ROLE_PAIR_KEY, "left")
        .join(model.pairs, _PAIR_KEY, "left")
        .join(observed_links.withColumn("linked", F.lit(True)), list(FACT_KEY), "left")
        .fillna(0)
        .fillna(False)
    )
    return pairs.select(
        *_LINEUP_KEY,
        "passer",
        "recipient",
        "linked",
        _link_probability(model.average).alias("probability"),
    )


def _get_starters(
    events: DataFrame, lineups: DataFrame, train_before: datetime
) -> DataFrame:
    """Return the starters of matches with a known start time, along with their ``role`` and lineup ``size``."""
    match_splits = events.groupBy(event.match_id()).agg(
        (F.min("event_time") < F.lit(train_before)).alias("earlier")
    )
    role_index = F.coalesce(
        F.array_position(F.lit(list(ROLES)), F.col("pitch_role")), F.lit(0)
    ).alias("role")
    normalized_lineups = normalize_lineups(
        lineups.filter("starter"), role_index
    ).dropna()
    starters = normalized_lineups.groupBy(*_LINEUP_KEY, "player").agg(
        F.max("role").alias("role")
    )
    lineup_sizes = (
        starters.groupBy(*_LINEUP_KEY)
        .agg(F.count("role").alias("size"))
        .join(match_splits.dropna(), "match_id")
    )
    return materialize(join_aggregate_skew_safe(starters, lineup_sizes, _LINEUP_KEY))


def _fit_model(starters: DataFrame, observed_links: DataFrame) -> _Model:
    links = observed_links.join(
        _prefix_player_columns(starters, "passer"), ["match_id", "passer"]
    ).join(_prefix_player_columns(starters, "recipient"), [*_LINEUP_KEY, "recipient"])
    links = materialize(
        links.groupBy(*_PAIR_KEY, *_ROLE_PAIR_KEY).agg(F.count("*").alias("links"))
    )
    role_stats, totals = materialize_measured(
        _compute_role_stats(starters, links),
        links=F.sum("role_links"),
        chances=F.sum("role_chances"),
    )
    global_link_rate = ((totals["links"] or 0) + 1) / ((totals["chances"] or 0) + 2)
    pair_stats = links.groupBy(*_PAIR_KEY).agg(F.sum("links").alias("pair_links"))
    return _Model(
        global_link_rate, role_stats, _compute_player_stats(starters, links), pair_stats
    )


def _compute_role_stats(starters: DataFrame, links: DataFrame) -> DataFrame:
    """Count the candidate pairs of starters (``role_chances``) and the linked pairs for each role pair."""
    role_counts = starters.groupBy(*_LINEUP_KEY, "role").count()
    is_same_role = (F.col("passer_role") == F.col("recipient_role")).cast("int")
    num_candidates = F.sum(
        F.col("passer_count") * (F.col("recipient_count") - is_same_role)
    ).alias("role_chances")
    candidate_counts = (
        _prefix_player_columns(role_counts, "passer")
        .join(_prefix_player_columns(role_counts, "recipient"), _LINEUP_KEY)
        .groupBy(*_ROLE_PAIR_KEY)
        .agg(num_candidates)
    )
    return candidate_counts.join(
        links.groupBy(*_ROLE_PAIR_KEY).agg(F.sum("links").alias("role_links")),
        _ROLE_PAIR_KEY,
        "left",
    )


def _compute_player_stats(starters: DataFrame, links: DataFrame) -> DataFrame:
    """Count each player's ``starts``, team ``matches``, candidate links (``chances``), and links made and received."""
    player_starts = starters.groupBy("team", "player").agg(
        F.count("*").alias("starts"), F.sum(F.col("size") - 1).alias("chances")
    )
    match_counts = starters.groupBy("team").agg(
        F.count_distinct("match_id").alias("matches")
    )
    endpoints = links.unpivot(
        ["team", "links"], ["passer", "recipient"], "end", "player"
    )
    link_counts = endpoints.groupBy("team", "player").agg(
        sum_where(F.col("end") == "passer", F.col("links")).alias("made"),
        sum_where(F.col("end") == "recipient", F.col("links")).alias("received"),
    )
    return join_aggregate_skew_safe(
        player_starts.join(link_counts, ["team", "player"], "left"),
        match_counts,
        ["team"],
    )


def _build_candidate_pairs(starters: DataFrame) -> DataFrame:
    """Build the pairs to score, salting the passers of oversized lineups to spread the self-join across tasks."""
    num_shards = F.ceil(F.col("size") ** 2 / MAX_GROUP_ROWS.of(starters.sparkSession))
    passers = _prefix_player_columns(
        starters.withColumn("shard", F.pmod(F.xxhash64("player"), num_shards)), "passer"
    )
    recipients = _prefix_player_columns(
        starters.withColumn("shard", F.explode(F.sequence(F.lit(0), num_shards - 1))),
        "recipient",
    )
    return passers.join(recipients, [*_LINEUP_KEY, "shard"]).filter(
        F.col("passer") != F.col("recipient")
    )


def _prefix_player_columns(starters: DataFrame, prefix: str) -> DataFrame:
    """Rename ``player`` to ``prefix`` and prefix all other columns except the lineup key and ``shard``."""
    column_mapping = {
        name: f"{prefix}_{name}"
        for name in starters.columns
        if name not in (*_LINEUP_KEY, "shard")
    }
    return starters.withColumnsRenamed(column_mapping | {"player": prefix})


def _link_probability(global_link_rate: float) -> Column:
    def odds_ratio(link_count_col: str, candidate_count_col: str) -> Column:
        smoothed_rate = (
            F.col(link_count_col) + global_link_rate * _STATS_SMOOTHING
        ) / (F.col(candidate_count_col) + _STATS_SMOOTHING)
        return (
            smoothed_rate
            / (1 - smoothed_rate)
            * ((1 - global_link_rate) / global_link_rate)
        )

    prior_odds = (
        global_link_rate
        / (1 - global_link_rate)
        * odds_ratio("role_links", "role_chances")
        * odds_ratio("passer_made", "passer_chances")
        * odds_ratio("recipient_received", "recipient_chances")
    )
    # Expected number of matches both players started, assuming they were selected independently.
    expected_joint_starts = F.try_divide(
        F.col("passer_starts") * F.col("recipient_starts"), "passer_matches"
    )
    joint_starts = F.greatest(expected_joint_starts, "pair_links")
    return (F.col("pair_links") + prior_odds / (1 + prior_odds) * _PAIR_SMOOTHING) / (
        joint_starts + _PAIR_SMOOTHING
    )
