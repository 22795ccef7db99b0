"""Player-level passing and career reports."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.functions.numbers import sum_where
from passnet.operators.keys import has_null
from passnet.operators.matches import select_with_string_id, with_match_date
from passnet.operators.passes import completed_passes
from passnet.operators.players import explode_players, normalize_lineups
from passnet.operators.skew import with_ordered_window


def compute_player_pass_totals(facts: DataFrame) -> DataFrame:
    """Count each player's passes made and received, matches, and distinct recipients and suppliers.

    A self-pass counts as both made and received.
    """
    links = facts.groupBy("passer", "recipient").agg(
        F.sum("pass_count").alias("passes")
    )
    player_roles = links.unpivot("passes", ["passer", "recipient"], "role", "player")
    is_passer = F.col("role") == "passer"
    totals = player_roles.groupBy("player").agg(
        sum_where(is_passer, F.col("passes")).alias("passes_made"),
        sum_where(~is_passer, F.col("passes")).alias("passes_received"),
        F.count_if(is_passer).alias("recipients"),
        F.count_if(~is_passer).alias("suppliers"),
    )
    appearances = facts.select(explode_players(), "match_id")
    match_counts = appearances.groupBy("player").agg(
        F.count_distinct("match_id").alias("matches")
    )
    return totals.join(match_counts, "player").select(
        "player", "passes_made", "passes_received", "matches", "recipients", "suppliers"
    )


def build_player_overview(
    players: DataFrame, facts: DataFrame, matches: DataFrame
) -> DataFrame:
    """Enrich players with ``passes_made`` and the ``last_match_date`` on which they made or received a pass."""
    passes_made = sum_where(
        F.col("player") == F.col("passer"), F.col("pass_count")
    ).alias("made")
    appearances = (
        facts.select("*", explode_players())
        .groupBy("match_id", "player")
        .agg(passes_made)
    )
    activity = (
        appearances.join(
            select_with_string_id(matches, "match_date"), "match_id", "left"
        )
        .groupBy("player")
        .agg(
            F.sum("made").alias("passes_made"),
            F.max("match_date").alias("last_match_date"),
        )
    )
    return players.join(activity, "player", "left").fillna({"passes_made": 0})


def compute_pass_map_positions(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Compute the average origin of each player's completed passes per match, and flag starters.

    ``starter`` is null for players missing from the lineup.
    """
    key_columns = ["match_id", "team", "player"]
    passes = (
        completed_passes(events, "start_xy")
        .withColumnRenamed("passer", "player")
        .filter(~has_null(key_columns))
    )
    is_on_pitch = event.is_on_pitch("start_xy")
    positions = passes.groupBy(*key_columns).agg(
        F.count("*").alias("passes"),
        F.avg(F.when(is_on_pitch, event.x_coordinate("start_xy"))).alias("mean_x"),
        F.avg(F.when(is_on_pitch, event.y_coordinate("start_xy"))).alias("mean_y"),
    )
    is_starter = F.bool_or(F.col("starter").eqNullSafe(True)).alias("starter")
    return positions.join(
        normalize_lineups(lineups, "starter").groupBy(*key_columns).agg(is_starter),
        key_columns,
        "left",
    )


def compute_player_team_spells(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Group each player's consecutive dated matches for one team into spells. Rejoining a team starts a new spell."""

    def build_boundary_flags(window: WindowSpec) -> dict:
        return {
            "opens": ~F.col("team").eqNullSafe(F.lag("team").over(window)),
            "closes": ~F.col("team").eqNullSafe(F.lead("team").over(window)),
        }

    appearances = (
        facts.filter(F.col("team").isNotNull())
        .select(explode_players(), "match_id", "team")
        .distinct()
    )
    dated_appearances = with_match_date(appearances, matches)
    flagged_appearances = with_ordered_window(
        dated_appearances,
        ["player"],
        ["match_date", "match_id", "team"],
        build_boundary_flags,
    )

    # Each spell has one start and one end boundary, so a player's boundaries 2n - 1 and 2n belong to spell n.
    boundaries = flagged_appearances.withColumnRenamed(
        "position", "appearance"
    ).unpivot(
        ["player", "team", "match_date", "appearance"],
        ["opens", "closes"],
        "border",
        "marked",
    )
    numbered_boundaries = with_ordered_window(
        boundaries.filter("marked"), ["player"], ["appearance", "border"]
    )
    spell_number = F.ceil(F.col("position") / 2).cast("int").alias("spell_number")
    return numbered_boundaries.groupBy("player", spell_number, "team").agg(
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        (F.max("appearance") - F.min("appearance") + 1).alias("matches"),
    )
