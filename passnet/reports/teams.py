"""Team-level passing reports: per-match metrics, trends and rollups."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.functions.numbers import sum_where
from passnet.operators.matches import (
    select_with_string_id,
    match_metadata,
    with_match_date,
)
from passnet.operators.passes import completed_passes
from passnet.operators.players import explode_players
from passnet.operators.ranking import top_n
from passnet.operators.skew import with_ordered_window
from passnet.scratch import materialize

_MATCH_ORDER_COLUMNS = ["match_date", "match_id"]


def compute_team_match_passing(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute each team's attempted and completed passes, completion rate, pass share and venue per match."""
    counts = (
        events.filter(event.is_pass())
        .groupBy(event.match_id(), event.team())
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(event.has_no_outcome()).alias("completed"),
        )
    )
    matches = select_with_string_id(
        match_metadata(documents), "match_date", "home_team", "away_team"
    )
    team = F.col("team")
    return counts.join(matches, "match_id", "left").select(
        "match_id",
        "team",
        "match_date",
        F.when(team == F.col("home_team"), "home")
        .when(team == F.col("away_team"), "away")
        .alias("venue"),
        "attempts",
        "completed",
        (F.col("completed") / F.col("attempts")).alias("completion_rate"),
        F.try_divide(
            "completed", F.sum("completed").over(Window.partitionBy("match_id"))
        ).alias("pass_share"),
    )


def compute_match_network_metrics(events: DataFrame) -> DataFrame:
    """Compute the size, density, reciprocity and top player's pass share of each team's network per match."""
    passer = F.col("passer")
    recipient = F.col("recipient")
    passes = completed_passes(events).filter(
        F.col("team").isNotNull() & (passer != recipient)
    )
    pairs = passes.groupBy(
        "match_id",
        "team",
        F.least(passer, recipient).alias("a"),
        F.greatest(passer, recipient).alias("b"),
    ).agg(
        F.count("*").alias("passes"),
        (F.bool_or(passer < recipient) & F.bool_or(passer > recipient)).alias("mutual"),
    )
    player_stats = (
        pairs.withColumn("player", F.explode(F.array("a", "b")))
        .groupBy("match_id", "team", "player")
        .agg(
            F.sum("passes").alias("touches"),
            F.count("*").alias("partners"),
            F.count_if("mutual").alias("mutual"),
        )
    )
    # Summing over players counts each pair and each pass twice, and each reciprocated directed link once.
    network_stats = player_stats.groupBy("match_id", "team").agg(
        F.count("*").alias("players"),
        F.shiftright(F.sum(F.col("partners") + F.col("mutual")), 1).alias("links"),
        F.shiftright(F.sum("touches"), 1).alias("passes"),
        F.sum("mutual").alias("mutual_links"),
        F.max("touches").alias("most_touches"),
    )
    return network_stats.withColumns(
        {
            "density": F.col("links") / (F.col("players") * (F.col("players") - 1)),
            "reciprocity": F.col("mutual_links") / F.col("links"),
            "top_player_share": F.col("most_touches") / F.col("passes"),
        }
    ).drop("mutual_links", "most_touches")


def compute_half_time_shift(events: DataFrame) -> DataFrame:
    """Compare each team's first- and second-half networks: links kept, dropped and added, and cosine similarity.

    ``similarity`` is null for a team with no completed passes in one of the halves.
    """
    period = F.col("match_period")
    passes = completed_passes(events, "match_period").dropna().filter(period.isin(1, 2))
    links = passes.groupBy("match_id", "team", "passer", "recipient").agg(
        F.count_if(period == 1).alias("first"), F.count_if(period == 2).alias("second")
    )
    first_half = F.col("first").cast("double")
    second_half = F.col("second").cast("double")
    return links.groupBy("match_id", "team").agg(
        F.sum("first").alias("first_half_passes"),
        F.sum("second").alias("second_half_passes"),
        F.count_if(first_half * second_half > 0).alias("kept_links"),
        F.count_if(second_half == 0).alias("dropped_links"),
        F.count_if(first_half == 0).alias("added_links"),
        F.try_divide(
            F.sum(first_half * second_half),
            F.sqrt(F.sum(first_half**2) * F.sum(second_half**2)),
        ).alias("similarity"),
    )


def compute_team_passing_form(
    facts: DataFrame, matches: DataFrame, window_size: int = 5
) -> DataFrame:
    """Compute each team's change in passes between dated matches and a moving average over ``window_size`` matches."""

    def build_trend_columns(window: WindowSpec) -> dict:
        return {
            "passes_change": F.col("passes") - F.lag("passes").over(window),
            "moving_average": F.avg("passes").over(
                window.rowsBetween(1 - window_size, 0)
            ),
        }

    trends = with_ordered_window(
        with_match_date(_sum_team_match_passes(facts), matches),
        ["team"],
        _MATCH_ORDER_COLUMNS,
        build_trend_columns,
        reach=window_size,
    )
    match_number = F.col("position").cast("int").alias("match_number")
    return trends.select(
        "team",
        "match_id",
        "match_date",
        match_number,
        "passes",
        "passes_change",
        "moving_average",
    )


def compute_network_stability(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the shared link count and cosine similarity between each team's networks in consecutive matches."""
    links = facts.filter(F.col("team").isNotNull() & (F.col("pass_count") > 0)).select(
        "team",
        "match_id",
        "passer",
        "recipient",
        F.col("pass_count").cast("double").alias("weight"),
    )
    l2_norms = links.groupBy("team", "match_id").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    ordered_matches = with_ordered_window(
        with_match_date(l2_norms, matches),
        ["team"],
        _MATCH_ORDER_COLUMNS,
        lambda window: {
            f"previous_{name}": F.lag(name).over(window)
            for name in ("match_id", "length")
        },
    )
    match_pairs = materialize(ordered_matches.filter(F.col("position") > 1))

    previous_links = links.withColumnsRenamed(
        {"match_id": "previous_match_id", "weight": "previous_weight"}
    )
    link_overlap = (
        links.join(match_pairs, ["team", "match_id"])
        .join(
            previous_links.hint("merge"),
            ["team", "previous_match_id", "passer", "recipient"],
        )
        .groupBy("team", "match_id")
        .agg(
            F.count("*").alias("shared_links"),
            F.sum(F.col("weight") * F.col("previous_weight")).alias("product"),
        )
    )
    similarity = (
        F.col("product") / (F.col("length") * F.col("previous_length"))
    ).alias("similarity")
    comparisons = match_pairs.join(link_overlap, ["team", "match_id"], "left").fillna(
        0, ["shared_links", "product"]
    )
    return comparisons.select(
        "team", "match_id", "previous_match_id", "shared_links", similarity
    )


def find_top_partnerships(facts: DataFrame, limit: int = 5) -> DataFrame:
    """Return each team's top ``limit`` player pairs, ranked by the number of passes between them."""
    passer = F.col("passer")
    recipient = F.col("recipient")
    pairs = (
        facts.filter(F.col("team").isNotNull() & (passer != recipient))
        .groupBy(
            "team",
            F.least(passer, recipient).alias("player_a"),
            F.greatest(passer, recipient).alias("player_b"),
        )
        .agg(
            F.sum("pass_count").alias("passes"),
            sum_where(passer < recipient, F.col("pass_count")).alias("a_to_b"),
            F.count_distinct("match_id").alias("matches"),
        )
    )
    top_pairs = top_n(
        pairs, limit, [F.desc("passes"), "player_a", "player_b"], ["team"]
    )
    return top_pairs.select(
        "team", "place", "player_a", "player_b", "passes", "a_to_b", "matches"
    )


def build_competition_season_rollup(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Roll up passes, matches and passers by competition, season and team. ``grain`` gives the aggregation level."""
    dimensions = ["competition", "season", "team"]
    enriched_facts = facts.join(
        select_with_string_id(matches, "competition", "season"), "match_id", "left"
    )
    # Pre-aggregate with one grouping set per distinct count, so the rollup does not multiply the fact rows.
    pre_aggregated = enriched_facts.groupingSets(
        [[*dimensions, "match_id"], [*dimensions, "passer"]],
        *dimensions,
        "match_id",
        "passer",
    ).agg(F.sum("pass_count").alias("passes"))
    rollup_level = F.bit_count(F.grouping_id())
    totals = pre_aggregated.rollup(*dimensions).agg(
        F.get(F.lit(["team", "season", "competition", "all"]), rollup_level).alias(
            "grain"
        ),
        sum_where(F.col("match_id").isNotNull(), F.col("passes")).alias("passes"),
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct("passer").alias("passers"),
    )
    return totals.select("grain", *dimensions, "passes", "matches", "passers")


def compute_manager_passing(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate each team's passes by manager. Joint managers each get full credit."""
    team_managers = F.array(
        *(
            F.struct(
                F.col(side).alias("team"), F.col(f"{side}_managers").alias("managers")
            )
            for side in ("home_team", "away_team")
        )
    )
    exploded_managers = select_with_string_id(matches, F.inline(team_managers)).select(
        "match_id", "team", F.inline("managers")
    )
    manager_matches = (
        exploded_managers.dropna(subset=["id", "team"])
        .groupBy("id", "team", "match_id")
        .agg(F.min("name").alias("name"))
    )
    return (
        manager_matches.join(
            _sum_team_match_passes(facts), ["team", "match_id"], "left"
        )
        .groupBy(F.col("id").alias("manager_id"), "team")
        .agg(
            F.min("name").alias("manager_name"),
            F.count("*").alias("matches"),
            F.count("passes").alias("matches_with_facts"),
            F.coalesce(F.sum("passes"), F.lit(0)).alias("passes"),
            F.avg("passes").alias("passes_per_match"),
        )
    )


def compute_playmaker_absence_effect(
    facts: DataFrame, playmakers: DataFrame
) -> DataFrame:
    """Compare each team's match count and passes per match with and without its playmaker.

    ``playmakers`` has one ``player`` per ``team``, who counts as present if they made or received a pass for that team.
    """
    playmakers = materialize(playmakers.select("team", "player"))
    appearances = (
        facts.select("team", "match_id", explode_players())
        .distinct()
        .join(playmakers, ["team", "player"])
    )
    has_playmaker = F.col("player").isNotNull()
    team_stats = (
        _sum_team_match_passes(facts)
        .join(appearances, ["team", "match_id"], "left")
        .groupBy("team")
        .agg(
            F.count_if(has_playmaker).alias("matches_with"),
            F.count_if(~has_playmaker).alias("matches_without"),
            F.avg(F.when(has_playmaker, F.col("passes"))).alias("passes_with"),
            F.avg(F.when(~has_playmaker, F.col("passes"))).alias("passes_without"),
        )
    )
    return playmakers.withColumnRenamed("player", "playmaker").join(team_stats, "team")


def _sum_team_match_passes(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(F.col("team").isNotNull())
        .groupBy("team", "match_id")
        .agg(F.sum("pass_count").alias("passes"))
    )
