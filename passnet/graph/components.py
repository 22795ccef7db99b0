"""Weakly and strongly connected components of the passing graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.graph.iteration import (
    GraphLoop,
    is_self_message,
    receiver_key,
    iterate_until_converged,
)
from passnet.graph.links import (
    map_endpoints_to_leaders,
    with_reverse_links,
    resolve_final_leaders,
    forward_and_reverse_networks,
    is_self_loop,
    label_groups,
    distinct_players,
    unordered_pairs,
    with_endpoint_values,
    with_self_loops,
)
from passnet.operators.skew import join_aggregate_skew_safe
from passnet.scratch import materialize, materialize_measured


def component_leaders(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign the same ``leader`` to all players in a weakly connected component.

    Each round contracts the graph by merging every player into the neighbour with the lowest hash. The graph
    shrinks by a constant factor per round, regardless of its diameter (Bögeholz, Brand and Todor, 2020).
    Contraction continues until no links remain, so the graph never has to fit in a single task.
    """
    loop = GraphLoop(unordered_pairs(links, by))
    pairs, levels = loop.links, []
    while True:
        min_priority = F.min(
            F.least(
                _random_priority("src", len(levels)),
                _random_priority("dst", len(levels)),
            )
        )
        leaders = (
            with_reverse_links(pairs)
            .groupBy(*by, F.col("src").alias("player"))
            .agg(min_priority["name"].alias("leader"))
        )
        levels.append(materialize(leaders))
        remaining = map_endpoints_to_leaders(pairs, levels[-1], by).filter(
            ~is_self_loop()
        )
        pairs, metrics = materialize_measured(unordered_pairs(remaining, by))
        if not metrics["rows"]:
            return loop.result(resolve_final_leaders(levels, by))


def player_components(facts: DataFrame) -> DataFrame:
    """Return each player's connected component, with its player and team counts."""
    edges = facts.filter(F.col("pass_count") > 0).withColumnsRenamed(
        {"passer": "src", "recipient": "dst"}
    )
    members = materialize(
        label_groups(component_leaders(edges), "component", "component_players")
    )
    player_teams = (
        edges.select(F.col("src").alias("player"), "team")
        .distinct()
        .join(members, "player")
    )
    team_counts = player_teams.groupBy("component").agg(
        F.count_distinct("team").alias("component_teams")
    )
    return join_aggregate_skew_safe(members, team_counts, ["component"]).select(
        *members.columns, "component_teams"
    )


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return each player's strongly connected component as ``group_name`` and ``group_players``.

    Most passing is reciprocal, so contracting reciprocal links first leaves a much smaller graph. Each remaining
    player is labelled with their lowest-hash ancestor and descendant. If these are the same player, that player
    is the component's leader. Players with different labels cannot share a component, so links between them are dropped.
    """
    loop = GraphLoop(links.select("src", "dst"))
    reciprocal_links = (
        with_reverse_links(with_self_loops(loop.links))
        .groupBy("src", "dst")
        .count()
        .filter(F.col("count") > 1)
    )
    initial_leaders = materialize(component_leaders(reciprocal_links))
    remaining, metrics = materialize_measured(
        map_endpoints_to_leaders(loop.links, initial_leaders)
        .filter(~is_self_loop())
        .distinct()
    )
    resolved = initial_leaders.limit(0)
    seed = 0
    while metrics["rows"]:
        seed += 1
        min_priorities = _propagate_min_priority(
            loop, forward_and_reverse_networks(remaining), ["forward"], seed
        )
        label = F.struct(
            F.max(F.when(F.col("forward"), F.col("lowest.name"))).alias("ancestor"),
            F.max(F.when(~F.col("forward"), F.col("lowest.name"))).alias("descendant"),
        )
        player_labels = materialize(
            min_priorities.groupBy("player").agg(label.alias("mark"))
        )
        is_resolved = F.col("mark.ancestor") == F.col("mark.descendant")
        resolved = resolved.unionByName(
            player_labels.filter(is_resolved).select(
                "player", F.col("mark.ancestor").alias("leader")
            )
        )
        unresolved_links = with_endpoint_values(
            remaining, player_labels.filter(~is_resolved), "mark"
        )
        same_label_links = unresolved_links.filter(
            F.col("src_mark") == F.col("dst_mark")
        )
        remaining, metrics = materialize_measured(same_label_links.select("src", "dst"))
    return loop.result(
        label_groups(
            resolve_final_leaders([initial_leaders, resolved]),
            "group_name",
            "group_players",
        )
    )


def _random_priority(player_col: str, seed: int) -> Column:
    """Return a pseudorandom sort key for a player. Each ``seed`` gives a different ordering."""
    return F.struct(
        F.xxhash64(F.lit(seed), player_col).alias("lot"),
        F.col(player_col).alias("name"),
    )


def _propagate_min_priority(
    loop: GraphLoop, links: DataFrame, by: Sequence[str], seed: int
) -> DataFrame:
    """For each player, compute ``lowest``: the minimum priority among all players with a path to them."""
    min_priority = F.min("lowest")
    previous_priority = F.min(F.when(is_self_message(), F.col("lowest")))
    group_keys = [*by, receiver_key()]
    aggregates = [
        min_priority.alias("lowest"),
        (min_priority < previous_priority).alias("changed"),
    ]
    with loop.sending_along(with_self_loops(links, by), by) as send:

        def step(state: DataFrame) -> DataFrame:
            # Reachability is transitive, so pointer jumping covers long paths in few steps.
            ancestors = state.select(*by, F.col("player").alias("name"), "lowest")
            jumped = (
                state.select(*by, "player", "lowest.name")
                .join(ancestors, [*by, "name"])
                .drop("name")
            )
            return send(jumped).groupBy(*group_keys).agg(*aggregates)

        return iterate_until_converged(
            distinct_players(links, by).withColumn(
                "lowest", _random_priority("player", seed)
            ),
            step,
            steps_per_job=1,
        )
