"""Louvain community detection for passing networks (Blondel et al., 2008)."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.functions.numbers import sum_where
from passnet.graph.iteration import GraphLoop, Step, is_self_message, receiver_key
from passnet.graph.links import (
    map_endpoints_to_leaders,
    resolve_final_leaders,
    is_self_loop,
    label_groups,
    to_undirected,
    with_self_loops,
)
from passnet.operators.skew import join_aggregate_skew_safe
from passnet.scratch import materialize, materialize_measured

# Synchronous updates could make two players swap communities forever. Moves to a larger community always apply; moves
# to a smaller one are skipped for the first _MERGE_SWEEPS sweeps, then in about one sweep in _SKIP_MOVE_MODULUS.
_MERGE_SWEEPS = 2
_SKIP_MOVE_MODULUS = 4


def detect_communities(links: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Assign each player a ``community``, labelled by its minimum player name. Direction and self-loops are ignored.

    Players move to the neighbouring community with the highest modularity gain. Communities are then contracted into
    the vertices of a smaller graph, and this repeats while modularity improves by at least ``min_gain``. Moves are
    scheduled by hashing player names, so the result is deterministic.
    """
    loop = GraphLoop(to_undirected(links.filter(~is_self_loop())))
    graph, levels = loop.links, []
    while True:
        leaders, gain = _run_local_moving(loop, graph, min_gain)
        levels.append(leaders)
        if gain < min_gain:
            return loop.result(
                label_groups(
                    resolve_final_leaders(levels), "community", "players"
                ).drop("players")
            )
        contracted = (
            map_endpoints_to_leaders(graph, leaders)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )
        graph = materialize(contracted)


def _run_local_moving(
    loop: GraphLoop, graph: DataFrame, min_gain: float
) -> tuple[DataFrame, float]:
    """Return the best assignment found (each player's ``leader``) and its modularity gain over singletons."""
    degrees, degree_metrics = materialize_measured(
        graph.groupBy(F.col("src").alias("player")).agg(
            F.sum("weight").alias("degree")
        ),
        total=F.sum("degree"),
    )
    links = with_self_loops(graph, weight=0.0).join(
        degrees.toDF("dst", "receiver_degree"), "dst"
    )
    state = degrees.withColumn("community", F.col("player"))
    history = []
    metric_aggs = {"modularity": F.sum("modularity"), "gain": F.sum("gain")}
    with loop.sending_along(links) as send_messages:
        run_sweep = _build_sweep_step(send_messages, degree_metrics["total"] or 1.0)
        for sweep_index in count():
            state, metrics = materialize_measured(
                run_sweep(state, sweep_index), **metric_aggs
            )
            history.append((round(metrics["modularity"] or 0, 9), sweep_index, state))
            best_modularity, best_index, best_state = max(
                history, key=lambda entry: entry[0]
            )
            # Oscillating moves keep predicting a gain, so also stop once modularity no longer improves.
            if (
                metrics["gain"] or 0
            ) < min_gain or sweep_index - best_index >= _SKIP_MOVE_MODULUS:
                break
    return (
        best_state.select("player", F.col("before").alias("leader")),
        best_modularity - history[0][0],
    )


def _build_sweep_step(
    send_messages: Step, total_degree: float
) -> Callable[[DataFrame, int], DataFrame]:
    """Build a function that takes the state and sweep index and updates all players synchronously.

    Its output has each player's new ``community``, their previous one (``before``), their contribution to
    ``modularity`` before the sweep, and the ``gain`` their best move would yield in isolation.
    """
    is_current = F.col("own")
    degree = F.col("degree")
    volume = F.col("volume")
    candidate_keys = [
        receiver_key(),
        "community",
        "volume",
        F.col("receiver_degree").alias("degree"),
    ]
    candidate_aggs = [
        F.sum("weight").alias("weight"),
        sum_where(~is_self_message(), F.col("weight")).alias("with_others"),
        F.bool_or(is_self_message()).alias("own"),
    ]
    move_score = (
        F.col("with_others")
        - degree * F.when(is_current, volume - degree).otherwise(volume) / total_degree
    )
    best_move_aggs = [
        F.max("degree").alias("degree"),
        F.max(F.struct(move_score.alias("appeal"), "own", "volume", "community")).alias(
            "best"
        ),
        F.max(F.when(is_current, move_score)).alias("staying"),
        F.max(F.when(is_current, F.col("community"))).alias("before"),
        F.max(F.when(is_current, volume)).alias("volume"),
        F.max(
            F.when(
                is_current,
                (F.col("weight") - degree * volume / total_degree) / total_degree,
            )
        ).alias("modularity"),
    ]
    gain = (2 * (F.col("best.appeal") - F.col("staying")) / total_degree).alias("gain")
    is_target_larger = F.struct("best.volume", "best.community") > F.struct(
        "volume", F.col("before").alias("community")
    )

    def run_sweep(state: DataFrame, sweep_index: int) -> DataFrame:
        volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
        members = join_aggregate_skew_safe(
            state.select("player", "community"), volumes, ["community"]
        )
        candidates = (
            send_messages(members).groupBy(*candidate_keys).agg(*candidate_aggs)
        )
        can_move_to_smaller = F.expr(
            f"{sweep_index} >= {_MERGE_SWEEPS} AND pmod(xxhash64(player, {sweep_index}), {_SKIP_MOVE_MODULUS}) > 0"
        )
        community = (
            F.when(is_target_larger | can_move_to_smaller, F.col("best.community"))
            .otherwise(F.col("before"))
            .alias("community")
        )
        best_moves = candidates.groupBy("player").agg(*best_move_aggs)
        return best_moves.select(
            "player", "degree", community, "before", "modularity", gain
        )

    return run_sweep
