"""PageRank (Brin and Page, 1998): playmakers are players who receive many passes from other playmakers.

A score is ``1 - damping`` plus ``damping`` times the incoming contributions; each sender's score is split across
their links by weight. Scores are not normalised, self-passes count, and dangling vertices contribute nothing.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.functions.numbers import SCORE_PLACES, rounded_score_desc
from passnet.graph.iteration import GraphLoop, Step, is_self_message, receiver_key
from passnet.graph.links import distinct_players, with_self_loops
from passnet.graph.packed import LinkStats, PackedNetworks
from passnet.graph.routing import (
    route_by_component_size,
    route_by_network_size,
    route_all_sources_search,
)
from passnet.graph.search import source_batches
from passnet.operators.frames import union_all
from passnet.operators.ranking import top_n
from passnet.operators.skew import join_aggregate_skew_safe
from passnet.scratch import IterationStateStore, materialize_measured

DAMPING = 0.85
ITERATIONS = 20

_ITERATIONS_PER_JOB = 7

_SCORES_SCHEMA = "player STRING, pagerank DOUBLE"

# Approximate fraction of a club's score that stays within the club in each update.
_RETAINED_FRACTION = 0.96


class ConvergenceError(RuntimeError):
    """Raised when the scores do not converge within the iteration limit."""


def base_score(damping: float = DAMPING) -> float:
    """Return the score of a player with no incoming links."""
    return round(1 - damping, 12)


def pagerank(
    links: DataFrame,
    by: Sequence[str] = (),
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
    stored: LinkStats | None = None,
) -> DataFrame:
    """Compute each player's ``pagerank`` with exactly ``iterations`` synchronous updates from the base score.

    Connected components are independent, so if the links have a ``component`` column, only large ones need joins.
    """
    run_with_joins = partial(
        _pagerank_with_joins, damping=damping, iterations=iterations
    )
    kernel = partial(_packed_pagerank, damping=damping, iterations=iterations)
    if "component" in links.columns and not by:
        return route_by_component_size(
            links.select("component", "src", "dst", "weight"),
            _SCORES_SCHEMA,
            kernel,
            run_with_joins,
            stored,
        )
    projected_links = links.select(*by, "src", "dst", "weight")
    if not by:
        return run_with_joins(projected_links, by, stored=stored)
    return route_by_network_size(
        projected_links, by, _SCORES_SCHEMA, kernel, run_with_joins, stored=stored
    )


def top_playmakers(
    links: DataFrame, by: Sequence[str], count: int = 5, stored: LinkStats | None = None
) -> DataFrame:
    """Return the top ``count`` players by PageRank in each network, with their rank as ``place``."""
    top_players = top_n(
        pagerank(links, by, stored=stored),
        count,
        [rounded_score_desc("pagerank"), "player"],
        by,
    )
    return top_players.select(*by, "place", "player", "pagerank")


def converged_pagerank(
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-4,
    max_iterations: int = 400,
) -> DataFrame:
    """Compute each player's ``pagerank`` to within a relative ``tolerance``, or raise ``ConvergenceError``.

    The bound holds for all scores once no score changes by more than ``tolerance`` times the base score.
    Little score flows between clubs, so late changes decay geometrically with a ratio close to ``damping``. Between
    jobs, scores are extrapolated to the sum of that series for as long as this converges faster than plain updates.
    """
    loop = GraphLoop(links)
    decay_rate = _RETAINED_FRACTION * damping
    extrapolation_factor = decay_rate / (1 - decay_rate)
    last_change = float("inf")
    scores = distinct_players(loop.links).withColumn("pagerank", F.lit(1.0))
    with loop.sending_along(_transition_probabilities(loop.links, ())) as send:
        update = _build_update_step(send, (), F.lit(base_score(damping)), damping)
        for _ in range(max_iterations // _ITERATIONS_PER_JOB):
            for _ in range(_ITERATIONS_PER_JOB):
                scores = update(scores)
            scores, metrics = materialize_measured(
                scores, change=F.max(F.abs("change"))
            )
            if (metrics["change"] or 0) <= tolerance * base_score(damping):
                return loop.result(scores.drop("change"))
            if metrics["change"] > last_change * damping**_ITERATIONS_PER_JOB:
                extrapolation_factor = 0
            last_change = metrics["change"]
            scores = scores.withColumn(
                "pagerank", F.col("pagerank") + extrapolation_factor * F.col("change")
            )
    raise ConvergenceError(
        f"PageRank is not within {tolerance} after {max_iterations} iterations"
    )


def personalised_pagerank(
    links: DataFrame,
    by: Sequence[str] = (),
    count: int = 3,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return the top ``count`` other players by ``score`` for each ``origin``, giving only the origin a base score."""
    options = {"count": count, "damping": damping, "iterations": iterations}
    scores = route_all_sources_search(
        links,
        by,
        "origin STRING, player STRING, score DOUBLE",
        partial(_packed_personalised_pagerank, **options),
        partial(_joined_personalised_pagerank, **options),
    )
    return _top_per_origin(scores, by, count).select(
        *by, "origin", "place", "player", "score"
    )


def _top_per_origin(scores: DataFrame, by: Sequence[str], count: int) -> DataFrame:
    candidates = scores.filter(
        (F.col("player") != F.col("origin")) & (F.col("score") > 0)
    )
    return top_n(
        candidates, count, [rounded_score_desc("score"), "player"], [*by, "origin"]
    )


def _transition_probabilities(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each link's ``share`` of its sender's weight. Self-loops keep players with no incoming links in the state."""
    out_weights = links.groupBy(*by, "src").agg(F.sum("weight").alias("sent"))
    probability = (F.col("weight") / F.col("sent")).alias("share")
    transitions = join_aggregate_skew_safe(links, out_weights, [*by, "src"]).select(
        *by, "src", "dst", probability
    )
    return with_self_loops(transitions, by, share=0.0)


def _build_update_step(
    send: Step, keys: Sequence[str], base: Column, damping: float
) -> Step:
    """Build a synchronous update step that returns each player's new ``pagerank`` and its ``change``."""
    new_score = base + damping * F.sum(F.col("pagerank") * F.col("share"))
    previous_score = F.max(F.when(is_self_message(), F.col("pagerank")))
    group_keys = [*keys, receiver_key()]
    aggregates = [
        new_score.alias("pagerank"),
        (new_score - previous_score).alias("change"),
    ]
    return lambda scores: send(scores).groupBy(*group_keys).agg(*aggregates)


def _iterate(update: Step, scores: DataFrame, iterations: int) -> DataFrame:
    state_store = IterationStateStore()
    for remaining in reversed(range(iterations)):
        scores = update(scores)
        if remaining % _ITERATIONS_PER_JOB == 0:
            scores, _ = state_store.advance(scores.drop("change"))
    return scores


def _pagerank_with_joins(
    links: DataFrame,
    by: Sequence[str],
    damping: float,
    iterations: int,
    stored: LinkStats | None = None,
) -> DataFrame:
    loop = GraphLoop(links, stored=stored)
    base = F.lit(base_score(damping))
    initial_scores = distinct_players(loop.links, by).withColumn("pagerank", base)
    with loop.sending_along(_transition_probabilities(loop.links, by), by) as send:
        return loop.result(
            _iterate(
                _build_update_step(send, by, base, damping), initial_scores, iterations
            )
        )


def _joined_personalised_pagerank(
    links: DataFrame, by: Sequence[str], count: int, damping: float, iterations: int
) -> DataFrame:
    loop = GraphLoop(links, per_source=True)
    results = []
    base = F.when(F.col("neighbour") == F.col("origin"), base_score(damping)).otherwise(
        0.0
    )
    with loop.sending_along(_transition_probabilities(loop.links, by), by) as send:
        update = _build_update_step(send, [*by, "origin"], base, damping)
        for sources in source_batches(loop.links, by):
            initial_scores = sources.withColumnRenamed("source", "origin").withColumn(
                "pagerank", F.lit(base_score(damping))
            )
            scores = _iterate(update, initial_scores, iterations).withColumnRenamed(
                "pagerank", "score"
            )
            results.append(_top_per_origin(scores, by, count).drop("place"))
    return loop.result(union_all(results))


def _packed_transition_probabilities(graph: PackedNetworks) -> np.ndarray:
    return graph.weight / np.bincount(graph.src, graph.weight)[graph.src]


def _power_iteration(
    base: np.ndarray, src: np.ndarray, dst: np.ndarray, flow: np.ndarray, steps: int
) -> np.ndarray:
    scores = base
    for _ in range(steps):
        scores = base + np.bincount(dst, scores[src] * flow, len(base))
    return scores


def _packed_pagerank(
    graph: PackedNetworks, damping: float, iterations: int
) -> Iterator[pa.RecordBatch]:
    base = np.full(graph.size, base_score(damping))
    flow = damping * _packed_transition_probabilities(graph)
    yield graph.player_rows(
        pagerank=_power_iteration(base, graph.src, graph.dst, flow, iterations)
    )


def _packed_personalised_pagerank(
    graph: PackedNetworks, count: int, damping: float, iterations: int
) -> Iterator[pa.RecordBatch]:
    flow = damping * _packed_transition_probabilities(graph)
    for origins in graph.source_chunks():
        offsets, cell_count = graph.cells(origins)
        link_origin_idx, link_idx = graph.links_around(origins)
        src = offsets[link_origin_idx] + graph.src[link_idx]
        dst = offsets[link_origin_idx] + graph.dst[link_idx]
        base = np.zeros(cell_count)
        base[offsets + origins] = base_score(damping)
        scores = _power_iteration(base, src, dst, flow[link_idx], iterations)
        scores[offsets + origins] = 0
        origin_idx, vertices = graph.vertices_around(origins)
        top_idx = _top_candidate_indices(origin_idx, scores, count)
        candidate_origins = origins[origin_idx[top_idx]]
        names = {
            "origin": graph.names.take(candidate_origins),
            "player": graph.names.take(vertices[top_idx]),
        }
        yield graph.rows(candidate_origins, **names, score=scores[top_idx])


def _top_candidate_indices(
    origin_idx: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each origin's top ``count`` positive scores, plus possible ties, for Spark to rank."""
    order = np.lexsort((-scores, origin_idx))
    cutoff_idx = (
        np.minimum(
            np.searchsorted(origin_idx, origin_idx) + count,
            np.searchsorted(origin_idx, origin_idx, "right"),
        )
        - 1
    )
    return np.flatnonzero(
        (scores > 0) & (scores >= scores[order[cutoff_idx]] - 2 * 10.0**-SCORE_PLACES)
    )
