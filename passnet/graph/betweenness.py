"""Betweenness centrality (Brandes, 2001 and 2008): how often a player or link lies on shortest paths.

Paths are directed and measured in hops, so pass counts and self-loops have no effect. Scores are not normalised.
Every variant propagates dependencies from each reached player back to the source and sums the flow over the links.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.graph.components import component_leaders
from passnet.graph.iteration import Step
from passnet.graph.links import (
    forward_and_reverse_networks,
    is_self_loop,
    distinct_players,
)
from passnet.graph.packed import LinkStats, PackedNetworks
from passnet.graph.routing import (
    route_by_network_size,
    route_all_sources_search,
    with_integer_ids,
)
from passnet.graph.search import packed_searches
from passnet.graph.tiles import TiledSearch
from passnet.operators.frames import union_all
from passnet.operators.skew import join_aggregate_skew_safe
from passnet.scratch import materialize

ParallelEdges = Literal["count", "collapse"]


class _BetweennessMeasure(NamedTuple):
    """On an n-hop path, a link starting d hops from the source contributes (d / n) ** power if d >= ``nearest``."""

    power: int
    nearest: int


_PLAYER_MEASURE = _BetweennessMeasure(power=0, nearest=1)
_LINK_MEASURE = _BetweennessMeasure(power=0, nearest=0)
_LINEAR_SCALED_MEASURE = _BetweennessMeasure(power=1, nearest=1)

_PLAYER_FLOW_SCHEMA = "player STRING, flow DOUBLE"


def betweenness(
    links: DataFrame,
    by: Sequence[str] = (),
    parallel_edges: ParallelEdges = "count",
    stored: LinkStats | None = None,
) -> DataFrame:
    """Compute each player's exact ``betweenness``.

    With 'count', a pair linked in three matches contributes three paths; with 'collapse', it contributes one.
    """
    flows = route_all_sources_search(
        _with_multiplicity(links, parallel_edges),
        by,
        _PLAYER_FLOW_SCHEMA,
        partial(_packed_player_flows, measure=_PLAYER_MEASURE),
        with_integer_ids(
            partial(_joined_player_flows, measure=_PLAYER_MEASURE), "player"
        ),
        stored,
    )
    return flows.groupBy(*by, "player").agg(F.sum("flow").alias("betweenness"))


def link_betweenness(
    links: DataFrame, by: Sequence[str] = (), parallel_edges: ParallelEdges = "collapse"
) -> DataFrame:
    """Compute exact edge ``betweenness``, including paths from and to a link's endpoints. Self-loops are dropped."""
    flows = route_all_sources_search(
        _with_multiplicity(links.filter(~is_self_loop()), parallel_edges),
        by,
        "src STRING, dst STRING, flow DOUBLE",
        _packed_link_flows,
        with_integer_ids(_joined_link_flows, "src", "dst"),
    )
    return flows.groupBy(*by, "src", "dst").agg(F.sum("flow").alias("betweenness"))


def estimated_betweenness(
    links: DataFrame, pivots: int = 256, parallel_edges: ParallelEdges = "count"
) -> DataFrame:
    """Estimate each player's ``betweenness`` from a sample of source players (pivots).

    Each connected component is searched forwards and backwards from about ``pivots`` players, sampled by hash.
    Components with at most that many players get exact scores, and very large ones use sqrt(size) pivots to keep
    the error from growing. A path's contribution scales with the player's distance from the pivot, to avoid
    overestimating the pivot's neighbours (Geisberger, Sanders and Schultes, 2008).
    """
    by = ["leader", "forward"]
    links = materialize(
        _with_multiplicity(links, parallel_edges).select("src", "dst", "weight")
    )
    leaders = materialize(component_leaders(links).withColumnRenamed("player", "src"))
    player_count = F.count("*")
    sample_rates = leaders.groupBy("leader").agg(
        (F.greatest(F.sqrt(player_count), F.lit(pivots)) / player_count).alias("chance")
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("src", "forward"), 11) / float(2**53)
    networks = forward_and_reverse_networks(
        links.join(join_aggregate_skew_safe(leaders, sample_rates, ["leader"]), "src")
    )
    flagged_links = materialize(
        networks.withColumn("from_source", uniform_hash < F.col("chance")).drop(
            "chance"
        )
    )
    flows = route_by_network_size(
        flagged_links,
        by,
        _PLAYER_FLOW_SCHEMA,
        partial(_packed_player_flows, measure=_LINEAR_SCALED_MEASURE),
        with_integer_ids(
            partial(_joined_player_flows, measure=_LINEAR_SCALED_MEASURE), "player"
        ),
        per_source=True,
    )
    pivot_candidates = flagged_links.select(*by, "src", "from_source").distinct()
    scale_factors = pivot_candidates.groupBy(*by).agg(
        (player_count / F.greatest(F.count_if("from_source"), F.lit(1))).alias("scale")
    )
    estimate = F.round(F.sum(F.col("flow") * F.col("scale")), 4)
    return (
        join_aggregate_skew_safe(flows, scale_factors, by)
        .groupBy("player")
        .agg(estimate.alias("betweenness"))
    )


def _with_multiplicity(links: DataFrame, parallel_edges: ParallelEdges) -> DataFrame:
    multiplicity = {"count": F.col("edge_count"), "collapse": F.lit(1)}[parallel_edges]
    return links.withColumn("weight", multiplicity.cast("double"))


def _packed_flows(graph: PackedNetworks, measure: _BetweennessMeasure) -> np.ndarray:
    flows = np.zeros(len(graph.src))
    for cell_count, levels in packed_searches(graph):
        dependency = np.zeros(cell_count)
        for depth in range(len(levels) - 1, measure.nearest, -1):
            level = levels[depth]
            flow = level.share * (depth**-measure.power + dependency[level.head])
            np.add.at(dependency, level.tail, flow)
            np.add.at(flows, level.link, flow * (depth - 1) ** measure.power)
    return flows


def _packed_player_flows(
    graph: PackedNetworks, measure: _BetweennessMeasure
) -> Iterator[pa.RecordBatch]:
    yield graph.player_rows(
        flow=np.bincount(graph.src, _packed_flows(graph, measure), graph.size)
    )


def _packed_link_flows(graph: PackedNetworks) -> Iterator[pa.RecordBatch]:
    src = graph.names.take(graph.src)
    dst = graph.names.take(graph.dst)
    yield graph.rows(
        graph.src, src=src, dst=dst, flow=_packed_flows(graph, _LINK_MEASURE)
    )


def _joined_player_flows(
    links: DataFrame, by: Sequence[str], measure: _BetweennessMeasure
) -> DataFrame:
    def compute_flows(pairs: DataFrame) -> DataFrame:
        flow = (F.col("dependency") * F.col("hops") ** measure.power).alias("flow")
        return pairs.filter(F.col("hops") >= measure.nearest).select("player", flow)

    flows = _joined_flows(TiledSearch(links, by), measure, compute_flows, "dependency")
    return flows.unionByName(distinct_players(links).withColumn("flow", F.lit(0.0)))


def _joined_link_flows(links: DataFrame, by: Sequence[str]) -> DataFrame:
    def compute_flows(pairs: DataFrame) -> DataFrame:
        successors = pairs.select(
            "slot",
            F.col("player").alias("neighbour"),
            (F.col("hops") - 1).alias("hops"),
            "offer",
        )
        shortest_path_links = send_messages(pairs.drop("offer")).join(
            successors.hint("shuffle_hash"), ["slot", "neighbour", "hops"]
        )
        flow = F.exp(F.col("log_paths") + F.log("weight") + F.col("offer"))
        return shortest_path_links.select("player", "neighbour", flow).toDF(
            "src", "dst", "flow"
        )

    search = TiledSearch(links, by)
    with search.loop.sending_along(
        search.loop.links.select("src", "dst", "weight"), kept_by="slot"
    ) as send_messages:
        return _joined_flows(search, _LINK_MEASURE, compute_flows, "log_paths", "offer")


def _joined_flows(
    search: TiledSearch, measure: _BetweennessMeasure, compute_flows: Step, *values: str
) -> DataFrame:
    """Run the forward and backward passes per source batch and sum the ``flow`` computed from the pairs' ``values``."""
    totals = []
    for sources in search.batches():
        levels = search.with_dependencies(
            search.levels(sources), lambda hops: hops**-measure.power
        )
        flows = union_all([compute_flows(search.pairs(levels, *values)), *totals])
        totals = [
            materialize(
                flows.groupBy(*flows.drop("flow").columns).agg(
                    F.sum("flow").alias("flow")
                )
            )
        ]
    return search.loop.result(totals[0])
