"""Measure how many player pairs become disconnected when each player is removed from a network.

Removing a player disconnects a pair if and only if that player *dominates* it, i.e. lies on every path from its
source to its target. One search per source finds all dominators, which avoids a separate search for each removal.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.graph.iteration import GraphLoop, Step, receiver_key
from passnet.graph.links import distinct_players
from passnet.graph.packed import PackedNetworks
from passnet.graph.routing import route_all_sources_search, with_integer_ids
from passnet.graph.search import (
    SearchLevel,
    joined_search,
    packed_searches,
    source_batches,
)
from passnet.operators.frames import union_all
from passnet.operators.skew import join_aggregate_skew_safe
from passnet.scratch import materialize, materialize_measured


def removal_impact(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each player, count the ``connected_pairs`` of other players and the ``lost_pairs`` their removal disconnects.

    ``by`` must contain at least one column.
    """
    schema = "player STRING, ends BIGINT, lost BIGINT"
    partial_counts = route_all_sources_search(
        links,
        by,
        schema,
        _packed_path_counts,
        with_integer_ids(_joined_path_counts, "player"),
    )
    player_totals = materialize(
        partial_counts.groupBy(*by, "player").agg(
            F.sum("ends").alias("ends"), F.sum("lost").alias("lost")
        )
    )
    # Halve the sum because each connected pair is counted at both endpoints.
    network_totals = player_totals.groupBy(*by).agg(
        F.shiftright(F.sum("ends"), 1).alias("pairs")
    )
    return join_aggregate_skew_safe(player_totals, network_totals, by).select(
        *by,
        "player",
        (F.col("pairs") - F.col("ends")).alias("connected_pairs"),
        F.col("lost").alias("lost_pairs")
    )


def _packed_path_counts(graph: PackedNetworks) -> Iterator[pa.RecordBatch]:
    endpoint_counts, lost_counts = np.zeros((2, graph.size), np.int64)
    for cell_count, levels in packed_searches(graph):
        dominators = _immediate_dominators(graph, cell_count, levels)
        dominated_counts = np.zeros(cell_count, np.int64)
        for level in reversed(levels[1:]):
            np.add.at(
                dominated_counts,
                dominators[level.cell],
                dominated_counts[level.cell] + 1,
            )
            np.add.at(lost_counts, level.vertex, dominated_counts[level.cell])
            np.add.at(endpoint_counts, np.concatenate([level.source, level.vertex]), 1)
    yield graph.player_rows(ends=endpoint_counts, lost=lost_counts)


def _immediate_dominators(
    graph: PackedNetworks, cell_count: int, levels: list[SearchLevel]
) -> np.ndarray:
    """Find immediate dominators by moving each cell's parent up the search tree to its predecessors' common ancestor."""
    parent = np.arange(cell_count)
    depth = np.zeros(cell_count, np.int32)
    for distance, level in enumerate(levels):
        parent[level.head], depth[level.cell] = level.tail, distance
    cell, vertex = np.concatenate(
        [(level.cell, level.vertex) for level in levels], axis=1
    )
    vertex_idx, link_idx = graph.links_from(vertex)
    tail = cell[vertex_idx]
    head = (cell - vertex)[vertex_idx] + graph.dst[link_idx]
    while True:
        ancestors = _common_ancestors(parent, depth, tail.copy(), parent[head])
        changed_idx = np.flatnonzero(ancestors != parent[head])
        if not len(changed_idx):
            return parent
        # The last write to a cell wins, so sort the ancestor closest to the source last.
        changed_idx = changed_idx[np.argsort(-depth[ancestors[changed_idx]])]
        parent[head[changed_idx]] = ancestors[changed_idx]
        has_non_root_parent = depth[parent[head]] > 0
        tail = tail[has_non_root_parent]
        head = head[has_non_root_parent]


def _common_ancestors(
    parent: np.ndarray, depth: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    pending_idx = np.flatnonzero(left != right)
    while len(pending_idx):
        advance_left = depth[left[pending_idx]] >= depth[right[pending_idx]]
        left[pending_idx[advance_left]] = parent[left[pending_idx[advance_left]]]
        right[pending_idx[~advance_left]] = parent[right[pending_idx[~advance_left]]]
        pending_idx = pending_idx[left[pending_idx] != right[pending_idx]]
    return left


def _joined_path_counts(links: DataFrame, by: Sequence[str]) -> DataFrame:
    def to_count_rows(
        pairs: DataFrame, player_col: Column, endpoint_count: int, lost_count: int
    ) -> DataFrame:
        return pairs.select(
            *by,
            player_col.alias("player"),
            F.lit(endpoint_count).alias("ends"),
            F.lit(lost_count).alias("lost")
        )

    loop = GraphLoop(links, per_source=True)
    totals = to_count_rows(distinct_players(loop.links, by), F.col("player"), 0, 0)
    with loop.sending_along(loop.links.select(*by, "src", "dst"), by) as send:
        for sources in source_batches(loop.links, by):
            pairs = _joined_dominators(send, sources, by).filter(
                F.col("player") != F.col("source")
            )
            endpoint_counts = to_count_rows(
                pairs, F.explode(F.array("source", "player")), 1, 0
            )
            lost_counts = to_count_rows(
                pairs, F.explode(F.array_remove("dominators", F.col("source"))), 0, 1
            )
            grouped = union_all([totals, endpoint_counts, lost_counts]).groupBy(
                *by, "player"
            )
            totals = materialize(
                grouped.agg(F.sum("ends").alias("ends"), F.sum("lost").alias("lost"))
            )
    return loop.result(totals)


def _joined_dominators(send: Step, sources: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find dominators by starting with the players on one shortest path and pruning any that an incoming link bypasses."""
    pair_keys = [*by, "source", "player"]
    path = F.array_append("dominators", F.col("player"))
    initial_state = sources.withColumn("dominators", F.array().cast("array<bigint>"))
    state = union_all(
        joined_search(send, initial_state, by, F.min(path).alias("dominators"))
    )
    while True:
        messages = (
            send(state)
            .select(*by, "source", receiver_key(), path.alias("passed"))
            .join(state.hint("merge"), pair_keys)
        )
        bypassed = messages.select(
            *pair_keys,
            F.explode(F.array_except("dominators", "passed")).alias("struck")
        )
        removals, metrics = materialize_measured(
            bypassed.groupBy(*pair_keys).agg(F.collect_set("struck").alias("struck"))
        )
        if not metrics["rows"]:
            return state
        remaining_dominators = F.coalesce(
            F.array_except("dominators", "struck"), "dominators"
        ).alias("dominators")
        state = materialize(
            state.join(removals.hint("merge"), pair_keys, "left").select(
                *pair_keys, remaining_dominators
            )
        )
