"""Multi-source breadth-first search, with packed (in-task) and join-based implementations.

Shortest-path counts multiply along a path and quickly overflow a double, so both keep them in log space.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.graph.iteration import Step, receiver_key
from passnet.graph.packed import PackedNetworks
from passnet.operators.frames import union_all
from passnet.scratch import materialize, materialize_measured
from passnet.settings import MAX_SEARCH_PAIRS


class SearchLevel(NamedTuple):
    """The BFS frontier at one distance. A cell is a (source, vertex) pair."""

    # Per frontier cell: its index, vertex and source.
    cell: np.ndarray
    vertex: np.ndarray
    source: np.ndarray
    # Per link into the frontier: its index, its tail and head cells, and its fraction of shortest paths to the head.
    link: np.ndarray
    tail: np.ndarray
    head: np.ndarray
    share: np.ndarray


class _SearchState(NamedTuple):
    """Per-cell BFS state: log path count, accumulator for incoming paths, unvisited flag and one incoming link."""

    log_paths: np.ndarray
    sums: np.ndarray
    unseen: np.ndarray
    entrance: np.ndarray


def packed_searches(graph: PackedNetworks) -> Iterator[tuple[int, list[SearchLevel]]]:
    """Yield the cell count and BFS levels for each chunk of sources. Level 0 holds the sources themselves.

    A link's weight is the number of parallel edges it represents.
    """
    log_weight = np.log(graph.weight)
    for sources in graph.source_chunks():
        cell_offsets, num_cells = graph.cells(sources)
        state = _SearchState(
            np.zeros(num_cells),
            np.zeros(num_cells),
            np.ones(num_cells, bool),
            np.empty(num_cells, np.int64),
        )
        state.unseen[cell_offsets + sources] = False
        empty = sources[:0]
        levels = [
            SearchLevel(
                cell_offsets + sources, sources, sources, empty, empty, empty, empty
            )
        ]
        while len(
            (level := _expand_frontier(graph, log_weight, levels[-1], state)).cell
        ):
            levels.append(level)
        yield num_cells, levels


def _expand_frontier(
    graph: PackedNetworks,
    log_weight: np.ndarray,
    frontier: SearchLevel,
    state: _SearchState,
) -> SearchLevel:
    log_paths, sums, unvisited, incoming_link = state
    row, link = graph.links_from(frontier.vertex)
    head = (frontier.cell - frontier.vertex)[row] + graph.dst[link]
    unvisited_indices = np.flatnonzero(unvisited[head])
    row = row[unvisited_indices]
    link = link[unvisited_indices]
    head = head[unvisited_indices]
    tail = frontier.cell[row]
    incoming_log_paths = log_paths[tail] + log_weight[link]
    np.maximum.at(log_paths, head, incoming_log_paths)
    scaled_paths = np.exp(incoming_log_paths - log_paths[head])
    np.add.at(sums, head, scaled_paths)

    incoming_link[head] = link
    unique_indices = np.flatnonzero(incoming_link[head] == link)
    cell = head[unique_indices]
    unvisited[cell] = False
    log_paths[cell] += np.log(sums[cell])
    return SearchLevel(
        cell,
        graph.dst[link[unique_indices]],
        frontier.source[row[unique_indices]],
        link,
        tail,
        head,
        scaled_paths / sums[head],
    )


def source_batches(links: DataFrame, by: Sequence[str]) -> Iterator[DataFrame]:
    """Yield all sources, as both ``source`` and ``player``, in batches that reach about ``MAX_SEARCH_PAIRS`` pairs."""
    network_sizes = links.groupBy(*by).agg(
        F.approx_count_distinct(F.when(F.col("from_source"), F.col("src"))).alias(
            "sources"
        ),
        F.approx_count_distinct("dst").alias("players"),
    )
    estimated_pairs = (
        network_sizes.agg(
            F.sum(F.col("sources").cast("double") * F.col("players"))
        ).first()[0]
        or 0
    )
    num_batches = int(estimated_pairs // MAX_SEARCH_PAIRS.of(links.sparkSession)) + 1
    sources = materialize(
        links.filter("from_source").select(*by, F.col("src").alias("source")).distinct()
    )
    for batch_id in range(num_batches):
        yield sources.filter(
            F.pmod(F.xxhash64("source"), num_batches) == batch_id
        ).withColumn("player", F.col("source"))


def joined_search(
    send_messages: Step,
    initial_frontier: DataFrame,
    by: Sequence[str],
    *aggregates: Column,
) -> list[DataFrame]:
    """Return the (``source``, ``player``) pairs at each distance, starting with ``initial_frontier`` at 0.

    ``aggregates`` combine the messages sent to a pair into the next values of the ``initial_frontier`` columns.
    """
    levels = [initial_frontier]
    while True:
        messages = send_messages(levels[-1])
        if aggregates:
            reached = messages.groupBy(*by, "source", receiver_key()).agg(*aggregates)
        else:
            reached = messages.select(*by, "source", receiver_key()).distinct()
        unvisited = reached.join(
            union_all(levels).hint("merge"), [*by, "source", "player"], "left_anti"
        )
        level, metrics = materialize_measured(unvisited)
        if not metrics["rows"]:
            return levels
        levels.append(level)
