"""Build k-NN graphs with NN-descent (Dong, Charikar and Li, 2011), which uses neighbours of neighbours as candidates.

Nodes are numbered from 0 within their *segment*, and each segment has its own graph. A graph is a DataFrame with a
``neighbours`` array per node, whose first ``fresh`` entries were added in the latest iteration.
"""

from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.llm.arrays import lengths_to_offsets, run_offsets, unpack
from passnet.llm.staging import materialize_with_metrics
from passnet.scratch import IterationStateStore

# Number of nodes whose candidates one task scores against its copy of the segment's vectors.
_NODES_PER_BLOCK = 2048

_GRAPH_SCHEMA = "segment BIGINT, node INT, neighbours ARRAY<INT>, fresh INT"


def run_nn_descent(
    nodes_df: DataFrame,
    matrices_df: DataFrame,
    degree: int,
    convergence_threshold: float,
) -> DataFrame:
    """Refine a random graph until the fraction of edges replaced in an iteration is at most ``convergence_threshold``.

    ``nodes_df`` has ``segment``, ``node`` and the segment's ``size``; ``matrices_df`` has ``segment``, ``size``, ``matrix``.
    """
    random_neighbours = F.transform(
        F.sequence(F.lit(1), F.lit(degree)),
        lambda salt: F.pmod(F.hash("node", salt), F.col("size")),
    )
    graph_df = nodes_df.select(
        "segment",
        "node",
        F.array_except(random_neighbours, F.array("node")).alias("neighbours"),
    )
    graph_df = graph_df.withColumn("fresh", F.lit(degree))
    state_store = IterationStateStore()
    blocks_df = matrices_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), _block_id(F.col("size") - 1)))
    )
    for iteration in count():
        candidates_df = _neighbours_of_neighbours(
            graph_df, degree, iteration
        ).withColumn("block", _block_id(F.col("node")))
        cogrouped = candidates_df.groupBy("segment", "block").cogroup(
            blocks_df.groupBy("segment", "block")
        )
        refined_df = cogrouped.applyInArrow(
            partial(_keep_nearest, degree), _GRAPH_SCHEMA
        )
        graph_df, metrics = materialize_with_metrics(
            refined_df, state_store, fresh=F.sum("fresh")
        )
        if (metrics["fresh"] or 0) <= convergence_threshold * degree * metrics["rows"]:
            return graph_df


def read_matrix(segment: pa.Table) -> np.ndarray:
    """Unpack the vector matrix from a single-row segment table."""
    return unpack(segment["matrix"], np.float32)[0].reshape(
        segment["size"][0].as_py(), -1
    )


def distinct(nodes: np.ndarray) -> np.ndarray:
    sorted_nodes = np.sort(nodes)
    return sorted_nodes[run_offsets(sorted_nodes)[:-1]]


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, best first, with ties in input order."""
    cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidate_indices = np.flatnonzero(scores >= cutoff)
    return candidate_indices[np.argsort(-scores[candidate_indices], kind="stable")[:k]]


def _neighbours_of_neighbours(
    graph_df: DataFrame, degree: int, iteration: int
) -> DataFrame:
    """Return ``candidates`` arrays for each node: its current neighbours and each of their neighbourhoods.

    A neighbourhood is a node's neighbours plus a sample of its reverse neighbours, which caps its size for hub nodes.
    Paths of two old edges have already been evaluated and are skipped.
    """
    exploded_df = graph_df.select(
        "segment", "node", "fresh", F.posexplode("neighbours").alias("place", "via")
    )
    edges_df = exploded_df.select(
        "segment", "node", "via", (F.col("place") < F.col("fresh")).alias("is_fresh")
    )
    edges_df = edges_df.repartition("segment", "via")
    reverse_neighbour = F.struct(
        F.hash("node", "via", F.lit(iteration)), "node", "is_fresh"
    )
    reverse_sample = F.slice(
        F.sort_array(F.collect_list(reverse_neighbour)), 1, degree
    ).alias("followers")
    reverse_neighbours_df = edges_df.groupBy("segment", "via").agg(reverse_sample)
    adjacency_df = reverse_neighbours_df.join(
        graph_df.withColumnRenamed("node", "via"), ["segment", "via"]
    )
    new_reverse_neighbours = F.filter(
        "followers", lambda neighbour: neighbour["is_fresh"]
    )["node"]
    neighbourhoods_df = adjacency_df.select(
        "segment",
        "via",
        F.concat("neighbours", "followers.node").alias("circle"),
        F.concat(F.slice("neighbours", 1, "fresh"), new_reverse_neighbours).alias(
            "fresh_circle"
        ),
    )
    new_candidates = F.when(F.col("is_fresh"), F.col("circle")).otherwise(
        F.col("fresh_circle")
    )
    two_hop_df = edges_df.join(neighbourhoods_df, ["segment", "via"]).select(
        "segment", "node", new_candidates, F.lit(False)
    )
    current_df = graph_df.select(
        "segment",
        "node",
        F.col("neighbours").alias("candidates"),
        F.lit(True).alias("is_current"),
    )
    return current_df.union(two_hop_df)


def _keep_nearest(degree: int, candidates: pa.Table, segment: pa.Table) -> pa.Table:
    matrix = read_matrix(segment)
    candidates = candidates.sort_by(
        [("node", "ascending"), ("is_current", "descending")]
    )
    flat_candidates = pc.list_flatten(candidates["candidates"]).to_numpy()
    offsets = lengths_to_offsets(
        pc.list_value_length(candidates["candidates"]).to_numpy()
    )
    nodes = candidates["node"].to_numpy()
    was_neighbour_of = np.full(len(matrix), -1)
    rows = []
    for start, stop in pairwise(run_offsets(nodes)):
        node = nodes[start]
        candidate_ids = distinct(flat_candidates[offsets[start] : offsets[stop]])
        candidate_ids = candidate_ids[candidate_ids != node]
        nearest = candidate_ids[
            top_k_indices(matrix.take(candidate_ids, axis=0) @ matrix[node], degree)
        ]
        was_neighbour_of[flat_candidates[offsets[start] : offsets[start + 1]]] = node
        is_old = was_neighbour_of[nearest] == node
        rows.append(
            (
                node,
                np.concatenate([nearest[~is_old], nearest[is_old]]),
                np.int32(len(nearest) - is_old.sum()),
            )
        )
    columns = dict(zip(("node", "neighbours", "fresh"), map(pa.array, zip(*rows))))
    return pa.table({"segment": pa.repeat(segment["segment"][0], len(rows)), **columns})


def _block_id(node: Column) -> Column:
    return F.floor(node / _NODES_PER_BLOCK)
