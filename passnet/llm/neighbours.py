"""Approximate nearest neighbours by inner product, using greedy search over NN-descent graphs.

Graph search needs random access, so distinct vectors are hash-partitioned into segments that fit in one task's memory.
Each block of queries searches every segment, and the results are rescored against the original vectors and merged.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passnet.llm.arrays import pack, expand_ranges, unpack
from passnet.llm.neighbour_graph import (
    run_nn_descent,
    distinct,
    top_k_indices,
    read_matrix,
)
from passnet.llm.staging import materialize_to_table, materialize_with_metrics
from passnet.settings import IntSetting

DEGREE = 32
CONVERGENCE_THRESHOLD = 0.2
BEAM_WIDTH = 256

# Target size of a segment, including its vectors and edges.
SEGMENT_BYTES = IntSetting("spark.passnet.llm.segmentBytes", 16 << 20)

_QUERIES_PER_BLOCK = 512
_EXPANSION_BATCH_SIZE = 16

# Search uses single precision, so candidates within this relative tolerance of the cutoff score are also rescored.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class NeighbourIndex:
    """Materialized index tables: ``members`` by id, their distinct vectors as ``nodes``, and the packed ``segments``."""

    members: DataFrame
    nodes: DataFrame
    segments: DataFrame
    segment_count: int


def build_index(
    vectors: DataFrame,
    degree: int = DEGREE,
    convergence_threshold: float = CONVERGENCE_THRESHOLD,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighbourIndex:
    """Build an index, skipping null ids and vectors that are null, all zero, or contain a null, NaN or infinity.

    Identical vectors share a node, so duplicates do not fill up neighbour lists. Shorter vectors are zero-padded.
    """
    members_df, metrics = materialize_with_metrics(
        _filter_valid_vectors(vectors, id_col, vector_col),
        width=F.max(F.size("vector")),
    )
    dimension = metrics["width"] or 1
    segment_count = (
        metrics["rows"]
        * 4
        * (dimension + 2 * degree)
        // SEGMENT_BYTES.of(vectors.sparkSession)
        + 1
    )
    vector_hash = F.xxhash64("vector")
    segment_window = Window.partitionBy("segment")
    node_columns = {
        "node": F.row_number().over(segment_window.orderBy(vector_hash, "vector")) - 1,
        "size": F.count("*").over(segment_window),
    }
    partitioned_df = members_df.select(
        F.pmod(vector_hash, segment_count).alias("segment"), "vector"
    ).distinct()
    nodes_df = materialize_to_table(
        partitioned_df.withColumns(
            {name: column.cast("int") for name, column in node_columns.items()}
        )
    )
    matrices_df = materialize_to_table(_build_segment_matrices(nodes_df, dimension))
    graph_df = run_nn_descent(nodes_df, matrices_df, degree, convergence_threshold)
    adjacency_df = graph_df.groupBy("segment").applyInArrow(
        _pack_links, "segment BIGINT, offsets BINARY, targets BINARY"
    )
    return NeighbourIndex(
        members_df,
        nodes_df,
        materialize_to_table(matrices_df.join(adjacency_df, "segment")),
        segment_count,
    )


def nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    beam: int = BEAM_WIDTH,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches, excluding its own id, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product, with ties broken by lowest id. A wider ``beam`` improves recall.
    Queries with a null id or invalid vector produce no rows. Duplicate ids count once, with their highest score.
    """
    valid_queries_df, metrics = materialize_with_metrics(
        _filter_valid_vectors(queries, id_col, vector_col)
        .toDF("query_id", "query")
        .distinct()
    )
    block_count = metrics["rows"] // _QUERIES_PER_BLOCK + 1
    query_blocks = valid_queries_df.withColumn(
        "block", F.pmod(F.xxhash64("query_id", "query"), block_count)
    )
    query_blocks = query_blocks.withColumn(
        "segment", _explode_range(index.segment_count)
    ).groupBy("segment", "block")
    segment_blocks = index.segments.withColumn(
        "block", _explode_range(block_count)
    ).groupBy("segment", "block")
    result_schema = f"{valid_queries_df.schema.toDDL()}, segment BIGINT, node INT"
    candidates_df = query_blocks.cogroup(segment_blocks).applyInArrow(
        partial(_search_block, k + 1, max(beam, k + 1)), result_schema
    )

    products = F.zip_with("query", "vector", lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    score = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    scored_df = candidates_df.join(index.nodes, ["segment", "node"]).select(
        "query_id", "vector", score.alias("score")
    )
    # Among ids that share a vector, only the lowest k + 1 can appear in any query's top k.
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible_members_df = materialize_to_table(
        index.members.distinct()
        .withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
    )
    matches_df = scored_df.join(eligible_members_df, "vector").filter(
        F.col("vec_id") != F.col("query_id")
    )
    best_scores_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class SegmentGraph:
    """A segment's vectors and graph, with edges stored in both directions so that every node is reachable."""

    def __init__(self, matrix: np.ndarray, offsets: np.ndarray, targets: np.ndarray):
        self.matrix = matrix
        self._offsets = offsets
        self._targets = targets

    def search(self, query: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search until the top ``beam`` visited nodes are all expanded, then return them with their scores."""
        is_visited, is_expanded = np.zeros((2, len(self.matrix)), bool)
        nodes = np.zeros(0, np.int32)
        scores = np.zeros(0, np.float32)
        # Nodes are numbered in random order, so the first few are an unbiased sample of entry points.
        new_nodes = np.arange(min(beam, len(self.matrix)), dtype=np.int32)
        while True:
            is_visited[new_nodes] = True
            nodes = np.append(nodes, new_nodes)
            scores = np.append(scores, self.matrix.take(new_nodes, axis=0) @ query)
            top_indices = top_k_indices(scores, beam)
            nodes = nodes[top_indices]
            scores = scores[top_indices]
            frontier = nodes[~is_expanded[nodes]][:_EXPANSION_BATCH_SIZE]
            if not len(frontier):
                return nodes, scores
            is_expanded[frontier] = True
            starts = self._offsets[frontier]
            neighbours = self._targets[
                expand_ranges(starts, self._offsets[frontier + 1] - starts)[1]
            ]
            new_nodes = distinct(neighbours[~is_visited[neighbours]])


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        F.col(id_col).alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return vectors_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _explode_range(stop: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stop - 1)))


def _pad_vectors(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    row_indices, col_indices = expand_ranges(
        0, pc.list_value_length(vectors).to_numpy()
    )
    matrix = np.zeros((len(vectors), dimension))
    in_bounds = col_indices < dimension
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = pc.list_flatten(
        vectors
    ).to_numpy()[in_bounds]
    return matrix


def _scale_to_float32(values: np.ndarray) -> np.ndarray:
    """Scale by the maximum absolute value and cast to float32. Inner products keep their order and cannot overflow."""
    return (values / (np.abs(values).max() or 1)).astype(np.float32)


def _pack_single_value(values: np.ndarray) -> pa.Array:
    return pack(values.ravel(), [0, values.size])


def _build_segment_matrices(nodes_df: DataFrame, dimension: int) -> DataFrame:
    def pack_segment(segment: pa.Table) -> pa.Table:
        matrix = _scale_to_float32(
            _pad_vectors(segment.sort_by("node")["vector"], dimension)
        )
        return segment.select(["segment", "size"])[:1].append_column(
            "matrix", _pack_single_value(matrix)
        )

    return nodes_df.groupBy("segment").applyInArrow(
        pack_segment, "segment BIGINT, size INT, matrix BINARY"
    )


def _pack_links(graph: pa.Table) -> pa.Table:
    node_count = len(graph)
    out_degrees = pc.list_value_length(graph["neighbours"]).to_numpy()
    sources = np.repeat(graph["node"].to_numpy(), out_degrees).astype(np.int64)
    targets = pc.list_flatten(graph["neighbours"]).to_numpy().astype(np.int64)
    edge_keys = distinct(
        np.concatenate([sources * node_count + targets, targets * node_count + sources])
    )
    offsets = np.searchsorted(edge_keys, np.arange(node_count + 1) * node_count)
    targets = (edge_keys % node_count).astype(np.int32)
    return pa.table(
        {
            "segment": graph["segment"][:1],
            "offsets": _pack_single_value(offsets),
            "targets": _pack_single_value(targets),
        }
    )


def _search_block(
    wanted: int, beam: int, queries: pa.Table, segment: pa.Table
) -> pa.Table:
    offsets = unpack(segment["offsets"], np.int64)[0]
    targets = unpack(segment["targets"], np.int32)[0]
    query_indices, matched_nodes = [], []
    if len(segment):
        graph = SegmentGraph(read_matrix(segment), offsets, targets)
        for query_index, query in enumerate(
            _pad_vectors(queries["query"], graph.matrix.shape[1])
        ):
            nodes, scores = graph.search(_scale_to_float32(query), beam)
            cutoff = scores[:wanted][-1]
            matched_nodes += nodes[
                scores >= cutoff - _ROUNDING_TOLERANCE * abs(cutoff)
            ].tolist()
            query_indices += [query_index] * (len(matched_nodes) - len(query_indices))
    matched_queries = queries.select(["query_id", "query", "segment"]).take(
        pa.array(query_indices, pa.int64())
    )
    return matched_queries.append_column("node", pa.array(matched_nodes, pa.int32()))
