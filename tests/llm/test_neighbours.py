"""Compare graph-based nearest neighbour search with brute-force search."""

import numpy as np
import pytest

from passnet.llm import queries
from passnet.llm.neighbours import SEGMENT_BYTES, build_index, nearest_neighbours
from tests.support import (
    assert_rows_equal,
    dataset,
    make_df,
    read_table_rows,
    to_sorted_tuples,
)

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def find_exact_neighbours(
    rows: list[tuple], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], np.float64)
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id][0]).sum(axis=1)
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        results += [
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k, 1)
        ]
    return results


def compute_recall(actual: list[tuple], exact: list[tuple]) -> float:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    return np.mean(
        [
            scores.get((query, vec_id)) == pytest.approx(score, 1e-12)
            for query, _, vec_id, score in exact
        ]
    )


def test_embedding_neighbours_query_has_high_recall(spark):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(dataset("sf0.1"), "embeddings")
    ]
    exact = find_exact_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    actual = to_sorted_tuples(queries.embedding_neighbours(spark, dataset("sf0.1")))
    assert len(actual) == len(exact) and compute_recall(actual, exact) >= 0.99


def test_narrow_beam_search_across_segments_handles_duplicates_and_varying_norms(
    spark, set_limit
):
    set_limit(SEGMENT_BYTES, 400_000)
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(6000, 12)) * rng.uniform(0.5, 2, (6000, 1))).astype(
        np.float32
    )
    matrix[::3], matrix[1:900:3] = matrix[0], matrix[1] + rng.normal(0, 0.01, (300, 12))
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    index = build_index(vectors_df, degree=12)
    result_df = nearest_neighbours(
        index, vectors_df.filter("vec_id % 50 = 0"), k=10, beam=32
    )
    assert index.segment_count == 3 and index.nodes.count() == 4001
    assert (
        compute_recall(
            to_sorted_tuples(result_df),
            find_exact_neighbours(rows, list(range(0, 6000, 50)), 10),
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    tied_rows = [(5, [1.0, 0.0]), (3, [1.0, 1.0]), (4, [1.0, 1.0]), (2, [1.0, -1.0])]
    valid_rows = [*tied_rows, (1, [-(2.0**120), 0.0]), (6, [0.5, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_rows[:-1],
        (6, [0.5]),
        valid_rows[0],
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "1 AS segment", "2 AS vector", "3 AS score"
    )
    index = build_index(vectors_df)
    assert_rows_equal(
        nearest_neighbours(index, vectors_df, 2),
        find_exact_neighbours(valid_rows, [1, 2, 3, 4, 5, 6], 2),
    )
    assert_rows_equal(
        nearest_neighbours(index, vectors_df.filter("vec_id = 5"), 20),
        find_exact_neighbours(valid_rows, [5], 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_when_index_has_no_other_vectors(spark, rows):
    result_df = nearest_neighbours(
        build_index(make_df(spark, VECTORS_SCHEMA, rows)),
        make_df(spark, VECTORS_SCHEMA, [(0, [1.0])]),
        3,
    )
    assert (result_df.columns, to_sorted_tuples(result_df)) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
