"""Test graph algorithms on small graphs: known results, in-task and join-based execution, and edge cases."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passnet.graph.betweenness import (
    betweenness,
    estimated_betweenness,
    link_betweenness,
)
from passnet.graph.cohesion import core_numbers, triangles
from passnet.graph.communities import detect_communities
from passnet.graph.components import strongly_connected_components, component_leaders
from passnet.graph.links import merge_parallel_edges, label_groups
from passnet.graph.pagerank import (
    ConvergenceError,
    converged_pagerank,
    pagerank,
    personalised_pagerank,
)
from passnet.settings import MAX_GROUP_ROWS, MAX_NETWORK_BYTES
from tests.brute_force import graphs
from tests.support import assert_rows_equal, make_df, to_sorted_tuples

GROUP_COLUMNS = ["network"]

# Graph name -> (edges, expected PageRank, expected betweenness), with scores ordered by player name.
KNOWN_GRAPHS = {
    "chain": ("AB1 BC1", [0.15, 0.2775, 0.385875], [0, 1, 0]),
    "cycle": ("AB1 BC1 CA1", [0.967054] * 3, [1, 1, 1]),
    "diamond": (
        "AB1 AB1 AC1 BD1 CD1",
        [0.15, 0.235, 0.1925, 0.513375],
        [0, 2 / 3, 1 / 3, 0],
    ),
    "fan": ("AB3 AC1", [0.15, 0.245625, 0.181875], [0, 0, 0]),
    "loop": ("AA1 AB1", [0.260870] * 2, [0, 0]),
    "shortcut": ("AB9 BC9 AC1", [0.15, 0.26475, 0.387788], [0, 0, 0]),
}


def parse_edges(text):
    return [(src, dst, int(weight)) for src, dst, weight in text.split()]


def links(spark, edges):
    return merge_parallel_edges(
        make_df(spark, "src STRING, dst STRING, weight BIGINT", edges)
    )


def make_network_links(spark, networks):
    rows = [(name, *edge) for name, edges in networks.items() for edge in edges]
    return merge_parallel_edges(
        make_df(spark, "network STRING, src STRING, dst STRING, weight BIGINT", rows),
        GROUP_COLUMNS,
    )


def make_random_edges(seed, num_players, num_edges):
    rng = random.Random(seed)
    return [
        (
            f"p{rng.randrange(num_players)}",
            f"p{rng.randrange(num_players)}",
            rng.randint(1, 9),
        )
        for _ in range(num_edges)
    ]


def test_pagerank_and_betweenness_match_known_scores(spark):
    links_df = make_network_links(
        spark, {name: parse_edges(edges) for name, (edges, *_) in KNOWN_GRAPHS.items()}
    )
    for algorithm, score_index in ((pagerank, 1), (betweenness, 2)):
        expected = [
            score
            for test_case in KNOWN_GRAPHS.values()
            for score in test_case[score_index]
        ]
        assert [
            row[-1] for row in to_sorted_tuples(algorithm(links_df, GROUP_COLUMNS))
        ] == pytest.approx(expected, abs=1e-6)


def test_collapsing_parallel_edges_splits_betweenness_evenly(spark):
    scores_df = betweenness(
        links(spark, parse_edges(KNOWN_GRAPHS["diamond"][0])), parallel_edges="collapse"
    )
    assert_rows_equal(scores_df, [("A", 0.0), ("B", 0.5), ("C", 0.5), ("D", 0.0)])


def test_betweenness_is_zero_for_oversized_network_without_paths(spark, set_limit):
    set_limit(MAX_NETWORK_BYTES, 10)
    assert_rows_equal(betweenness(links(spark, parse_edges("AA1"))), [("A", 0.0)])


def test_betweenness_handles_path_counts_that_overflow_double(spark):
    players = [f"p{i:03d}" for i in range(500)]
    edges = [(src, dst, 1) for src, dst in pairwise(players)] * 9
    assert_rows_equal(
        betweenness(links(spark, edges)),
        [(player, float(n * (499 - n))) for n, player in enumerate(players)],
    )


@pytest.mark.parametrize("network_bytes", [100, MAX_NETWORK_BYTES.default])
def test_betweenness_handles_mixed_path_count_magnitudes_in_tasks_and_with_joins(
    spark, set_limit, network_bytes
):
    set_limit(MAX_NETWORK_BYTES, network_bytes)
    edge_count_by_path = {"SABT": 1e200, "SCDT": 2e200, "SEFG": 1.0}
    edges = [
        (src, dst, count)
        for path, count in edge_count_by_path.items()
        for src, dst in pairwise(path)
    ]
    scores_df = betweenness(
        make_df(spark, "src STRING, dst STRING, edge_count DOUBLE", edges)
    )
    expected = {"AB": 1 + 1 / 9, "CD": 1 + 8 / 9, "EF": 2.0, "STG": 0.0}
    assert_rows_equal(
        scores_df,
        [(player, score) for players, score in expected.items() for player in players],
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.text("ab ", max_size=2),
            st.text("ab ", max_size=2),
            st.integers(1, 2**40),
        ),
        min_size=8,
    )
)
def test_pagerank_is_invariant_to_weight_scaling(spark, edges):
    scaled_edges = [(src, dst, 7 * weight) for src, dst, weight in edges[::-1]]
    links_df = make_network_links(spark, {"plain": edges, "scaled": scaled_edges})
    scores = to_sorted_tuples(pagerank(links_df, GROUP_COLUMNS))
    assert_rows_equal(
        *([row[1:] for row in scores if row[0] == name] for name in ("plain", "scaled"))
    )


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        converged_pagerank(
            links(spark, parse_edges("AB1 BA1 CA1 DA1")), max_iterations=8
        )


@pytest.mark.parametrize("network_bytes", [100, MAX_NETWORK_BYTES.default])
def test_estimated_betweenness_is_exact_with_enough_pivots(
    spark, set_limit, network_bytes
):
    set_limit(MAX_NETWORK_BYTES, network_bytes)
    edges = make_random_edges(2, 25, 45)
    estimate = dict(to_sorted_tuples(estimated_betweenness(links(spark, edges))))
    assert estimate == pytest.approx(graphs.betweenness(edges), abs=1e-4)


def test_long_chain_forms_single_connected_component(spark):
    edges = [(f"p{n:03d}", f"p{n + 1:03d}", 1) for n in range(200)] + parse_edges(
        "AA1 CB1"
    )
    components_df = label_groups(
        component_leaders(links(spark, edges)), "component", "size"
    )
    assert_rows_equal(
        components_df.select("player", "component"),
        graphs.weakly_connected_components(edges).items(),
    )


def test_connected_components_do_not_collect_graph_into_single_task(spark):
    edges = make_random_edges(7, 40, 35)
    leaders_df = component_leaders(links(spark, edges))
    plan = leaders_df._jdf.queryExecution().toString()
    assert "SinglePartition" not in plan and "collect_list" not in plan
    components_df = label_groups(leaders_df, "component", "size")
    assert_rows_equal(
        components_df.select("player", "component"),
        graphs.weakly_connected_components(edges).items(),
    )


def test_directed_cycles_form_strongly_connected_components(spark):
    cycle_edges = [
        (f"{prefix}{n}", f"{prefix}{(n + 1) % size}", 1)
        for prefix, size in (("a", 60), ("b", 3))
        for n in range(size)
    ]
    edges = [
        *cycle_edges,
        ("a0", "m", 1),
        ("m", "b0", 1),
        *make_random_edges(3, 12, 20),
    ]
    assert_rows_equal(
        strongly_connected_components(links(spark, edges)),
        graphs.circulation_groups(edges),
    )


def test_triangles_and_core_numbers_handle_high_degree_vertex(spark, set_limit):
    set_limit(MAX_GROUP_ROWS, 12)
    edges = make_random_edges(4, 30, 70) + [("hub", f"p{n}", 1) for n in range(40)]
    assert_rows_equal(triangles(links(spark, edges)), graphs.count_triangles(edges))
    assert_rows_equal(
        core_numbers(links(spark, edges)), graphs.core_numbers(edges).items()
    )


def test_loosely_connected_cliques_form_separate_communities(spark):
    clique_edges = [
        (f"{team}{a}", f"{team}{b}", 3)
        for team in "abc"
        for a, b in combinations(range(6), 2)
    ]
    community_by_player = dict(
        to_sorted_tuples(
            detect_communities(
                links(
                    spark,
                    [*clique_edges, ("a1", "b1", 1), ("b2", "c2", 1), ("z", "z", 9)],
                )
            )
        )
    )
    assert Counter(community_by_player.values()) == {"a0": 6, "b0": 6, "c0": 6}
    assert all(
        player[0] == community[0] for player, community in community_by_player.items()
    )
