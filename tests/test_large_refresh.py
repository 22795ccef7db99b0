"""Test the refresh steps that switch execution strategy for large graphs or tables."""

import pytest
from pyspark.sql import functions as F

from passnet.graph import pagerank, routing
from passnet.operators import merge
from passnet.plans.graph import score_players
from passnet.settings import MAX_NETWORK_BYTES
from tests.support import assert_rows_equal, make_df


def test_only_large_components_use_join_based_pagerank(spark, set_limit, monkeypatch):
    component_sizes = {"a": 3, "b": 4, "c": 12}
    passes = [
        (f"{component}{i}", f"{component}{(i + step) % size}", "1", i + step + 1)
        for component, size in component_sizes.items()
        for i in range(size)
        for step in (1, 2 * (i % 2))
    ]
    edges_df = make_df(
        spark, "src STRING, dst STRING, match_id STRING, weight BIGINT", passes
    )
    players_df = make_df(
        spark, "player STRING", [*{(src,) for src, *_ in passes}, ("idle",)]
    )
    baseline_scores = {
        row.player: row[1:] for row in score_players(players_df, edges_df).collect()
    }
    joined_link_components = []
    component_leaders_calls = []

    def spy_pagerank_with_joins(
        links_df, *args, original=pagerank._pagerank_with_joins, **kwargs
    ):
        joined_link_components.extend(row.src[0] for row in links_df.collect())
        return original(links_df, *args, **kwargs)

    def spy_component_leaders(*args, original=routing.component_leaders):
        component_leaders_calls.append(args)
        return original(*args)

    monkeypatch.setattr(pagerank, "_pagerank_with_joins", spy_pagerank_with_joins)
    monkeypatch.setattr(routing, "component_leaders", spy_component_leaders)
    set_limit(MAX_NETWORK_BYTES, 5_000)
    scores = score_players(players_df, edges_df).collect()
    assert sorted(row.player for row in scores) == sorted(baseline_scores)
    assert all(
        row[1:] == pytest.approx(baseline_scores[row.player], rel=1e-12)
        for row in scores
    )
    assert joined_link_components == ["c"] * 24
    assert len(component_leaders_calls) == 1


@pytest.mark.parametrize("count", [0, 1, 2, 7, 32])
def test_binary_search_range_filter_keeps_exactly_in_range_values(spark, count):
    ranges = [(4 * i + 1, 4 * i + 1 + i % 3) for i in range(count)]
    filtered_df = spark.range(140).filter(merge._within(F.col("id"), ranges))
    assert_rows_equal(
        filtered_df,
        [(value,) for low, high in ranges for value in range(low, high + 1)],
    )
