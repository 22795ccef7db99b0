"""Compare approximate queries with exact results, using data large enough to trigger approximation."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from passnet.graph.betweenness import betweenness
from passnet.plans.sketches import add_link_summaries
from passnet.queries import graph, sketches
from passnet.queries.fragments import COMPLETED
from passnet.queries.inputs import stored_links
from passnet.reports.sketches import estimate_distinct_links
from passnet.sources.dataset import read_table
from tests.brute_force import graphs
from tests.support import (
    assert_rows_equal,
    dataset,
    run_sql,
    read_table_rows,
    to_sorted_tuples,
)

EXACT_LINKS_SQL = f"""
    SELECT team, event_year, count(*), count(DISTINCT (passer, recipient))
    FROM (SELECT *, year(make_timestamp(epoch_us(event_time))) AS event_year FROM {COMPLETED})
    WHERE team || passer || recipient || event_year IS NOT NULL GROUP BY CUBE (team, event_year)"""
SORTED_LENGTHS_SQL = f"""
    SELECT team, list(pass.length ORDER BY pass.length) FROM {COMPLETED} WHERE isfinite(pass.length) GROUP BY team"""


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else dataset(request.param)


def read_stored_edges(data_dir):
    return graphs.merge_parallel_edges(
        graphs.build_networks(read_table_rows(data_dir, "stored_facts"))[()]
    )


def test_approx_betweenness_is_within_tolerance(spark):
    data_dir = dataset("sf0.1")
    exact = dict(to_sorted_tuples(betweenness(stored_links(spark, data_dir))))
    estimates = dict(to_sorted_tuples(graph.approx_betweenness(spark, data_dir)))
    assert estimates.keys() == exact.keys()
    assert sum(
        abs(estimates[name] - score) for name, score in exact.items()
    ) <= 0.15 * sum(exact.values())
    assert all(
        estimates[name] >= 0 if score else estimates[name] == 0
        for name, score in exact.items()
    )


def test_approx_distinct_links_are_within_tolerance(spark, data_dir):
    estimates = {
        row[1:3]: row
        for row in to_sorted_tuples(sketches.approx_distinct_links(spark, data_dir))
    }
    exact = to_sorted_tuples(run_sql(data_dir, EXACT_LINKS_SQL))
    assert len(estimates) == len(exact)
    for team, year, pass_count, link_count in exact:
        grain = (
            "_".join(
                name
                for name, value in (("team", team), ("year", year))
                if value is not None
            )
            or "all"
        )
        assert estimates[team, year] == (
            grain,
            team,
            year,
            pass_count,
            pytest.approx(link_count, rel=0.04, abs=1),
        )


def test_link_summaries_merge_across_batches_and_ignore_replays(
    spark, odd_dir, tmp_path
):
    events_df = read_table(spark, odd_dir, "match_events")
    in_first_batch = F.col("event_id") < 2050
    for batch_id, predicate in (
        (1, in_first_batch),
        (2, ~in_first_batch),
        (2, ~in_first_batch),
    ):
        summaries_df = add_link_summaries(
            events_df.filter(predicate), str(tmp_path), batch_id
        )
    assert_rows_equal(
        estimate_distinct_links(summaries_df),
        sketches.approx_distinct_links(spark, odd_dir),
    )


def test_approx_length_quantiles_are_within_rank_error(spark, data_dir):
    lengths = dict(to_sorted_tuples(run_sql(data_dir, SORTED_LENGTHS_SQL)))
    rows = to_sorted_tuples(sketches.approx_pass_length_quantiles(spark, data_dir))
    assert {team: pass_count for team, pass_count, *_ in rows} == {
        team: len(values) for team, values in lengths.items()
    }
    for team, pass_count, *estimates in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(lengths[team], estimate) + 1
            max_rank = bisect_right(lengths[team], estimate)
            assert (
                min_rank <= max_rank
                and min_rank - 1 - 0.002 * pass_count
                <= quantile * pass_count
                <= max_rank + 1 + 0.002 * pass_count
            )
