"""Compare queries that cannot be expressed in SQL against brute-force Python reference implementations."""

import pytest

from passnet.queries import graph, ingestion, models
from passnet.queries.inputs import FEED_URL
from tests.brute_force import graphs, lake
from tests.support import assert_rows_equal, read_table_rows, to_sorted_tuples


def read_stored_facts(data_dir):
    return read_table_rows(data_dir, "stored_facts")


def compute_expected_counts(data_dir):
    return lake.count_passes_in_events(read_table_rows(data_dir, "match_events"))


def compute_expected_facts(data_dir):
    return lake.build_facts(compute_expected_counts(data_dir))


def betweenness(edges):
    return graphs.betweenness(edges).items()


def test_graph_scoring(spark, data_dir):
    teams = lake.add_players(read_table_rows(data_dir, "stored_players"), [])
    assert_rows_equal(
        graph.graph_scoring(spark, data_dir),
        lake.compute_player_scores(teams, read_stored_facts(data_dir)),
    )


def test_converged_pagerank(spark, data_dir):
    expected = graphs.pagerank(
        graphs.build_networks(read_stored_facts(data_dir))[()], iterations=200
    )
    assert dict(
        to_sorted_tuples(graph.pagerank_converged(spark, data_dir))
    ) == pytest.approx(expected, rel=1e-4)


def test_summaries_report_top_pagerank_and_betweenness_players_per_team(
    spark, data_dir
):
    def get_top_player(scores):
        ((_, name, score),) = graphs.rank_top_players(scores, 1)
        return name if score else None

    networks = graphs.build_networks(read_stored_facts(data_dir), "match_id", "team")
    expected = [
        (
            *key,
            get_top_player(graphs.pagerank(edges)),
            get_top_player(graphs.betweenness(edges)),
        )
        for key, edges in networks.items()
    ]
    assert_rows_equal(
        models.tactical_summary(spark, data_dir).drop("summary", "written_by"), expected
    )


def test_ingestion_report(spark, data_dir):
    report, _, _ = lake.ingest(
        read_table_rows(data_dir, "seasons"),
        read_table_rows(data_dir, "source_responses"),
    )
    assert_rows_equal(ingestion.bronze_ingestion(spark, data_dir), report)


def test_source_to_gold(spark, data_dir):
    _, files, _ = lake.ingest(
        read_table_rows(data_dir, "seasons"),
        read_table_rows(data_dir, "source_responses"),
    )
    labels = {
        str(match_id): match[:3]
        for match_id, match in lake.merge_matches([], files).items()
    }
    facts = lake.facts_to_tuples(lake.build_facts(lake.count_passes_in_files(files)))
    assert_rows_equal(
        ingestion.source_to_gold(spark, data_dir),
        [(*f, *labels.get(f[0], [None] * 3)) for f in facts],
    )


def test_event_rejects(spark, data_dir):
    scanned = lake.scan(read_table_rows(data_dir, "bronze_files"), "events")
    rejects = [
        (file["batch_id"], file["object_key"], index, reason)
        for file, index, reason, _ in scanned
        if reason
    ]
    assert_rows_equal(ingestion.event_json_rejects(spark, data_dir), rejects)


def test_coverage_audit(spark, data_dir):
    files = lake.get_latest_files(
        read_table_rows(data_dir, "bronze_files"),
        read_table_rows(data_dir, "manifests"),
    )
    assert_rows_equal(
        ingestion.bronze_coverage_audit(spark, data_dir), lake.compute_coverage(files)
    )


def test_backfill_plan(spark, data_dir):
    files = lake.get_latest_files(
        read_table_rows(data_dir, "bronze_files"),
        read_table_rows(data_dir, "manifests"),
    )
    gaps = [
        (
            int(match_id),
            kind,
            state,
            f"{FEED_URL}{kind}/{match_id}.json",
            f"{kind}/{match_id}.json",
        )
        for match_id, is_listed, *states in lake.compute_coverage(files)
        for kind, state in zip(("events", "lineups"), states)
        if is_listed and state != "ok"
    ]
    assert_rows_equal(ingestion.bronze_backfill_plan(spark, data_dir), gaps)


def test_schema_profile(spark, data_dir):
    profile = lake.profile_schema(read_table_rows(data_dir, "bronze_files"))
    assert_rows_equal(ingestion.event_schema_profile(spark, data_dir), profile)
