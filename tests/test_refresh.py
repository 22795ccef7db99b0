"""Tests for full and incremental lake refreshes."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from passnet.cli import main
from passnet.concurrency import run_concurrently
from passnet.operators.players import leaderboard
from passnet.plans.lake import Lake
from passnet.plans.lease import LakeBusy, LeaseLost, exclusive
from passnet.plans.refresh import BatchCommitLog, batch_ledger, full_refresh
from passnet.plans.silver import NoEventData, read_silver
from passnet.sources.storage import VersionLog
from passnet.streaming.arrivals import refresh_on_arrival
from passnet.streaming.leaderboards import (
    stream_leaderboard_history,
    get_leaderboard_table,
)
from tests.support import assert_rows_equal, to_sorted_tuples
from tests.two_matches import (
    EXPECTED_COUNTS,
    EVENT_FILES,
    EXPECTED_FACTS,
    EXPECTED_LEADERBOARD,
    MATCH_LIST_KEY,
    MATCH_LIST,
    make_pass_event,
    land,
    write_files,
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def get_table_versions(lake):
    return [table.version() for table in (lake.facts, lake.matches, lake.graph.edges)]


def test_cli_runs_end_to_end_from_source_to_leaderboard(spark, tmp_path, lake, capsys):
    write_files(
        tmp_path / "source",
        {"competitions.json": [], "matches/1/2.json": MATCH_LIST, **EVENT_FILES},
    )
    main(
        [
            "ingest",
            lake.folder,
            "--url",
            (tmp_path / "source").as_uri(),
            "--season",
            "1/2",
        ],
        spark,
    )
    for _ in range(2):
        main(["refresh", lake.folder], spark)
        assert get_table_versions(lake) == [1, 1, 1]
        assert_rows_equal(
            leaderboard(lake.graph.players.read(), 3), EXPECTED_LEADERBOARD
        )
    assert_rows_equal(read_silver(lake.silver), EXPECTED_COUNTS)
    assert_rows_equal(lake.facts.read().drop("batch_id"), EXPECTED_FACTS)
    assert_rows_equal(
        lake.graph.players.read().filter("betweenness = 1").select("player"),
        [("Ana",), ("Bea",)],
    )
    main(["leaders", lake.folder, "--size", "1"], spark)
    assert "1.153" in capsys.readouterr().out


def test_refresh_propagates_load_failure(spark, tmp_path, lake):
    land(tmp_path, "b1", {MATCH_LIST_KEY: MATCH_LIST})
    with pytest.raises(NoEventData):
        full_refresh(spark, lake.folder)


def test_incremental_refresh_handles_late_batches_and_resumes_after_failure(
    spark, tmp_path, lake
):
    def fail_after_gold(table):
        assert table != "gold"

    # The file for match 1002 is intentionally truncated.
    corrected_files = {
        "events/1001.json": [make_pass_event("Ana", "Bea")] * 7,
        "events/1002.json": b"[{",
    }
    land(
        tmp_path,
        "b2",
        corrected_files | {MATCH_LIST_KEY: [{"match_id": 1001, "match_date": "moved"}]},
    )
    land(
        tmp_path,
        "b3",
        {"events/1001.json": [make_pass_event("Never", "Seen")]},
        finished=False,
    )
    with pytest.raises(StreamingQueryException):
        refresh_on_arrival(spark, lake.folder, on_loaded=fail_after_gold)
    assert_rows_equal(batch_ledger(lake), [("b2", 1, 7, 0, 0, 0)])

    land(tmp_path, "b1", EVENT_FILES | {MATCH_LIST_KEY: MATCH_LIST})
    refresh_on_arrival(spark, lake.folder)
    assert_rows_equal(
        batch_ledger(lake), [("b1", 5, 5, 5, 5, 1), ("b2", 1, 7, 1, 7, 1)]
    )
    assert_rows_equal(
        lake.facts.read().drop("batch_id"),
        [("1001", "Ana", "Bea", "Red", 7), *EXPECTED_FACTS[1:]],
    )
    assert_rows_equal(read_silver(lake.silver), [("1001", "Ana", "Bea", "Red", 7)])
    assert_rows_equal(
        lake.matches.read().select("match_id", "match_date"),
        [(1001, "moved"), (1002, "2024-01-06")],
    )
    assert lake.graph.players.read().dropna().count() == 5

    versions_before = get_table_versions(lake), lake.graph.players.version()
    refresh_on_arrival(spark, lake.folder)
    assert (get_table_versions(lake), lake.graph.players.version()) == versions_before


def test_leaderboards_are_written_once_unless_earlier_batch_arrives_late(
    spark, tmp_path, lake
):
    history_dir = str(tmp_path / "history")

    def refresh_leaders():
        stream_leaderboard_history(
            spark, lake.bronze.folder, history_dir, size=1, per_trigger=1
        )
        return dict(
            to_sorted_tuples(
                get_leaderboard_table(spark, history_dir)
                .read()
                .select("batch_id", "player")
            )
        )

    land(tmp_path, "b3", {})
    time.sleep(0.01)
    land(tmp_path, "b1", {"events/1.json": [make_pass_event("Ana", "Bea")]})
    assert refresh_leaders() == {"b1": "Bea", "b3": "Bea"}
    assert get_leaderboard_table(spark, history_dir).version() == 1
    land(tmp_path, "b2", {"events/2.json": [make_pass_event("Bea", "Cy")]})
    assert refresh_leaders() == {"b1": "Bea", "b2": "Cy", "b3": "Cy"}


def test_later_trigger_resumes_from_stored_weights(spark, tmp_path, lake):
    history_dir = str(tmp_path / "history")
    initial_files = {
        "events/1.json": [make_pass_event("Ana", "Bea")] * 5,
        "events/2.json": [make_pass_event("Ana", "Cy")] * 3,
    }
    for batch_id, files in (
        ("b1", initial_files),
        ("b2", {"events/1.json": [make_pass_event("Ana", "Bea")]}),
    ):
        land(tmp_path, batch_id, files)
        stream_leaderboard_history(spark, lake.bronze.folder, history_dir, size=1)
    expected = [
        ("b1", 1, "Bea", 0.15 + 0.1275 * 5 / 8),
        ("b2", 1, "Cy", 0.15 + 0.1275 * 3 / 4),
    ]
    assert_rows_equal(get_leaderboard_table(spark, history_dir).read(), expected)


def test_lake_lease_is_exclusive(spark, lake):
    with exclusive(spark, lake.folder, lease_seconds=1.5):
        with pytest.raises(LakeBusy), exclusive(
            spark, lake.folder, lease_seconds=1.5, wait_seconds=2
        ):
            pass
    with exclusive(spark, lake.folder, wait_seconds=0):
        pass


def test_lease_of_killed_run_expires(spark, lake):
    VersionLog(spark, f"{lake.folder}/lease").publish(1, {"expires": time.time() + 0.3})
    with exclusive(spark, lake.folder, lease_seconds=3, wait_seconds=10):
        pass


def test_lost_lease_blocks_table_and_batch_commits(spark, lake):
    commit_log = BatchCommitLog(spark, lake.folder)
    with exclusive(spark, lake.folder, lease_seconds=3):
        VersionLog(spark, f"{lake.folder}/lease").publish(
            2, {"expires": time.time() + 60}
        )
        time.sleep(2)
        with pytest.raises(LeaseLost):
            commit_log.add("b1")
        with pytest.raises(LeaseLost):
            run_concurrently(
                spark, lambda: lake.matches.replace(spark.range(1).toDF("match_id"))
            )
    assert "b1" not in commit_log and lake.matches.version() == 0
