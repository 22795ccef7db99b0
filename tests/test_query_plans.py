"""Tests for the physical plan properties that job performance depends on."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from passnet.queries import graph, ingestion, matches, teams
from passnet.reports import landings
from passnet.scratch import materialize, scratch_scope, get_checkpoint_dir
from passnet.sources import documents
from passnet.sources.dataset import read_table, read_tables


def capture_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def nodes(plan, operator_name):
    """Return the detail section of each matching operator in a formatted plan."""
    return re.findall(
        rf"^\(\d+\) {operator_name}.*?\n\n", plan, re.MULTILINE | re.DOTALL
    )


def test_lookup_filters_are_pushed_down(spark, odd_dir, capsys):
    assert "EqualTo(match_id,7001)" in capture_query_plan(
        graph.match_network(spark, odd_dir), capsys
    )
    assert "EqualTo(competition,Ondrevale Cup)" in capture_query_plan(
        matches.competition_matches(spark, odd_dir), capsys
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, capsys):
    plan = capture_query_plan(matches.latest_matches(spark, odd_dir), capsys)
    assert nodes(plan, "TakeOrderedAndProject") and not nodes(plan, "Exchange")
    assert (
        "Partial"
        in nodes(
            capture_query_plan(teams.top_partnerships(spark, odd_dir), capsys),
            "WindowGroupLimit",
        )[0]
    )


def test_each_json_file_is_parsed_once(spark, odd_dir, capsys):
    files = read_table(spark, odd_dir, "bronze_files")
    for df in (
        documents.flatten_events(
            documents.filter_valid_records(documents.scan_events(files))
        ),
        documents.rejected(documents.scan_matches(files)),
        ingestion.bronze_coverage_audit(spark, odd_dir),
        ingestion.request_plan(spark, odd_dir),
    ):
        assert capture_query_plan(df, capsys).count("parseJson") == 1


def test_audits_do_not_shuffle_payloads(spark, odd_dir, capsys):
    for audit in (landings.coverage_audit, landings.landing_changes):
        plan = capture_query_plan(
            audit(*read_tables(spark, odd_dir, "bronze_files", "manifests")), capsys
        )
        assert not any("payload" in exchange for exchange in nodes(plan, "Exchange"))


def test_intermediate_results_stay_in_checkpoint_dir_until_scope_exits(spark):
    def materialize_and_get_path():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    unscoped_path = materialize_and_get_path()
    with scratch_scope(spark):
        scoped_path = materialize_and_get_path()
        assert scoped_path.exists() and scoped_path.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
