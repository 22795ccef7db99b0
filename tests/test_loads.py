"""Test the individual load jobs: silver, match metadata, gold and the graph."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from passnet.operators.matches import matches_between, with_manager_names
from passnet.plans.appearances import load_appearances, rejected_lineups
from passnet.plans.edge_import import import_edge_lists
from passnet.plans.gold import load_gold, publish_facts, rejected_counts
from passnet.plans.graph import (
    load_and_rank,
    load_graph,
    rejected_records,
    score_graph,
    upsert_known_edges,
)
from passnet.plans.lake import Lake
from passnet.plans.metadata import load_match_metadata, rejected_matches
from passnet.plans.silver import NoEventData, build_silver, rejected_events
from passnet.schemas import (
    EDGES_SCHEMA,
    FACT_COLUMNS,
    MATCHES_SCHEMA,
    PASS_COUNTS_SCHEMA,
    RAW_EVENT_SCHEMA,
)
from passnet.sources import documents
from passnet.sources.dataset import read_table
from passnet.sources.edge_csv import export_csv, read_edge_csv
from tests.brute_force import lake as brute_force
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    read_table_rows,
    to_sorted_tuples,
)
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

CSV_HEADER = b"match_id,passer,recipient,team,pass_count\n"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def build_lake_silver(lake):
    return build_silver(lake.spark, lake.bronze.folder, lake.silver.path)


def test_silver_reads_each_file_from_its_latest_completed_batch(spark, tmp_path, lake):
    # The malformed data for matches 5 and 6 is synthetic.
    land(
        tmp_path,
        "b1",
        {
            key: [make_pass_event("Old", "Old")]
            for key in ("events/1001.json", "events/5.json")
        },
    )
    land(
        tmp_path,
        "b2",
        {
            **EVENT_FILES,
            "events/5.json": b"",
            "events/6.json": [make_pass_event("Ana", "Bea", outcome="Out"), 7],
        },
    )
    land(tmp_path, "b3", {"events/1001.json": []}, finished=False)
    assert_rows_equal(build_lake_silver(lake), EXPECTED_COUNTS)
    assert_rows_equal(
        read_edge_csv(spark, f"{lake.silver.path}/csv").select(*FACT_COLUMNS),
        EXPECTED_COUNTS,
    )
    rejected_rows = to_sorted_tuples(rejected_events(lake.silver).read())
    assert [row[1:4] for row in rejected_rows] == [
        ("events/5.json", None, "bad_json"),
        ("events/6.json", 0, "bad_field"),
        ("events/6.json", 1, "not_object"),
    ]
    assert [row[-1] for row in rejected_rows] == [
        b"",
        json.dumps(make_pass_event("Ana", "Bea", outcome="Out")).encode(),
        b"7",
    ]


def test_silver_reads_bronze_folder_without_batch_partitions(tmp_path, lake):
    write_files(
        tmp_path / "bronze",
        {
            **EVENT_FILES,
            "events/_SUCCESS": b"",
            "manifests/latest.json": {"layer": "bronze"},
        },
    )
    assert_rows_equal(build_lake_silver(lake), EXPECTED_COUNTS)


def test_silver_falls_back_to_parquet_only_when_no_json_is_readable(tmp_path, lake):
    land(tmp_path, "b1", {"events/1.json": b"[{"})
    with pytest.raises(NoEventData):
        build_lake_silver(lake)
    for key, events in EVENT_FILES.items():
        pq.write_table(
            make_arrow_table(RAW_EVENT_SCHEMA.toDDL(), events),
            tmp_path / "bronze/batch_id=b1" / f"{key[:-5]}.parquet",
        )
    assert_rows_equal(build_lake_silver(lake), EXPECTED_COUNTS)
    land(tmp_path, "b2", {"events/1.json": make_pass_event("Ana", "Cy")})
    assert_rows_equal(build_lake_silver(lake), [("1", "Ana", "Cy", "Red", 1)])


def test_silver_reads_parquet_files_with_hidden_file_prefixes(tmp_path, lake):
    land(tmp_path, "b1", {"events/_SUCCESS": b""})
    for name in ("7", "_8", ".9"):
        events = make_arrow_table(
            RAW_EVENT_SCHEMA.toDDL(), [make_pass_event("Ana", "Bea")]
        )
        pq.write_table(events, tmp_path / f"bronze/batch_id=b1/events/{name}.parquet")
    assert_rows_equal(
        build_lake_silver(lake),
        [(name, "Ana", "Bea", "Red", 1) for name in ("7", "_8", ".9")],
    )


def test_scans_match_reference_json_parser(spark, odd_dir):
    files_df = read_table(spark, odd_dir, "bronze_files")
    for kind, scan, field in (
        ("events", documents.scan_events, "pass.recipient.name"),
        ("matches", documents.scan_matches, "home_team.home_team_name"),
    ):
        expected = [
            (
                file["batch_id"],
                file["object_key"],
                index,
                brute_force.get_nested(element, field),
            )
            for file, index, reason, element in brute_force.scan(
                read_table_rows(odd_dir, "bronze_files"), kind
            )
            if not reason
        ]
        assert_rows_equal(
            documents.filter_valid_records(scan(files_df)).select(
                "batch_id", "object_key", "element_index", field
            ),
            expected,
        )


def test_strict_scan_raises_on_invalid_records(tmp_path, lake):
    def count_records_strict():
        scanned_df = documents.scan_events(
            lake.bronze.read(lake.bronze.files("events"))
        )
        return documents.filter_valid_records(scanned_df, strict=True).count()

    land(tmp_path, "b1", {**EVENT_FILES, "events/1.json": []})
    assert count_records_strict() == 12
    land(tmp_path, "b2", {"events/2.json": [{}, 7]})
    with pytest.raises(
        PySparkException, match="not_object in batch b2, file events/2.json, element 1"
    ):
        count_records_strict()


def test_match_metadata_preserves_manager_fields_and_extra_columns(
    spark, tmp_path, lake
):
    land(
        tmp_path,
        "b1",
        {
            MATCH_LIST_KEY: MATCH_LIST,
            "matches/competition_id=1/season_id=3/matches.json": {"match_id": 9},
        },
    )
    lake.matches.replace(
        make_df(
            spark,
            "match_id BIGINT, competition STRING, note STRING",
            [(1002, "Cup", "checked")],
        )
    )
    assert load_match_metadata(
        spark, lake.bronze.folder, lake.matches.path, season_id=2
    ) == (1, 1)
    assert load_match_metadata(spark, lake.bronze.folder, lake.matches.path) == (1, 0)
    assert_rows_equal(
        with_manager_names(lake.matches.read(), "note"),
        [
            (9, None, None, None, None, None, [], [], None),
            (1001, "2024-01-01", "Cup", "2024", "Red", "Blue", ["Zoé"], [], None),
            (1002, "2024-01-06", None, None, None, None, [], [], "checked"),
        ],
    )
    managers_df = lake.matches.read().selectExpr("inline(home_team_managers)")
    assert_rows_equal(managers_df, [(1, "Zoé", None, '{"country":{"id":7}}')])
    assert_rows_equal(
        rejected_matches(lake.matches).read().select("reason", "raw"),
        [
            ("no_match_id", b'{"match_id": 0}'),
            ("no_match_id", b'{"match_date": "2024-01-09"}'),
        ],
    )


def test_matches_between_respects_home_and_away_order(spark):
    matches_df = make_df(
        spark,
        MATCHES_SCHEMA,
        [(1, None, None, None, "Red", "Blue"), (2, None, None, None, "Blue", "Red")],
    )
    assert_rows_equal(
        matches_between(matches_df, "Blue", "Red", either_venue=False).select(
            "match_id"
        ),
        [(2,)],
    )


def test_gold_quarantines_null_and_duplicate_keys(spark, lake):
    with pytest.raises(FileNotFoundError):
        load_gold(spark, lake.silver.path, lake.facts.path)
    duplicate_rows = [("1001", "Ana", "Bea", "Zed", 1), ("1001", "Ana", "Bea", None, 2)]
    lake.silver.replace(
        make_df(spark, PASS_COUNTS_SCHEMA, EXPECTED_COUNTS + duplicate_rows)
    )
    assert load_gold(spark, lake.silver.path, lake.facts.path) == (6, 0)
    assert load_gold(spark, lake.silver.path, lake.facts.path) == (0, 0)
    assert_rows_equal(lake.facts.read().drop("batch_id"), EXPECTED_FACTS)
    expected_rejects = [
        (*EXPECTED_COUNTS[-1], "null_key"),
        *((*row, "duplicate_key") for row in duplicate_rows),
    ]
    assert_rows_equal(
        rejected_counts(lake.facts).read().drop("batch_id"), expected_rejects
    )


def test_republishing_overwrites_catalog_table(spark, tmp_path):
    for rows in (EXPECTED_FACTS[:2], EXPECTED_FACTS):
        publish_facts(
            make_df(spark, PASS_COUNTS_SCHEMA, rows),
            str(tmp_path / "it's served"),
            "served_facts",
        )
        assert_rows_equal(spark.sql("SELECT * FROM served_facts"), rows)


def test_edge_csv_parsing_matches_python_csv_module(spark, tmp_path, odd_dir):
    files = read_table_rows(odd_dir, "edge_csv_files")
    write_files(
        tmp_path, {file["file_name"]: file["csv_text"].encode() for file in files}
    )
    records_df = read_edge_csv(spark, str(tmp_path))
    assert_rows_equal(
        records_df.drop("count_text"),
        [tuple(row.values()) for row in brute_force.parse_csv_records(files)],
    )
    assert ("3.7",) in to_sorted_tuples(
        records_df.filter("status = 'bad_count'").select("count_text")
    )
    with pytest.raises(PySparkException, match="bad pass count"):
        read_edge_csv(spark, str(tmp_path), strict=True).count()


def test_export_overwrites_previous_output_and_writes_standard_csv(spark, tmp_path):
    row = ("1", ' "Al", Jr. ', "two\r\nlines", "Ünion\\", 3)
    export_csv(make_df(spark, PASS_COUNTS_SCHEMA, EXPECTED_FACTS), str(tmp_path))
    (csv_path,) = Path(
        export_csv(make_df(spark, PASS_COUNTS_SCHEMA, [row]), str(tmp_path))
    ).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [list(FACT_COLUMNS), list(map(str, row))]
    assert_rows_equal(read_edge_csv(spark, str(tmp_path)).select(*FACT_COLUMNS), [row])


def test_graph_job_ranks_players_from_csv_export(spark, tmp_path, lake):
    csv_dir = str(tmp_path / "csv")
    assert load_and_rank(spark, csv_dir, lake.graph.folder).isEmpty()
    assert not (tmp_path / "graph").exists()
    export_csv(make_df(spark, PASS_COUNTS_SCHEMA, EXPECTED_COUNTS), csv_dir)
    assert_rows_equal(
        load_and_rank(spark, csv_dir, lake.graph.folder, size=3), EXPECTED_LEADERBOARD
    )
    assert load_graph(spark, csv_dir, lake.graph.folder) == (0, 0)
    assert_rows_equal(
        rejected_records(lake.graph).read().select("passer", "status"),
        [("Cy", "null_key")],
    )


def test_upsert_known_edges_does_not_create_players(spark, tmp_path, lake):
    lake.graph.players.replace(make_df(spark, "player STRING", [("Ana",), ("Bea",)]))
    lake.graph.edges.replace(
        make_df(
            spark, EDGES_SCHEMA, [("Ana", "Bea", match_id, 2) for match_id in "123"]
        )
    )
    records = b"1,Ana,Bea,,2\n2,Ana,Bea,,5\n4,Bea,Ana,,1\n4,Ana,Zed,,1\n"
    write_files(
        tmp_path,
        {
            "csv/a.csv": CSV_HEADER + b"2,Ana,Bea,,9\n",
            "csv/b.csv": CSV_HEADER + records,
        },
    )
    actions = to_sorted_tuples(
        upsert_known_edges(spark, str(tmp_path / "csv"), lake.graph.folder)
    )
    assert [row[3:] for row in actions] == [
        (2, "unchanged"),
        (5, "modified"),
        (2, "untouched"),
        (1, "inserted"),
    ]
    assert_rows_equal(
        lake.graph.edges.read().drop("batch_id"), [row[:4] for row in actions]
    )
    assert_rows_equal(
        rejected_records(lake.graph).read().select("recipient", "status"),
        [("Zed", "unknown_player")],
    )
    assert lake.graph.players.version() == 1


def test_reloading_corrected_edge_list_clears_its_quarantined_records(
    spark, tmp_path, lake
):
    write_files(
        tmp_path,
        {f"first/{name}.csv": CSV_HEADER + b"1,Ana,Bea,,x\n" for name in "abc"},
    )
    write_files(
        tmp_path,
        {"second/a.csv": CSV_HEADER + b"1,Ana,Bea,,2\n", "second/b.csv": CSV_HEADER},
    )
    for folder in ("first", "second"):
        load_graph(spark, str(tmp_path / folder), lake.graph.folder)
    assert_rows_equal(
        rejected_records(lake.graph).read().select("file_name"), [("c.csv",)]
    )


def test_imports_external_edge_lists_with_column_mapping(spark, tmp_path, lake):
    header = b"n,match_id,von,recipient,team\n"
    column_mapping = {"passer": "von", "pass_count": "n"}
    first_records = b"9,1,Ana,Bea,Red\n1,1,Bea,Cy,\nx,1,Cy,Di,Red\n"
    second_records = b"2,1,Ana,Bea,Blue\n2,1,Ana,Bea,\n"
    write_files(
        tmp_path / "csv",
        {
            "a.csv": header + first_records,
            "b.csv": header + second_records,
            "c.csv": CSV_HEADER + first_records,
        },
    )
    expected_loaded = [
        ("a.csv", "loaded", 3, 1, 1, 1, []),
        ("b.csv", "loaded", 2, 0, 1, 2, []),
    ]
    for _ in range(2):
        report_df = import_edge_lists(
            spark, str(tmp_path / "csv"), column_mapping, lake.folder
        )
        assert_rows_equal(
            report_df,
            [*expected_loaded, ("c.csv", "refused", 0, 0, 0, 0, ["von", "n"])],
        )
    assert_rows_equal(
        lake.facts.read().drop("batch_id"),
        [("1", "Ana", "Bea", "Blue", 2), ("1", "Bea", "Cy", None, 1)],
    )
    assert_rows_equal(
        lake.graph.edges.read().drop("batch_id"),
        [("Ana", "Bea", "1", 2), ("Bea", "Cy", "1", 1)],
    )
    assert_rows_equal(
        lake.graph.players.read().select("player", "team"),
        [("Ana", "Blue"), ("Bea", "Blue"), ("Cy", None)],
    )
    assert_rows_equal(
        rejected_records(lake.graph).read().select("file_name", "status"),
        [("a.csv", "bad_count")],
    )


def test_appearances_keep_last_lineup_entry_and_count_passes_by_player_id(
    spark, tmp_path, lake
):
    # The malformed lineups and entries are synthetic.
    ana = {
        "player_id": 1,
        "player_name": "Ana",
        "jersey_number": 9,
        "position": "forward",
    }
    wrong_type_entry = {"player_id": 2, "player_name": 7, "position": {}}
    entries = [ana | {"jersey_number": 8}, ana, {"player_id": "2"}, 5, wrong_type_entry]
    team_lineups = [
        {"team_name": "Red", "lineup": entries},
        {"lineup": []},
        {"lineup": "none"},
    ]
    pass_event = {
        "type": {"name": "Pass"},
        "player": {"id": 1},
        "pass": {"recipient": {"id": 2}},
    }
    events = [
        pass_event | override
        for override in (
            {},
            {},
            {"player": {"id": "1"}},
            {"pass": {"outcome": {}}},
            {"team": 3},
        )
    ]
    lineup_files = {
        "lineups/1.json": team_lineups,
        "lineups/2.json": {"lineup": [ana]},
        "lineups/3.json": [{"lineup": [ana]}],
    }
    land(
        tmp_path,
        "b1",
        lineup_files
        | {"events/1.json": events, "events/2.json": [], "events/3.json": b"["},
    )
    assert_rows_equal(
        load_appearances(spark, lake.bronze.folder, lake.appearances.path),
        [
            ("1", 1, "Red", "Ana", 9, "forward", 2, 0),
            ("1", 2, "Red", None, None, None, 0, 3),
            ("2", 1, None, "Ana", 9, "forward", 0, 0),
            ("3", 1, None, "Ana", 9, "forward", None, None),
        ],
    )
    rejected_df = (
        rejected_lineups(lake.appearances)
        .read()
        .select("element_index", "entry_index", "reason")
    )
    assert_rows_equal(
        rejected_df,
        [(0, 2, "no_player_id"), (0, 3, "no_player_id"), (2, None, "no_lineup")],
    )


def test_scoring_overwrites_scores_and_preserves_other_data(spark, lake):
    lake.graph.players.replace(
        make_df(spark, "player STRING, pagerank DOUBLE, shirt INT", [("Ana", 9.0, 7)])
    )
    assert_rows_equal(
        score_graph(spark, lake.graph.folder), [("Ana", None, 0.15, 0.0, 7)]
    )
    assert lake.graph.edges.version() == 0
