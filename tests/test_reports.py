"""Tests for reports, using inputs small enough to verify by hand."""

import pytest

from passnet.functions.events import PitchGrid
from passnet.graph.identities import pagerank_by_player_id
from passnet.reports.teams import compute_half_time_shift
from passnet.reports.zones import compute_threat_added, compute_zone_threat
from passnet.schemas import EVENTS_SCHEMA, LINEUPS_SCHEMA
from tests.support import assert_rows_equal, make_df
from tests.two_matches import make_pass_event

BACK, FRONT = [10.0, 10.0], [110.0, 10.0]


def test_zone_boundaries_map_to_higher_zone_except_at_pitch_edge(spark):
    zones = {
        (0, 0): 0,
        (19.9, 20): 1,
        (20, 0): 4,
        (120, 80): 23,
        (120.1, 0): None,
        (5,): None,
    }
    points = make_df(spark, "point ARRAY<DOUBLE>", [(list(point),) for point in zones])
    assert {
        tuple(point): zone
        for point, zone in points.select("point", PitchGrid(20).of("point")).collect()
    } == zones


def test_pass_into_shooting_zone_adds_threat(spark):
    events = make_df(
        spark,
        EVENTS_SCHEMA,
        [
            make_pass_event("Ana", "Bea", end_xy=FRONT) | {"start_xy": BACK},
            make_pass_event("Ana", "Bea", end_xy=FRONT, outcome={})
            | {"start_xy": BACK},
            make_pass_event("Bea", "Ana", end_xy=BACK) | {"start_xy": FRONT},
            {"type": {"name": "Shot"}, "start_xy": FRONT},
        ],
    )
    assert compute_zone_threat(events, PitchGrid(80), horizon=3) == pytest.approx(
        [1 / 4, 1 / 2 + 1 / 8]
    )
    expected = [("Red", "Ana", 1, 0.375, 0.375), ("Red", "Bea", 1, -0.375, -0.375)]
    assert_rows_equal(compute_threat_added(events, zone_side=80, horizon=3), expected)


def test_half_time_shift_compares_networks_between_halves(spark):
    passes = [
        ("Bea", "Red", 1),
        ("Bea", "Red", 2),
        ("Cy", "Red", 2),
        ("Cy", "Red", None),
        ("Dee", "Blue", 1),
    ]
    rows = [
        make_pass_event("Ana", recipient, team)
        | {"source_file": "1.json", "match_period": half}
        for recipient, team, half in passes
    ]
    expected = [
        ("1", "Red", 1, 2, 1, 0, 1, 0.5**0.5),
        ("1", "Blue", 1, 0, 0, 1, 0, None),
    ]
    assert_rows_equal(
        compute_half_time_shift(make_df(spark, EVENTS_SCHEMA, rows)), expected
    )


def test_player_ids_disambiguate_shared_names_and_merge_spelling_variants(spark):
    passes = [
        (1, "Red", 10, "Ana", "Bea"),
        (2, "Red", 10, "ana", "Bea"),
        (2, "Blue", 20, "Ana", "Cy"),
    ]
    events = [
        make_pass_event(passer, recipient, team)
        | {"source_file": f"{match_id}.json", "player_id": player_id}
        for match_id, team, player_id, passer, recipient in passes
    ]
    lineups = [(match_id, 1, "Red", 11, "Bea") for match_id in (1, 2)]
    scores = pagerank_by_player_id(
        make_df(spark, EVENTS_SCHEMA, events), make_df(spark, LINEUPS_SCHEMA, lineups)
    )
    assert_rows_equal(
        scores,
        [
            (10, "Ana", 0.15),
            (11, "Bea", 0.2775),
            (20, "Ana", 0.15),
            (None, "Cy", 0.2775),
        ],
    )
