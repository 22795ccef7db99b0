"""Tests for model accuracy on held-out data, label leakage and edge-case input."""

import io
import json
import urllib.request
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from passnet.models.completion import predict_completion
from passnet.models.link_prediction import predict_links
from passnet.models.results import predict_home_wins
from passnet.models.similarity import nearest_profiles
from passnet.models.summaries import (
    INSTRUCTION,
    build_tactical_briefs,
    generate_summaries,
)
from passnet.queries import models
from passnet.queries.fragments import COMPLETED, EVENTS, zone_sql
from passnet.schemas import MATCHES_SCHEMA, PASS_COUNTS_SCHEMA
from passnet.settings import MAX_GROUP_ROWS
from passnet.sources.dataset import read_tables
from passnet.sources.language_model import ChatModel
from tests.support import assert_rows_equal, dataset, make_df, run_sql, to_sorted_tuples

TRAIN_CUTOFF_SQL = "TIMESTAMPTZ '2023-07-01 00:00:00+00'"
PASSES_SQL = f"(SELECT * FROM {EVENTS} WHERE kind = 'Pass')"

# SQL for each model's expected output, excluding the prediction column.
EXPECTED_ROWS = {
    models.pass_completion_model: f"SELECT event_id, no_outcome AS completed FROM {PASSES_SQL} WHERE event_time >= {TRAIN_CUTOFF_SQL}",
    models.pass_link_prediction: f"""
        WITH starters AS (
            SELECT DISTINCT match_id::VARCHAR AS match_id, team_name AS team, player_name AS name FROM lineups
            WHERE starter
              AND match_id::VARCHAR IN (SELECT match_id FROM {EVENTS} GROUP BY 1 HAVING min(event_time) >= {TRAIN_CUTOFF_SQL}))
        SELECT match_id, team, a.name AS passer, b.name AS recipient,
               EXISTS (FROM {COMPLETED} c
                       WHERE c.match_id = a.match_id AND c.passer = a.name AND c.recipient = b.name) AS linked
        FROM starters a JOIN starters b USING (match_id, team) WHERE a.name <> b.name""",
    models.match_result_model: f"""
        SELECT match_id, home_score > away_score AS home_win
        FROM (FROM match_docs
              QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY source_file DESC, doc_index DESC) = 1)
        WHERE match_id <> 0 AND match_id::VARCHAR IN (SELECT match_id FROM {EVENTS}) AND home_win IS NOT NULL
          AND season.season_name = '2023/2024' AND home_team.home_team_name || away_team.away_team_name IS NOT NULL""",
    models.player_role_model: f"""
        WITH counted AS (SELECT player_id, pitch_role, count(pitch_role) AS n FROM lineups GROUP BY ALL),
        roles AS (SELECT player_id, first(pitch_role ORDER BY n DESC, pitch_role) AS known_role FROM counted GROUP BY 1)
        SELECT * FROM (SELECT player_id FROM {PASSES_SQL} GROUP BY 1 HAVING count(player_id) >= 10)
        LEFT JOIN roles USING (player_id) WHERE known_role IS NULL OR player_id % 7 = 0""",
    models.team_style_clusters: f"""
        SELECT team, avg(no_outcome::INT) AS completed_share,
               avg((nullif(pass.length, 'NaN') >= 35 IS TRUE)::INT) AS long_share,
               avg((nullif(pass.end_xy[1], 'NaN') > start_xy[1] IS TRUE)::INT) AS forward_share,
               avg(((nullif(pass.end_xy[2], 'NaN') NOT BETWEEN 20 AND 60) IS TRUE)::INT) AS wide_share
        FROM {PASSES_SQL} GROUP BY team HAVING count(team) >= 50""",
}
ZONES_SQL = f"""
    SELECT passer, {zone_sql("start_xy", 20)} AS from_zone, {zone_sql("pass.end_xy", 20)} AS to_zone
    FROM {COMPLETED} WHERE from_zone + to_zone IS NOT NULL
    QUALIFY count(passer) OVER (PARTITION BY passer) >= 20"""


def compute_roc_auc(rows):
    labels = np.array([row[-2] for row in rows])
    ranks = pd.Series([row[-1] for row in rows]).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_every_expected_row_has_a_prediction(spark, odd_dir, query):
    rows = to_sorted_tuples(query(spark, odd_dir))
    assert rows
    assert_rows_equal(
        [row[:-1] for row in rows],
        to_sorted_tuples(run_sql(odd_dir, EXPECTED_ROWS[query])),
    )
    assert all(
        0 <= row[-1] <= 1 if isinstance(row[-1], float) else row[-1] is not None
        for row in rows
    )


def test_completion_model_meets_auc_and_calibration_thresholds(spark):
    rows = to_sorted_tuples(models.pass_completion_model(spark, dataset("sf0.01")))
    assert compute_roc_auc(rows) >= 0.68
    assert (
        abs(np.mean([completed - probability for _, completed, probability in rows]))
        <= 0.04
    )


def test_link_prediction_meets_auc_threshold(spark):
    assert (
        compute_roc_auc(
            to_sorted_tuples(models.pass_link_prediction(spark, dataset("sf0.01")))
        )
        >= 0.67
    )


def test_match_result_model_meets_auc_threshold(spark):
    assert (
        compute_roc_auc(
            to_sorted_tuples(models.match_result_model(spark, dataset("sf0.1")))
        )
        >= 0.65
    )


def test_role_model_meets_holdout_accuracy_threshold(spark):
    rows = to_sorted_tuples(models.player_role_model(spark, dataset("sf0.01")))
    assert np.mean([known == predicted for _, known, predicted in rows if known]) >= 0.8


def test_outcomes_after_cutoff_do_not_leak_into_predictions(spark, odd_dir):
    events, lineups = read_tables(spark, odd_dir, "match_events", "lineups")
    cutoff = datetime(2023, 7, 1, tzinfo=UTC)
    failed_pass = F.col("pass").withField(
        "outcome", F.struct(F.lit("Out").alias("name"))
    )
    altered_events = events.withColumn(
        "pass",
        F.when(F.col("event_time") >= cutoff, failed_pass).otherwise(F.col("pass")),
    )
    assert_rows_equal(
        *(
            predict_completion(df, cutoff).drop("completed")
            for df in (events, altered_events)
        )
    )
    assert_rows_equal(
        *(
            predict_links(df, lineups, cutoff).drop("linked")
            for df in (events, altered_events)
        )
    )


def test_salting_large_lineups_does_not_change_predictions(spark, odd_dir, set_limit):
    unsalted_rows = to_sorted_tuples(models.pass_link_prediction(spark, odd_dir))
    set_limit(MAX_GROUP_ROWS, 5)
    assert_rows_equal(models.pass_link_prediction(spark, odd_dir), unsalted_rows)


def test_style_clusters_explain_half_the_variance_and_are_deterministic(spark):
    rows = to_sorted_tuples(models.team_style_clusters(spark, dataset("sf0.1")))
    shares = np.array([row[1:5] for row in rows])
    styles = np.array([row[5] for row in rows])
    z_scores = (shares - shares.mean(0)) / shares.std(0)
    assert set(styles) == {0, 1, 2, 3}
    assert (
        sum(
            z_scores[styles == style].var(0).sum() * np.mean(styles == style)
            for style in range(4)
        )
        <= 4 / 2
    )
    assert_rows_equal(models.team_style_clusters(spark, dataset("sf0.1")), rows)


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_similar_passers_approximate_exact_nearest_neighbours(spark, odd_dir, name):
    data_dir = odd_dir if name == "odd" else dataset(name)
    passes = to_sorted_tuples(run_sql(data_dir, ZONES_SQL))
    index = {
        player: row for row, player in enumerate({player for player, *_ in passes})
    }
    profiles = np.zeros((len(index), 48))
    for player, from_zone, to_zone in passes:
        profiles[index[player], [int(from_zone), 24 + int(to_zone)]] += 1
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    similarities = profiles @ profiles.T
    np.fill_diagonal(similarities, -1)
    fifth_best = np.sort(similarities)[:, -5]

    rows = to_sorted_tuples(models.similar_passers(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (player, rank) for player in index for rank in range(1, 6)
    }
    assert len({(player, neighbour) for player, _, neighbour, _ in rows}) == len(rows)
    assert [row[3] for row in rows] == pytest.approx(
        [similarities[index[row[0]], index[row[2]]] for row in rows]
    )
    assert (
        np.mean(
            [
                similarity >= fifth_best[index[player]] - 0.01
                for player, *_, similarity in rows
            ]
        )
        >= 0.95
    )


def test_finds_neighbours_for_thousands_of_identical_profiles(spark):
    rows = [(f"copy {i}", [1.0, 2.0]) for i in range(5_000)] + [("other", [2.0, 1.0])]
    neighbours = nearest_profiles(
        make_df(spark, "player STRING, profile ARRAY<DOUBLE>", rows)
    )
    assert_rows_equal(
        neighbours.groupBy(F.round("similarity", 6)).count(), [(1.0, 25_000), (0.8, 5)]
    )


def test_summaries_use_template_unless_model_is_provided(spark):
    passes = [
        ("1", "Ana", "Bea", "Red", 5),
        ("1", "Bea", "Cy", "Red", 2),
        ("2", "Dee", "Eli", "Blue", 3),
    ]
    matches = make_df(
        spark, MATCHES_SCHEMA, [(1, "2024-01-01", "Cup", "2024", "Blue", "Red")]
    )
    briefs = build_tactical_briefs(make_df(spark, PASS_COUNTS_SCHEMA, passes), matches)
    texts = [
        "Blue completed 3 passes among 2 players. Play ran through Eli. "
        "The most used link was Dee to Eli, with 3 of the passes.",
        "Red completed 7 passes among 3 players away at Blue in the Cup on 2024-01-01. Play ran through Cy. "
        "The shortest routes most often led over Bea. The most used link was Ana to Bea, with 5 of the passes.",
    ]
    assert_rows_equal(
        generate_summaries(briefs).select("summary", "written_by"),
        [(text, "template") for text in texts],
    )
    model_summaries = generate_summaries(briefs, model=str.upper).select(
        "summary", "written_by"
    )
    assert_rows_equal(
        model_summaries, [(f"{INSTRUCTION}\n{text}".upper(), "model") for text in texts]
    )


def test_chat_model_sends_prompt_and_returns_response(monkeypatch):
    # The prompt and response are synthetic test data.
    def fake_urlopen(request, timeout):
        payload = json.loads(request.data)
        assert (request.full_url, payload["model"], timeout) == (
            "https://model.example/chat",
            "small",
            120,
        )
        response = {
            "choices": [
                {
                    "message": {
                        "content": f" {payload['messages'][0]['content']} Ana did.\n"
                    }
                }
            ]
        }
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        ChatModel("https://model.example/chat", "small")("Who passed?")
        == "Who passed? Ana did."
    )


def test_non_pass_events_do_not_affect_result_predictions(spark):
    events, documents = read_tables(
        spark, dataset("sf0.001"), "match_events", "match_docs"
    )
    is_pass = F.col("type.name").eqNullSafe("Pass")
    is_excluded_team = F.coalesce("team_id", F.lit(0)) % 3 == 0
    filtered_events = events.where(~(is_pass & is_excluded_team))
    all_event_predictions, pass_only_predictions = (
        dict(predict_home_wins(df, documents, "2023/2024").drop("home_win").collect())
        for df in (
            filtered_events,
            filtered_events.withColumn("team", F.when(is_pass, F.col("team"))),
        )
    )
    assert pass_only_predictions and pass_only_predictions == pytest.approx(
        all_event_predictions, abs=1e-6
    )
