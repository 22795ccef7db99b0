"""Queries that train models on the dataset and score its holdout set."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.models import (
    completion,
    link_prediction,
    results,
    roles,
    similarity,
    styles,
    summaries,
)
from passnet.sources.dataset import read_table, read_tables

HELD_OUT_SEASON = "2023/2024"
HELD_OUT_FROM = datetime(2023, 7, 1, tzinfo=UTC)


def pass_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the completion probability of each pass in the held-out season."""
    return completion.predict_completion(
        read_table(spark, data_dir, "match_events"), HELD_OUT_FROM
    )


def pass_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a passing link between each pair of starters in the held-out season."""
    return link_prediction.predict_links(
        *read_tables(spark, data_dir, "match_events", "lineups"), HELD_OUT_FROM
    )


def match_result_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each match in the held-out season from passing features."""
    return results.predict_home_wins(
        *read_tables(spark, data_dir, "match_events", "match_docs"), HELD_OUT_SEASON
    )


def player_role_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict roles for unlabelled players and for a holdout set of one in seven players."""
    return roles.predict_roles(
        *read_tables(spark, data_dir, "match_events", "lineups"),
        F.col("player_id") % 7 == 0
    )


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into four passing styles."""
    return styles.cluster_team_styles(read_table(spark, data_dir, "match_events"))


def similar_passers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by pass origin and destination zones."""
    return similarity.nearest_profiles(
        similarity.zone_profiles(read_table(spark, data_dir, "match_events"))
    )


def tactical_summary(
    spark: SparkSession, data_dir: str, model: Callable[[str], str] | None = None
) -> DataFrame:
    """Generate a passing summary per team and stored match using ``model``, or a template if none is given."""
    briefs = summaries.build_tactical_briefs(
        *read_tables(spark, data_dir, "stored_facts", "stored_matches")
    )
    return summaries.generate_summaries(briefs, model).drop("brief")
