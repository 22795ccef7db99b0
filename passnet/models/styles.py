"""K-means clustering of teams by passing style."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.concurrency import run_concurrently
from passnet.functions import events as event
from passnet.functions.events import PITCH_WIDTH
from passnet.functions.numbers import SCORE_PLACES
from passnet.models.logistic import indicator
from passnet.scratch import materialize_measured
from passnet.settings import MAX_GROUP_ROWS

_LONG_PASS_LENGTH = 35
_WING_WIDTH = 20
_KMEANS_RUNS = 4


def cluster_team_styles(
    events: DataFrame, styles: int = 4, min_passes: int = 50
) -> DataFrame:
    """Return each team's four pass-share features and the ``style_id`` of its k-means cluster.

    The features are standardised first, and the lowest-cost model of several runs is used.
    """
    conditions = _pass_conditions()
    shares = (
        events.filter(event.is_pass() & F.col("team.name").isNotNull())
        .groupBy(event.team())
        .agg(
            F.count("*").alias("passes"),
            *(F.avg(indicator(cond)).alias(name) for name, cond in conditions.items())
        )
        .filter(F.col("passes") >= min_passes)
        .drop("passes")
    )
    teams, metrics = materialize_measured(
        shares,
        **{name: F.array(F.avg(name), F.stddev_pop(name)) for name in conditions}
    )
    if not metrics["rows"]:
        return teams.withColumn("style_id", F.lit(0))

    def standardise(name: str) -> Column:
        mean, stddev = (round(value, SCORE_PLACES) for value in metrics[name])
        return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)

    # Initial centroids are sampled by row position, so partition and sort by team to make them deterministic.
    num_partitions = metrics["rows"] // MAX_GROUP_ROWS.default + 1
    sorted_teams = teams.repartition(num_partitions, "team").sortWithinPartitions(
        "team"
    )
    features = sorted_teams.withColumn(
        "features", array_to_vector(F.array(*map(standardise, conditions)))
    )
    fit_tasks = (
        partial(KMeans(k=styles, seed=seed, predictionCol="style_id").fit, features)
        for seed in range(_KMEANS_RUNS)
    )
    best_model = min(
        run_concurrently(events.sparkSession, *fit_tasks),
        key=lambda model: round(model.summary.trainingCost, 6),
    )
    return best_model.transform(features).drop("features")


def _pass_conditions() -> dict[str, Column]:
    """Return the predicate for each feature. NaN is treated as null because Spark orders it above every number."""
    numeric_cols = (
        F.col("pass.length"),
        event.x_coordinate("start_xy"),
        event.x_coordinate("pass.end_xy"),
        event.y_coordinate("pass.end_xy"),
    )
    length, start_x, end_x, end_y = (
        F.nanvl(column, F.lit(None)) for column in numeric_cols
    )
    return {
        "completed_share": event.has_no_outcome(),
        "long_share": length >= _LONG_PASS_LENGTH,
        "forward_share": end_x > start_x,
        "wide_share": ~end_y.between(_WING_WIDTH, PITCH_WIDTH - _WING_WIDTH),
    }
