"""Player role classification from pass location and style."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.functions.events import PITCH_WIDTH
from passnet.models.completion import pass_geometry
from passnet.models.logistic import linear_predictor
from passnet.operators.ranking import top_n
from passnet.scratch import materialize_measured


def known_roles(lineups: DataFrame) -> DataFrame:
    """Return each player's most frequent lineup role as ``known_role``, breaking ties lexicographically."""
    role_counts = lineups.select(
        "player_id", F.col("pitch_role").alias("known_role")
    ).dropna()
    role_counts = role_counts.groupBy("player_id", "known_role").count()
    return top_n(role_counts, 1, [F.desc("count"), "known_role"], ["player_id"]).select(
        "player_id", "known_role"
    )


def predict_roles(
    events: DataFrame, lineups: DataFrame, is_holdout: Column, min_passes: int = 10
) -> DataFrame:
    """Return ``predicted_role`` for each player with at least ``min_passes`` passes whose role is unknown or held out.

    ``is_holdout`` is a condition on ``player_id``. Those players' known roles are returned but never used for training.
    """
    geometry = pass_geometry(fill=True)
    features = {
        "depth": F.avg(geometry["start_x"]),
        "roaming": F.stddev_pop(geometry["start_x"]),
        "width": F.avg(F.abs(geometry["start_y"] - PITCH_WIDTH / 2)),
        "advance": F.avg(geometry["end_x"] - geometry["start_x"]),
        "length": F.avg(geometry["length"]),
    }
    passers = (
        events.filter(event.is_pass() & F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            F.count("*").alias("passes"),
            *(feature.alias(name) for name, feature in features.items())
        )
        .filter(F.col("passes") >= min_passes)
    )
    is_training = F.col("known_role").isNotNull() & ~is_holdout
    players, metrics = materialize_measured(
        passers.join(known_roles(lineups), "player_id", "left"),
        teachers=F.count_if(is_training),
    )
    if metrics["rows"] == metrics["teachers"]:
        prediction = F.col("known_role")
    elif metrics["teachers"]:
        prediction = _fit_role_classifier(
            players.filter(is_training), [F.col(name) for name in features]
        )
    else:
        raise ValueError("no player with enough passes has a known role to learn from")
    return players.filter(~is_training).select(
        "player_id", "known_role", prediction.alias("predicted_role")
    )


def _fit_role_classifier(train_df: DataFrame, features: list[Column]) -> Column:
    indexer = StringIndexer(
        inputCol="known_role", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    examples = indexer.transform(train_df).withColumn(
        "features", array_to_vector(F.array(*features))
    )
    model = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=50, tol=1e-4
    ).fit(examples)
    class_params = zip(
        indexer.labels,
        model.interceptVector.toArray(),
        model.coefficientMatrix.toArray(),
    )
    role_scores = (
        F.struct(
            linear_predictor(intercept, weights, features).alias("margin"),
            F.lit(role).alias("role"),
        )
        for role, intercept, weights in class_params
    )
    return F.array_max(F.array(*role_scores))["role"]
