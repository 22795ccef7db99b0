"""Logistic regression that is fitted with MLlib and applied as a plain column expression."""

from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.functions.numbers import is_finite
from passnet.scratch import materialize_measured


def clamp(
    value: Column, low: float, high: float, default: float | None = None
) -> Column:
    """Clamp ``value`` to ``[low, high]``, or return ``default`` if it is null or not finite."""
    return F.when(
        is_finite(value), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    ).otherwise(default)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def linear_predictor(
    intercept: float, weights: Iterable[float], features: Iterable[Column]
) -> Column:
    """Build the column expression for a fitted linear model."""
    return sum(
        (float(weight) * feature for weight, feature in zip(weights, features)),
        F.lit(float(intercept)),
    )


def fit_probability(
    train_df: DataFrame, label: Column, features: Mapping[str, Column], penalty: float
) -> Column:
    """Fit a model on ``features``, which must never be null, and return the probability that ``label`` is true.

    If the training data lacks either class, skip fitting and return the smoothed positive rate.
    """
    feature_cols = (
        feature.cast("double").alias(name) for name, feature in features.items()
    )
    examples, metrics = materialize_measured(
        train_df.select(indicator(label).alias("label"), *feature_cols),
        true=F.sum("label"),
    )
    positive_count = metrics["true"] or 0
    if positive_count in (0, metrics["rows"]):
        return F.lit((positive_count + 1) / (metrics["rows"] + 2))
    vectors = examples.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=penalty, maxIter=50, tol=1e-4).fit(vectors)
    return 1 / (
        1
        + F.exp(
            -linear_predictor(
                model.intercept, model.coefficients.toArray(), features.values()
            )
        )
    )
