"""Numeric conversion and comparison helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores equal to this many decimal places are tied; further digits depend on floating-point summation order.
SCORE_PLACES = 9


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign and surrounding spaces; return null for anything else."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def is_finite(number: Column) -> Column:
    return ~F.isnan(number) & (F.abs(number) != float("inf"))


def rounded_score_desc(score: Column | str) -> Column:
    """Sort descending by the rounded score, so floating-point noise doesn't affect the order."""
    return F.round(score, SCORE_PLACES).desc()


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def unit_vector(vector: Column) -> Column:
    """L2-normalise a numeric array. A zero vector is left unchanged."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_squares: F.transform(
            vector,
            lambda x: F.when(sum_squares > 0, x / F.sqrt(sum_squares)).otherwise(0.0),
        ),
    )
