"""Not-null and uniqueness checks for key columns."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """Raised when rows to be written have a null or duplicate key."""


def has_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in columns))


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key that has a null ('null_key') or else is duplicated ('duplicate_key'), with its ``row_count``."""
    violation = F.when(has_null(key), "null_key").when(
        F.col("row_count") > 1, "duplicate_key"
    )
    key_counts = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    return key_counts.select(*key, violation.alias("violation"), "row_count").filter(
        F.col("violation").isNotNull()
    )


def validate_key(df: DataFrame, key: Sequence[str], table_name: str) -> int:
    """Return the row count, or raise ``KeyViolation`` with the most frequent null or duplicate key.

    Distinct hashes imply distinct keys, so valid data is checked by shuffling only an eight-byte hash per row.
    """
    hash_counts = df.groupBy(
        F.when(~has_null(key), F.xxhash64(*key)).alias("hash")
    ).count()
    observation = Observation()
    possible_violations = hash_counts.observe(
        observation, F.sum("count").alias("rows")
    ).filter(F.isnull("hash") | (F.col("count") > 1))
    if possible_violations.first() is None:
        return observation.get["rows"] or 0
    if (
        top_violation := key_violations(df, key).orderBy(F.desc("row_count")).first()
    ) is not None:
        raise KeyViolation(f"{table_name} cannot take {top_violation.asDict()}")
    return df.count()
