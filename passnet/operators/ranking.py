"""Top rows per group. Each task reduces its rows before the shuffle, so no task receives a whole skewed group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in key]
    max_rows = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return max_rows.select(*key, "_row.*").select(*df.columns)


def top_n(
    df: DataFrame, count: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, overall or per ``by`` group, with a 1-based ``place``."""
    if not by:
        # Limit first so that the unpartitioned window below only processes a few rows.
        df = df.orderBy(*order_by).limit(count)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)
