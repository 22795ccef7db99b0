"""Test that skew-safe operators distribute a hot key's rows across tasks."""

import pytest
from pyspark.sql import functions as F

from passnet.operators.skew import with_ordered_window, join_aggregate_skew_safe
from passnet.settings import MAX_GROUP_ROWS

HOT_KEY_ROW_COUNT = 60_000

# Disable broadcast joins and lower the size thresholds so Spark plans this small dataset as it would billions of rows.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MAX_GROUP_ROWS.key: "2000",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and the rest have unique keys."""
    session = spark.newSession()
    for key, value in SKEW_JOIN_SETTINGS.items():
        session.conf.set(key, value)
    return session.range(HOT_KEY_ROW_COUNT, numPartitions=8).selectExpr(
        "id", "id % 2 * id AS key", "sha1(string(id)) AS text"
    )


def get_max_task_share(result_df):
    """Return the largest fraction of the hot key's rows produced by a single task."""
    result_pdf = (
        result_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert len(result_pdf) == HOT_KEY_ROW_COUNT
    return result_pdf[result_pdf["key"] == 0]["task"].value_counts(normalize=True).max()


def test_skew_safe_aggregate_join_splits_hot_key(rows):
    counts_df = rows.groupBy("key").count()
    assert get_max_task_share(rows.join(counts_df, "key")) == 1
    assert get_max_task_share(join_aggregate_skew_safe(rows, counts_df, ["key"])) < 0.5


def test_ordered_window_splits_hot_key(rows):
    windowed_df = with_ordered_window(
        rows, ["key"], ["id"], lambda window: {"before": F.lag("id").over(window)}
    )
    assert get_max_task_share(windowed_df) < 0.5
    assert (
        windowed_df.where(
            "key = 0 AND position = id / 2 + 1 AND before = id - 2"
        ).count()
        == HOT_KEY_ROW_COUNT / 2 - 1
    )
