"""Sketch-based aggregations over the full event feed."""

from pyspark.sql import DataFrame, SparkSession

from passnet.plans.sketches import add_link_summaries
from passnet.queries.fragments import COMPLETED
from passnet.reports import sketches
from passnet.scratch import new_scratch_path
from passnet.sources.dataset import read_table


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct passing links per team, per year and overall."""
    events = read_table(spark, data_dir, "match_events")
    return sketches.estimate_distinct_links(
        add_link_summaries(events, new_scratch_path(spark, "summaries"), delivery=0)
    )


def approx_pass_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other quantiles of each team's completed pass lengths."""
    return sketches.estimate_pass_length_quantiles(
        read_table(spark, data_dir, "match_events")
    )


def frequent_pass_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that account for at least 0.05% of all completed passes."""
    return sketches.find_frequent_links(read_table(spark, data_dir, "match_events"))


FREQUENT_LINKS_SQL = f"""
    SELECT passer, recipient, count(*) AS passes FROM {COMPLETED} WHERE passer || recipient IS NOT NULL
    GROUP BY passer, recipient QUALIFY count(*) * 2000 >= sum(count(*)) OVER ()"""
