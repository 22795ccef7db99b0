"""Sketch-based summaries of the full event feed, whose size does not grow with the number of events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.functions.numbers import is_finite
from passnet.operators.keys import has_null
from passnet.operators.passes import completed_passes
from passnet.scratch import materialize_measured

LINK_SUMMARIES_SCHEMA = "team STRING, event_year INT, passes BIGINT, sketch BINARY"
LINK_SUMMARY_KEY = ("team", "event_year")

# Hash buckets per potentially frequent link. More buckets mean fewer collisions between rare and frequent links.
_COUNTERS_PER_LINK = 32
_MIN_SUPPORT = 1e-6


def build_link_summaries(events: DataFrame, precision: int = 14) -> DataFrame:
    """Count completed passes and build a HyperLogLog ``sketch`` of their links, per team and year."""
    passes = completed_passes(events, "event_time").filter(
        ~has_null(["team", "passer", "recipient", "event_time"])
    )
    hashed_links = passes.select(
        "team",
        event.utc_year("event_time").alias("event_year"),
        F.xxhash64("passer", "recipient").alias("link"),
    )
    return hashed_links.groupBy(*LINK_SUMMARY_KEY).agg(
        F.count("*").alias("passes"),
        F.hll_sketch_agg("link", precision).alias("sketch"),
    )


def merge_link_summaries(
    existing_summaries: DataFrame, incoming_summaries: DataFrame
) -> DataFrame:
    """Merge the link summaries of two batches without rescanning their events."""
    by_team_year = existing_summaries.unionByName(incoming_summaries).groupBy(
        *LINK_SUMMARY_KEY
    )
    return by_team_year.agg(
        F.sum("passes").alias("passes"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_links(summaries: DataFrame) -> DataFrame:
    """Sum passes and estimate distinct ``links`` at each ``grain``: team and year, team, year, and overall."""
    totals = summaries.cube(*LINK_SUMMARY_KEY).agg(
        F.get(
            F.lit(["team_year", "team", "year", "all"]), F.grouping_id().cast("int")
        ).alias("grain"),
        F.sum("passes").alias("passes"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("links"),
    )
    return totals.select("grain", *LINK_SUMMARY_KEY, "passes", "links")


def estimate_pass_length_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of completed pass length for each team, with a relative rank error of 0.001."""
    length = F.col("pass.length")
    pass_lengths = events.filter(event.is_completed_pass() & is_finite(length)).select(
        event.team(), length
    )
    quantiles = F.percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], 1000
    )
    return pass_lengths.groupBy("team").agg(
        F.count("*").alias("passes"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_frequent_links(events: DataFrame, support: float = 0.0005) -> DataFrame:
    """Find links whose share of all completed passes is at least ``support``, with exact counts in ``passes``.

    The first scan counts passes into a fixed number of hash buckets. A frequent link's bucket must also be frequent,
    and at most 1 / support buckets can be, so the second scan counts only links in those buckets (Fang et al., 1998).
    """
    if support < _MIN_SUPPORT:
        raise ValueError(
            f"support must be at least {_MIN_SUPPORT}; count all links instead"
        )
    bucket = F.pmod(
        F.xxhash64("passer", "recipient"), int(_COUNTERS_PER_LINK / support)
    ).alias("counter")
    passes = (
        completed_passes(events)
        .filter(~has_null(["passer", "recipient"]))
        .select("passer", "recipient", bucket)
    )
    bucket_counts, metrics = materialize_measured(
        passes.groupBy("counter").count(), passes=F.sum("count")
    )
    threshold = round(support * (metrics["passes"] or 0), 6)
    frequent_buckets = bucket_counts.filter(F.col("count") >= threshold).select(
        "counter"
    )
    candidates = passes.join(F.broadcast(frequent_buckets), "counter", "left_semi")
    link_counts = candidates.groupBy("passer", "recipient").agg(
        F.count("*").alias("passes")
    )
    return link_counts.filter(F.col("passes") >= threshold)
