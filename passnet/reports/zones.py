"""Passing networks over square pitch zones, and the threat added by moving the ball between zones."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.functions.events import PitchGrid
from passnet.operators.keys import has_null


def build_zone_network(events: DataFrame, zone_side: int = 20) -> DataFrame:
    """Count each team's attempted and completed passes by origin and destination zone.

    ``share`` is the fraction of the team's attempts from the origin zone.
    """
    grid = PitchGrid(zone_side)
    zone_passes = events.filter(event.is_pass()).select(
        event.team(),
        grid.of("start_xy").alias("from_zone"),
        grid.of("pass.end_xy").alias("to_zone"),
        event.has_no_outcome().alias("is_completed"),
    )
    links = (
        zone_passes.dropna()
        .groupBy("team", "from_zone", "to_zone")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("is_completed").alias("completed"),
        )
    )
    outgoing_attempts = F.sum("attempts").over(Window.partitionBy("team", "from_zone"))
    return links.withColumn("share", F.col("attempts") / outgoing_attempts)


def compute_zone_threat(
    events: DataFrame, grid: PitchGrid, horizon: int
) -> list[float]:
    """Compute the probability of a shot within ``horizon`` actions (passes or shots), starting from each zone.

    Models the zones as a Markov chain in which a failed pass ends the move (Rudd, 2011). Only the counts
    per zone pair are collected to the driver, so their size does not depend on the number of events.
    """
    is_shot = F.col("type.name") == "Shot"
    destination_zone = F.when(event.is_completed_pass(), grid.of("pass.end_xy"))
    zone_pair_counts = (
        events.filter((event.is_pass() | is_shot) & event.is_on_pitch("start_xy"))
        .groupBy(grid.of("start_xy"), destination_zone)
        .agg(F.count("*"), F.count_if(is_shot))
    )
    transition_counts = np.zeros((grid.count, grid.count))
    action_counts, shot_counts, threat = np.zeros((3, grid.count))
    for from_zone, to_zone, num_actions, num_shots in zone_pair_counts.collect():
        action_counts[from_zone] += num_actions
        shot_counts[from_zone] += num_shots
        if to_zone is not None:
            transition_counts[from_zone, to_zone] = num_actions
    for _ in range(horizon):
        threat = (shot_counts + transition_counts @ threat) / np.maximum(
            action_counts, 1
        )
    return threat.tolist()


def compute_threat_added(
    events: DataFrame, zone_side: int = 10, horizon: int = 5
) -> DataFrame:
    """Compute the shot probability added by each player's completed ``passes``, in total and per pass.

    Unlike PageRank, which rewards involvement, this separates players who progress the ball into
    dangerous zones from those who recycle possession.
    """
    grid = PitchGrid(zone_side)
    threat = F.lit(np.array(compute_zone_threat(events, grid, horizon)))
    threat_delta = F.get(threat, grid.of("pass.end_xy")) - F.get(
        threat, grid.of("start_xy")
    )
    passes = events.filter(
        event.is_completed_pass()
        & ~has_null(["team.name", "player.name"])
        & threat_delta.isNotNull()
    )
    return passes.groupBy(event.team(), F.col("player.name").alias("player")).agg(
        F.count("*").alias("passes"),
        F.sum(threat_delta).alias("threat_added"),
        F.avg(threat_delta).alias("threat_per_pass"),
    )
