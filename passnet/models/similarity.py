"""Player similarity based on the pitch zones where passes start and end."""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.functions.events import PitchGrid
from passnet.functions.numbers import unit_vector
from passnet.operators.frames import empty_frame
from passnet.operators.ranking import top_n
from passnet.scratch import materialize, materialize_measured

_ZONES = PitchGrid(side=20)

# Large cells are split into blocks of this many players, limiting a task to one block pair of comparisons at a time.
_PLAYERS_PER_BLOCK = 2_000


def zone_profiles(events: DataFrame, min_passes: int = 20) -> DataFrame:
    """Build a ``profile`` of start and end zone counts for each ``player`` with enough completed on-pitch passes."""
    is_on_pitch = event.is_on_pitch("start_xy") & event.is_on_pitch("pass.end_xy")
    axes = F.array(_ZONES.of("start_xy"), _ZONES.count + _ZONES.of("pass.end_xy"))
    touches = events.where(
        event.is_completed_pass() & F.col("player.name").isNotNull() & is_on_pitch
    ).select(F.col("player.name").alias("player"), F.explode(axes).alias("axis"))
    counts_by_player = touches.groupBy("player", "axis").count().groupBy("player")
    players = counts_by_player.agg(
        F.map_from_entries(F.collect_list(F.struct("axis", "count"))).alias("counts"),
        F.sum("count").alias("touches"),
    )
    all_axes = F.sequence(F.lit(0), F.lit(2 * _ZONES.count - 1))
    profile = F.transform(
        all_axes, lambda axis: F.coalesce(F.try_element_at("counts", axis), F.lit(0.0))
    )
    return players.where(F.col("touches") >= 2 * min_passes).select(
        "player", profile.alias("profile")
    )


def nearest_profiles(
    profiles: DataFrame, count: int = 5, probes: int = 12
) -> DataFrame:
    """Find each player's ``count`` approximate nearest neighbours, with their exact cosine ``similarity``.

    Players are clustered into about sqrt(n) cells, and each is compared with the members of the ``probes``
    nearest cells. More probes improve recall; probing every cell gives an exact search.
    The cell centroids are sent to every task: 40 MB for ten billion players.
    """
    players, metrics = materialize_measured(
        profiles.withColumn("profile", unit_vector(F.col("profile")))
    )
    if not metrics["rows"]:
        return empty_frame(
            profiles.sparkSession,
            "player STRING, place INT, neighbour STRING, similarity DOUBLE",
        )

    # Keep at most count + 1 players per identical profile, which is enough to answer any query.
    indexed_players = top_n(players, count + 1, ["player"], ["profile"]).drop("place")
    cell_count = math.isqrt(metrics["rows"])
    seeds = (
        players.select("profile")
        .distinct()
        .orderBy(F.xxhash64("profile"))
        .limit(cell_count)
        .collect()
    )
    nearest_seed = _nearest_cells(
        {cell: seed.profile for cell, seed in enumerate(seeds)}, 1
    )[0]
    members = materialize(indexed_players.withColumn("cell", nearest_seed))
    centroid = F.array(
        *(F.expr(f"avg(profile[{axis}])") for axis in range(len(seeds[0].profile)))
    )
    centroids = dict(members.groupBy("cell").agg(centroid).collect())
    # No cell is empty, so count + 1 cells contain at least count other players.
    searches = materialize(
        players.withColumn(
            "cell", F.explode(_nearest_cells(centroids, max(probes, count + 1)))
        )
    )

    block_counts = _block_counts(searches, "search").join(
        _block_counts(members, "member"), "cell"
    )
    block_key = ["cell", "search_block", "member_block"]
    candidates = (
        _assign_and_replicate_blocks(
            searches, block_counts, own="search", other="member"
        )
        .groupBy(*block_key)
        .cogroup(
            _assign_and_replicate_blocks(
                members, block_counts, own="member", other="search"
            ).groupBy(*block_key)
        )
        .applyInPandas(
            partial(_top_k_in_block, count),
            "player STRING, neighbour STRING, similarity DOUBLE",
        )
    )
    neighbours = candidates.where(F.col("player") != F.col("neighbour"))
    top_neighbours = top_n(
        neighbours, count, [F.desc("similarity"), "neighbour"], ["player"]
    )
    return top_neighbours.select("player", "place", "neighbour", "similarity")


def _nearest_cells(centroids: dict[int, list[float]], count: int) -> Column:
    cells = np.array(sorted(centroids), np.int32)
    centroid_matrix = np.array([centroids[cell] for cell in cells]).T
    centroid_matrix /= np.linalg.norm(centroid_matrix, axis=0)
    batch_size = _PLAYERS_PER_BLOCK**2 // len(cells) + 1

    @F.pandas_udf("array<int>")
    def find_nearest_cells(profiles: pd.Series) -> pd.Series:
        results = []
        for start in range(0, len(profiles), batch_size):
            similarity = (
                np.stack(profiles[start : start + batch_size]) @ centroid_matrix
            )
            results.extend(cells[_top_k_indices(similarity, count)])
        return pd.Series(results)

    return find_nearest_cells("profile")


def _top_k_indices(similarity: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the ``count`` largest values in each row."""
    count = min(count, similarity.shape[1])
    return np.argpartition(similarity, -count, axis=1)[:, -count:]


def _block_counts(df: DataFrame, side: str) -> DataFrame:
    return df.groupBy("cell").agg(
        F.ceil(F.count("*") / _PLAYERS_PER_BLOCK).alias(f"{side}_blocks")
    )


def _assign_and_replicate_blocks(
    df: DataFrame, block_counts: DataFrame, own: str, other: str
) -> DataFrame:
    """Hash each row to a block on its own side, and replicate it for every block of the other side in its cell."""
    return df.join(block_counts, "cell").select(
        *df.columns,
        F.pmod(F.xxhash64("player"), F.col(f"{own}_blocks")).alias(f"{own}_block"),
        F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(
            f"{other}_block"
        ),
    )


def _top_k_in_block(
    count: int, searches: pd.DataFrame, members: pd.DataFrame
) -> pd.DataFrame:
    if searches.empty or members.empty:
        return pd.DataFrame()
    similarity = np.stack(searches["profile"]) @ np.stack(members["profile"]).T
    top_indices = _top_k_indices(similarity, count + 1)
    return pd.DataFrame(
        {
            "player": searches["player"].to_numpy().repeat(top_indices.shape[1]),
            "neighbour": members["player"].to_numpy()[top_indices].ravel(),
            "similarity": np.take_along_axis(similarity, top_indices, axis=1)
            .ravel()
            .clip(max=1),
        }
    )
