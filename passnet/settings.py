"""Size thresholds that control partitioning and join strategy. They affect query plans, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per key that a single task may sort or join. Larger groups are split.
MAX_GROUP_ROWS = IntSetting("spark.passnet.maxGroupRows", 200_000)

# Maximum size of a network held in memory by a single task. Larger networks are processed with joins.
MAX_NETWORK_BYTES = IntSetting("spark.passnet.maxNetworkBytes", 64 << 20)

# Maximum (source, player) pairs that a join-based search tracks at once. Remaining sources run in later batches.
MAX_SEARCH_PAIRS = IntSetting("spark.passnet.maxSearchPairs", 200_000_000)

# Number of players whose state is packed into one row in a join-based search.
TILE_PLAYERS = IntSetting("spark.passnet.tilePlayers", 1024)

# Maximum size of a key set that is broadcast to filter a table. Larger sets use a shuffle join.
MAX_BROADCAST_BYTES = IntSetting("spark.passnet.maxBroadcastBytes", 32 << 20)

# Target input size per task when the library, rather than a Spark scan, chooses the number of tasks.
TASK_BYTES = IntSetting("spark.passnet.taskBytes", 128 << 20)


def compute_task_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the number of tasks needed to use every core and keep each task's input within ``TASK_BYTES``."""
    return max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // TASK_BYTES.of(spark))
    )
