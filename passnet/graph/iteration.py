"""Join-based message passing for graphs of any size.

An algorithm maintains a *state* with one row per ``player``. Each iteration sends the state along the links and
aggregates the incoming messages. Column expressions are built once, outside the loop, because building them costs
as much as running an iteration on a small graph.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.graph.packed import LinkStats
from passnet.operators.frames import empty_frame
from passnet.operators.merge import key_bytes
from passnet.scratch import IterationStateStore, materialize_measured
from passnet.session import derive_session
from passnet.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, MAX_SEARCH_PAIRS

Step = Callable[[DataFrame], DataFrame]

# Minimum row count that justifies the overhead of launching a task.
_MIN_ROWS_PER_TASK = 15_000

# Maximum rows per task, as a multiple of MAX_GROUP_ROWS. For smaller inputs, skew does not justify AQE replanning.
_MAX_TASK_GROUPS = 10


class GraphLoop:
    """Materialized ``links`` for an iterative algorithm, with Spark settings tuned to their row count.

    A loop runs dozens of short stages, so the partition count used for the events does not suit their graph.
    The settings are isolated in a separate session and never affect the caller's other jobs. Set ``per_source``
    when the state has one row per (source, player) pair, which makes it far larger than the links.
    """

    def __init__(
        self,
        links: DataFrame,
        per_source: bool = False,
        stored: LinkStats | None = None,
        settings: Mapping[str, int] | None = None,
    ):
        self._caller = links.sparkSession
        self._per_source = per_source
        if stored and not per_source:
            metrics = {"rows": stored.rows, "senders": 0}
        else:
            sender_count = F.approx_count_distinct("src") if per_source else F.lit(0)
            links, metrics = materialize_measured(links, senders=sender_count)
        self._size = metrics["rows"]
        pair_count = min(metrics["senders"] ** 2, MAX_SEARCH_PAIRS.of(self._caller))
        self.links = _bind_to_session(
            _create_sized_session(
                self._caller, max(self._size, pair_count), settings or {}
            ),
            links,
        )

    def result(self, df: DataFrame) -> DataFrame:
        """Return ``df`` bound to the caller's session."""
        return _bind_to_session(self._caller, df)

    @contextmanager
    def sending_along(
        self, links: DataFrame, by: Sequence[str] = (), kept_by: str | None = None
    ) -> Iterator[Step]:
        """Yield a function that sends state along ``links``, which must derive from this loop's links.

        The function joins each state row to the outgoing links of its ``player``; the destination is ``neighbour``.
        The links are partitioned by player once and cached, so each iteration shuffles only the state. A hub's
        links are salted across several shards, and its state row is replicated to each shard.

        If the state is far larger than the links, set ``kept_by`` to a column to partition it by. The links are
        then broadcast if they fit within ``MAX_BROADCAST_BYTES``, so iterations need no shuffle.
        """
        sender_keys = [*by, "player"]
        links = links.withColumnsRenamed({"src": "player", "dst": "neighbour"})
        if kept_by:
            links, metrics = materialize_measured(
                links, bytes=F.sum(key_bytes(links.columns))
            )
            if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES.of(self._caller):
                # Spark skips the repartition if the state already has this partitioning.
                yield lambda state: state.repartition(kept_by).join(
                    F.broadcast(links), sender_keys
                )
                return
        hubs = self._hubs(links, sender_keys)
        join_keys = sender_keys if hubs is None else [*sender_keys, "_shard"]

        def with_shard(
            df: DataFrame, assign_shard: Callable[[Column], Column]
        ) -> DataFrame:
            if hubs is None:
                return df
            shard = assign_shard(F.coalesce("_shards", F.lit(1)))
            return (
                df.join(hubs, sender_keys, "left")
                .withColumn("_shard", shard)
                .drop("_shards")
            )

        def send(state: DataFrame) -> DataFrame:
            state = with_shard(
                state,
                lambda shard_count: F.explode(F.sequence(F.lit(0), shard_count - 1)),
            )
            stream_side, build_side = (
                (state, partitioned_links)
                if self._per_source
                else (partitioned_links, state)
            )
            messages = stream_side.join(build_side.hint("shuffle_hash"), join_keys)
            return messages if hubs is None else messages.drop("_shard")

        partitioned_links = (
            with_shard(
                links, lambda shard_count: F.pmod(F.xxhash64("neighbour"), shard_count)
            )
            .repartition(*join_keys)
            .persist()
        )
        try:
            yield send
        finally:
            partitioned_links.unpersist()

    def _hubs(self, links: DataFrame, sender_keys: Sequence[str]) -> DataFrame | None:
        """Return senders with too many links for one task, with their ``_shards`` count, or None if there are none."""
        limit = MAX_GROUP_ROWS.of(self._caller)
        if self._size < limit:
            return None
        shard_counts = links.groupBy(*sender_keys).agg(
            F.ceil(F.count("*") / limit).alias("_shards")
        )
        hubs, metrics = materialize_measured(shard_counts.filter(F.col("_shards") > 1))
        return hubs if metrics["rows"] else None


def receiver_key() -> Column:
    """Return the grouping key for aggregating messages into the next state."""
    return F.col("neighbour").alias("player")


def is_self_message() -> Column:
    """Return whether a message was sent along a self-loop."""
    return F.col("player") == F.col("neighbour")


def iterate_until_converged(
    state: DataFrame, step: Step, steps_per_job: int = 4
) -> DataFrame:
    """Repeat ``step`` until no row has ``changed`` set, materializing the state every ``steps_per_job`` steps."""
    changed_count = F.count_if("changed")
    state_store = IterationStateStore()
    while True:
        for _ in range(steps_per_job):
            state = step(state)
        state, metrics = state_store.advance(state, changed=changed_count)
        if not metrics["changed"]:
            return state.drop("changed")


def _create_sized_session(
    spark: SparkSession, row_count: int, overrides: Mapping[str, int]
) -> SparkSession:
    """Derive a session from ``spark`` with shuffle partitions sized for stages of about ``row_count`` rows."""
    # Every iteration generates the same code; these two settings let them share one compiled class.
    settings = {
        "spark.sql.codegen.useIdInClassName": False,
        "spark.sql.artifact.isolation.enabled": False,
    }
    min_partitions = row_count // (_MAX_TASK_GROUPS * MAX_GROUP_ROWS.default) + 1
    preferred_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // _MIN_ROWS_PER_TASK + 1,
    )
    settings["spark.sql.shuffle.partitions"] = max(min_partitions, preferred_partitions)
    settings["spark.sql.adaptive.enabled"] = (
        row_count > _MAX_TASK_GROUPS * MAX_GROUP_ROWS.of(spark)
    )
    settings["spark.sql.adaptive.forceOptimizeSkewedJoin"] = True
    return derive_session(spark, {**settings, **overrides})


def _bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``session``, relying on a union running in the session of its first input."""
    return empty_frame(session, df.schema).union(df)
