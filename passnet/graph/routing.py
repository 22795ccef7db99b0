"""Route each network to an in-task kernel or a join-based algorithm based on its measured size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.graph.components import component_leaders
from passnet.graph.links import distinct_players, with_endpoint_values
from passnet.graph.packed import (
    Kernel,
    LinkStats,
    run_kernel_with_broadcast,
    run_kernel_in_tasks,
    packed_link_bytes,
)
from passnet.operators.frames import union_all
from passnet.operators.skew import split_groups_by_size
from passnet.scratch import materialize
from passnet.settings import MAX_NETWORK_BYTES, compute_task_count

JoinAlgorithm = Callable[[DataFrame, Sequence[str]], DataFrame]

# Networks above this fraction of the size limit are split into components before being replicated across tasks.
_SPLIT_THRESHOLD_FRACTION = 0.125


def route_by_network_size(
    links: DataFrame,
    by: Sequence[str],
    schema: str,
    kernel: Kernel,
    join_algorithm: JoinAlgorithm,
    per_source: bool = False,
    limit_share: float = 1,
    stored: LinkStats | None = None,
) -> DataFrame:
    """Apply ``kernel`` to networks up to ``limit_share * MAX_NETWORK_BYTES`` and ``join_algorithm`` to the rest.

    Both return the ``by`` columns plus ``schema`` (DDL) and must produce the same result for the same network.
    """
    spark, results = links.sparkSession, []
    max_bytes = int(limit_share * MAX_NETWORK_BYTES.of(spark))
    split = split_groups_by_size(
        links, by, packed_link_bytes(), max_bytes, stored and stored.bytes
    )
    if split.ordinary is not None:
        num_search_tasks = (
            compute_task_count(spark, split.total_size) if per_source else 0
        )
        if per_source and not by:
            results.append(
                run_kernel_with_broadcast(
                    split.ordinary, kernel, schema, num_search_tasks
                )
            )
        else:
            results.append(
                run_kernel_in_tasks(
                    split.ordinary, by, kernel, schema, num_search_tasks
                )
            )
    if split.oversized is not None:
        results.append(join_algorithm(split.oversized, by))
    return union_all(results)


def precompute_components(links: DataFrame, stored: LinkStats) -> DataFrame:
    """Materialize each link's ``component`` for reuse across algorithms, if the graph is large enough to be split."""
    is_small = stored.bytes <= _SPLIT_THRESHOLD_FRACTION * MAX_NETWORK_BYTES.of(
        links.sparkSession
    )
    return links if is_small else materialize(_with_component(links, ()))


def route_by_component_size(
    links: DataFrame,
    schema: str,
    kernel: Kernel,
    join_algorithm: JoinAlgorithm,
    stored: LinkStats | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each small ``component`` of one network and ``join_algorithm`` to the rest combined."""

    def run_on_large_components(
        oversized_links: DataFrame, _: Sequence[str]
    ) -> DataFrame:
        return join_algorithm(oversized_links.drop("component"), ()).withColumn(
            "component", F.lit(None)
        )

    result = route_by_network_size(
        links,
        ["component"],
        schema,
        kernel,
        run_on_large_components,
        limit_share=_SPLIT_THRESHOLD_FRACTION,
        stored=stored,
    )
    return result.drop("component")


def route_all_sources_search(
    links: DataFrame,
    by: Sequence[str],
    schema: str,
    kernel: Kernel,
    join_algorithm: JoinAlgorithm,
    stored: LinkStats | None = None,
) -> DataFrame:
    """Route a search from every player, or only from those on links where ``from_source`` is true.

    The search is quadratic and never leaves a connected component, so all but small networks are first split
    into components, reusing the ``component`` column if the links already have one. A network's sources are
    partitioned across tasks, and each partition emits its own rows.
    """

    def search_by_component(oversized_links: DataFrame, by: Sequence[str]) -> DataFrame:
        component_links, link_stats = (
            (oversized_links, stored)
            if component_cols
            else (_with_component(oversized_links, by), None)
        )
        result = route_by_network_size(
            component_links,
            [*by, "component"],
            schema,
            kernel,
            join_algorithm,
            per_source=True,
            stored=link_stats,
        )
        return result.drop("component")

    if "from_source" not in links.columns:
        links = links.withColumn("from_source", F.lit(True))
    component_cols = ["component"] if "component" in links.columns and not by else []
    projected_links = links.select(
        *by, *component_cols, "src", "dst", "weight", "from_source"
    )
    return route_by_network_size(
        projected_links,
        by,
        schema,
        kernel,
        search_by_component,
        per_source=True,
        limit_share=_SPLIT_THRESHOLD_FRACTION,
        stored=stored,
    )


def with_integer_ids(search: JoinAlgorithm, *player_columns: str) -> JoinAlgorithm:
    """Wrap ``search`` to run on integer player and network ids, then map ``player_columns`` back to the originals.

    A join-based search shuffles billions of player pairs, and integers are far cheaper to shuffle and compare.
    """

    def run(links: DataFrame, by: Sequence[str]) -> DataFrame:
        player_ids = materialize(
            distinct_players(links, by).withColumn(
                "number", F.monotonically_increasing_id()
            )
        )
        # Player ids are unique across networks, so network hash collisions are harmless.
        encoded_links = with_endpoint_values(links, player_ids, "number", by).select(
            F.xxhash64(F.lit(0), *by).alias("_network"),
            F.col("src_number").alias("src"),
            F.col("dst_number").alias("dst"),
            "weight",
            "from_source",
        )
        result = search(encoded_links, ["_network"]).drop("_network")
        for column in player_columns:
            encoded_result = result.drop(*by).withColumnRenamed(column, "number")
            result = encoded_result.join(
                player_ids.withColumnRenamed("player", column), "number"
            ).drop("number")
        return result

    return run


def _with_component(links: DataFrame, by: Sequence[str]) -> DataFrame:
    components = component_leaders(links, by).withColumnsRenamed(
        {"player": "src", "leader": "component"}
    )
    return links.join(components, [*by, "src"])
