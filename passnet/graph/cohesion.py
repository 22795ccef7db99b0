"""Triangle counting and k-core decomposition. A player's ``partners`` are their neighbours in the undirected graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passnet.graph.iteration import (
    GraphLoop,
    is_self_message,
    receiver_key,
    iterate_until_converged,
)
from passnet.graph.links import (
    with_reverse_links,
    is_self_loop,
    unordered_pairs,
    with_endpoint_values,
    with_self_loops,
)
from passnet.scratch import materialize


def triangles(links: DataFrame) -> DataFrame:
    """Compute each player's degree (``partners``), number of ``triangles`` and local ``clustering`` coefficient.

    Edges are oriented towards the higher-degree endpoint. This bounds every adjacency list by sqrt(2m) for
    m edges, so hubs are no more expensive than other players (Schank and Wagner, 2005).
    """
    pairs = materialize(unordered_pairs(links))
    degrees = materialize(_count_partners(pairs))
    pairs_with_degrees = with_endpoint_values(
        pairs.filter(~is_self_loop()), degrees, "partners"
    )
    is_degree_ordered = F.col("src_partners") <= F.col("dst_partners")
    endpoints = F.when(is_degree_ordered, F.array("src", "dst")).otherwise(
        F.array("dst", "src")
    )
    adjacency = materialize(
        pairs_with_degrees.groupBy(endpoints[0].alias("first")).agg(
            F.collect_list(endpoints[1]).alias("busier")
        )
    )

    edge_neighbours = adjacency.withColumn("second", F.explode("busier")).join(
        adjacency.toDF("second", "busiest"), "second"
    )
    triangles_df = edge_neighbours.select(
        "first",
        "second",
        F.explode(F.array_intersect("busier", "busiest")).alias("third"),
    )
    triangle_vertices = triangles_df.select(
        F.explode(F.array("first", "second", "third")).alias("player")
    )
    triangle_counts = triangle_vertices.groupBy("player").agg(
        F.count("*").alias("triangles")
    )

    max_triangles = F.col("partners") * (F.col("partners") - 1) / 2
    metrics = degrees.join(triangle_counts, "player", "left").withColumn(
        "clustering", F.try_divide("triangles", max_triangles)
    )
    return metrics.fillna(0, ["triangles", "clustering"])


def core_numbers(links: DataFrame) -> DataFrame:
    """Compute each player's ``core_number``: the largest k such that they belong to a subgraph of minimum degree k.

    Estimates start at the degree and are lowered to the h-index of the neighbours' estimates until convergence
    (Montresor, De Pellegrini and Miorandi, 2013). Neighbours are counted per estimate, never collected into a list.
    """
    loop = GraphLoop(unordered_pairs(links))
    undirected_links = with_reverse_links(
        loop.links.filter(~is_self_loop())
    ).unionByName(loop.links.filter(is_self_loop()))

    histogram_keys = [receiver_key(), "core"]
    histogram_aggs = [
        F.count_if(~is_self_message()).alias("partners"),
        F.bool_or(is_self_message()).alias("own"),
    ]
    cumulative_count = F.sum("partners").over(
        Window.partitionBy("player").orderBy(F.desc("core"))
    )
    new_core = F.max(F.least("core", "at_least"))
    previous_core = F.max(F.when(F.col("own"), F.col("core")))
    update_aggs = [new_core.alias("core"), (new_core < previous_core).alias("changed")]

    with loop.sending_along(with_self_loops(undirected_links)) as send_messages:

        def update_cores(state: DataFrame) -> DataFrame:
            histogram = (
                send_messages(state).groupBy(*histogram_keys).agg(*histogram_aggs)
            )
            return (
                histogram.withColumn("at_least", cumulative_count)
                .groupBy("player")
                .agg(*update_aggs)
            )

        cores = iterate_until_converged(
            _count_partners(loop.links).withColumnRenamed("partners", "core"),
            update_cores,
        )
    return loop.result(
        cores.select("player", F.col("core").cast("int").alias("core_number"))
    )


def _count_partners(pairs: DataFrame) -> DataFrame:
    return (
        with_reverse_links(pairs)
        .groupBy(F.col("src").alias("player"))
        .agg(F.count_if(~is_self_loop()).alias("partners"))
    )
