"""Player embeddings using fast random projection (FastRP; Chen et al., 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.functions.numbers import unit_vector
from passnet.graph.iteration import GraphLoop, receiver_key
from passnet.graph.links import distinct_players, to_undirected
from passnet.scratch import materialize


def player_embeddings(
    links: DataFrame, dimensions: int = 32, hops: int = 3
) -> DataFrame:
    """Compute a unit-length ``embedding`` per player. Players with similar neighbourhoods get similar vectors.

    Each player starts with a random vector seeded by their name. Each hop replaces it with the pass-weighted sum
    of their neighbours' vectors, and the embedding accumulates the normalised vector from each hop.
    """
    loop = GraphLoop(to_undirected(links))
    axes = F.sequence(F.lit(0), F.lit(dimensions - 1))
    random_vector = F.transform(
        axes, lambda axis: F.xxhash64("player", axis) / float(2**63)
    )
    weighted_sum = F.array(
        *(F.expr(f"sum(weight * vector[{axis}])") for axis in range(dimensions))
    ).alias("vector")
    direction = unit_vector(F.col("vector"))
    updated_embedding = F.zip_with("embedding", "vector", lambda a, b: a + b)
    state = distinct_players(loop.links).withColumns(
        {"vector": random_vector, "embedding": F.array_repeat(F.lit(0.0), dimensions)}
    )
    with loop.sending_along(loop.links) as send:
        for _ in range(hops):
            hop_vectors = (
                send(state.drop("embedding"))
                .groupBy(receiver_key())
                .agg(weighted_sum)
                .withColumn("vector", direction)
            )
            state = materialize(
                hop_vectors.join(state.drop("vector"), "player").withColumn(
                    "embedding", updated_embedding
                )
            )
    return loop.result(
        state.select("player", unit_vector(F.col("embedding")).alias("embedding"))
    )
