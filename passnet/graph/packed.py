"""Process networks of bounded size as in-memory arrays within Spark tasks.

A season has many small networks, and join-based iteration would shuffle all of them at every step. Instead,
Spark shuffles each network to a task, which packs a batch of networks into a single sparse graph.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.scratch import materialize_measured
from passnet.workers import map_wide_rows

# Size of a packed link, excluding its two player names.
_LINK_OVERHEAD_BYTES = 48

# For all-sources searches, networks with more links than this are replicated across tasks. Replication has
# its own cost, so the replica count grows with the square root of the network size.
_UNSLICED_LINKS = 500

# Number of (source, link) pairs a task expands at once, chosen to fit in the CPU cache.
_EXPANSION_LIMIT = 400_000


class LinkStats(NamedTuple):
    """Size statistics for materialized links, so algorithms can skip writing and measuring them again."""

    rows: int
    bytes: int


def store_links(links: DataFrame) -> tuple[DataFrame, LinkStats]:
    """Materialize links for reuse across algorithms and return them with their size statistics."""
    stored_links, metrics = materialize_measured(
        links, bytes=F.sum(packed_link_bytes())
    )
    return stored_links, LinkStats(metrics["rows"], metrics["bytes"] or 0)


def packed_link_bytes() -> Column:
    """Return the size in bytes of a link in a packed network."""
    return F.octet_length("src") + F.octet_length("dst") + _LINK_OVERHEAD_BYTES


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges, returning each element's range index and value."""
    lengths = stops - starts
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (stops - np.cumsum(lengths))[range_idx],
    )


def _label_components(
    src: np.ndarray, dst: np.ndarray, vertex_count: int
) -> np.ndarray:
    """Label each vertex with the smallest vertex id in its connected component."""
    labels = np.arange(vertex_count, dtype=src.dtype)
    while ((src_labels := labels[src]) != (dst_labels := labels[dst])).any():
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _dense_rank(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them. Only distinct values are copied."""
    distinct = pc.unique(values).sort()
    return distinct, pc.index_in(values, distinct).to_numpy()


def _assign_vertex_ids(
    networks: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Assign vertex ids ordered by network, component and name, given each network's links.

    Returns the endpoint ids of all links, followed by the network, component and name of each vertex.
    """
    links = networks.flatten()
    names, endpoints = _dense_rank(
        pa.chunked_array([links.field("src"), links.field("dst")])
    )
    key_offsets = np.repeat(
        np.arange(len(networks)) * len(names), networks.value_lengths()
    )
    player_keys, endpoints = _dense_rank(
        pa.chunked_array(
            [key_offsets + endpoint for endpoint in endpoints.reshape(2, -1)]
        )
    )
    component = _label_components(*endpoints.reshape(2, -1), len(player_keys))
    order = np.argsort(component, kind="stable")
    network_idx, name_idx = np.divmod(player_keys.to_numpy()[order], len(names))
    return (
        np.argsort(order).astype(np.int32)[endpoints].reshape(2, -1),
        network_idx,
        component[order],
        names.take(name_idx),
    )


class PackedNetworks:
    """A batch of networks stored as one graph with integer vertex ids and links sorted by (src, dst).

    Each connected component has contiguous vertex ids, so the work for one source is confined to that range.
    """

    def __init__(self, batch: pa.RecordBatch):
        self._keys = {
            name: batch[name] for name in batch.schema.names if not name.startswith("_")
        }
        links = batch["_links"].flatten()
        (src, dst), self._network, component, self.names = _assign_vertex_ids(
            batch["_links"]
        )
        order = np.lexsort((dst, src))

        self.size = len(component)
        self.src = src[order].astype(np.int64)
        self.dst = dst[order].astype(np.int64)
        self.weight = links.field("weight").to_numpy()[order]
        self.component_start = np.searchsorted(component, component)
        self._component_stop = np.searchsorted(component, component, "right")
        self._first_link = np.searchsorted(self.src, np.arange(self.size + 1))

        all_sources = np.unique(
            src[links.field("from_source").to_numpy(zero_copy_only=False)]
        ).astype(np.int64)
        source_networks = self._network[all_sources]
        slice_idx, slice_count = (
            batch[name].to_numpy()[source_networks] for name in ("_slice", "_slices")
        )
        self._sources = all_sources[
            (
                np.arange(len(all_sources))
                - np.searchsorted(source_networks, source_networks)
            )
            % slice_count
            == slice_idx
        ]

    @classmethod
    def searched_from(
        cls, links: pa.StructArray, sources: pa.Array
    ) -> "PackedNetworks":
        """Build a single network, using the players named in ``sources`` as this task's search sources."""
        columns = {
            "_links": pa.ListArray.from_arrays([0, len(links)], links),
            "_slice": [0],
            "_slices": [1],
        }
        graph = cls(pa.record_batch(columns))
        graph._sources = np.flatnonzero(pc.is_in(graph.names, sources))
        return graph

    def source_chunks(self) -> list[np.ndarray]:
        """Split this task's sources into chunks small enough to search together in memory."""
        starts, stops = self._component_links(self._sources)
        cumulative_links = np.cumsum(stops - starts)
        chunks = np.split(
            self._sources,
            np.flatnonzero(np.diff(cumulative_links // _EXPANSION_LIMIT)) + 1,
        )
        return [chunk for chunk in chunks if len(chunk)]

    def cells(self, sources: np.ndarray) -> tuple[np.ndarray, int]:
        """Index each (source, vertex in its component) pair, or cell, as ``offsets[source index] + vertex``.

        Returns ``offsets`` and the total cell count.
        """
        cumulative_sizes = np.cumsum(
            self._component_stop[sources] - self.component_start[sources]
        )
        return cumulative_sizes - self._component_stop[sources], int(
            cumulative_sizes[-1]
        )

    def links_from(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (input index, link index) arrays for the outgoing links of each vertex."""
        return expand_ranges(self._first_link[vertices], self._first_link[vertices + 1])

    def links_around(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (input index, link index) arrays for all links in each vertex's component."""
        return expand_ranges(*self._component_links(vertices))

    def vertices_around(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (input index, vertex id) arrays for all vertices in each vertex's component, in ``cells`` order."""
        return expand_ranges(
            self.component_start[vertices], self._component_stop[vertices]
        )

    def rows(
        self, vertices: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build a result batch with each vertex's network keys followed by ``columns``."""
        keys = {
            name: values.take(self._network[vertices])
            for name, values in self._keys.items()
        }
        return pa.RecordBatch.from_pydict({**keys, **columns})

    def player_rows(self, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        """Build a result batch with one row per vertex."""
        return self.rows(np.arange(self.size), player=self.names, **columns)

    def _component_links(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._first_link[self.component_start[vertices]],
            self._first_link[self._component_stop[vertices]],
        )


Kernel = Callable[[PackedNetworks], Iterator[pa.RecordBatch]]


def run_kernel_in_tasks(
    links: DataFrame,
    by: Sequence[str],
    kernel: Kernel,
    schema: str,
    search_tasks: int = 0,
) -> DataFrame:
    """Run ``kernel``, which yields the ``by`` and ``schema`` (DDL) columns, on networks already checked for size.

    All-sources searches are distributed over ``search_tasks`` tasks: larger networks are
    replicated to several tasks, each of which processes a slice of the sources.
    """
    slice_count = F.least(
        F.ceil(F.sqrt(F.size("_links") / _UNSLICED_LINKS)), F.lit(max(search_tasks, 1))
    )
    packed = (
        links.groupBy(*by)
        .agg(F.collect_list(_packed_link(links)).alias("_links"))
        .filter(F.size("_links") > 0)
        .withColumn("_slices", slice_count)
        .withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))
    )
    if search_tasks:
        # Assign a network's slices to consecutive partitions so no task gets two slices of an expensive network.
        partition_id = F.pmod(F.hash("_slices", *by) + F.col("_slice"), search_tasks)
        packed = packed.repartitionById(search_tasks, partition_id.cast("int"))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernel(PackedNetworks(batch))

    key_fields = (
        f"`{name}` {links.schema[name].dataType.simpleString()}" for name in by
    )
    return map_wide_rows(packed, process_batches, ", ".join([*key_fields, schema]))


def run_kernel_with_broadcast(
    links: DataFrame, kernel: Kernel, schema: str, task_count: int
) -> DataFrame:
    """Run an all-sources search on a single materialized network already checked for size.

    The search state is far larger than the links, so the links are broadcast and the sources are
    partitioned across ``task_count`` tasks, keeping each source's state local to its task.
    """
    broadcast_links = links.sparkSession.sparkContext.broadcast(
        links.select(_packed_link(links)).toArrow()[0].combine_chunks()
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernel(
                PackedNetworks.searched_from(broadcast_links.value, batch["src"])
            )

    return map_wide_rows(
        links.filter("from_source")
        .select("src")
        .repartition(task_count, "src")
        .distinct(),
        process_batches,
        schema,
    )


def _packed_link(links: DataFrame) -> Column:
    from_source = (
        F.col("from_source") if "from_source" in links.columns else F.lit(True)
    )
    return F.struct(
        "src",
        "dst",
        F.col("weight").cast("double").alias("weight"),
        from_source.alias("from_source"),
    )
