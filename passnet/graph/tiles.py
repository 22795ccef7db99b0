"""Multi-source breadth-first search for networks that are too large for one task.

Each BFS level is the product of two sparse matrices, the frontier and the links (Buluç and Gilbert, 2011).
Both are split into partitions of bounded size, each packed into one row. Spark joins matching partitions and groups
the products by destination, so one shuffled row carries thousands of pairs and no task ever holds a whole network.

Players have integer ids, and consecutive ids form a *tile*. Each source is assigned a *slot*, and consecutive slots
form a *block*. A *cell* is the index of a (player, source) pair within its tile and block.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.graph.iteration import GraphLoop, Step
from passnet.graph.links import is_self_loop, reverse_links
from passnet.graph.packed import expand_ranges
from passnet.graph.search import source_batches
from passnet.operators.frames import union_all
from passnet.operators.skew import join_aggregate_skew_safe
from passnet.scratch import materialize, materialize_measured
from passnet.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, TILE_PLAYERS
from passnet.workers import Batches, limit_arrow_batch_size, map_wide_rows

# Target chunk size for a tile's outgoing links. This times the sources per block bounds the size of a product.
_LINKS_PER_CHUNK = 8_192
_SOURCES_PER_BLOCK = 256

_LINK_BYTES, _PIECE_BYTES = 24, 128

# A single row can hold megabytes, so buffer only a few at a time.
_WIDE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
    "spark.sql.parquet.columnarReaderBatchSize": 16,
    "parquet.page.size.row.check.min": 16,
    "parquet.page.size.row.check.max": 16,
}

_PARTITION_KEY = ["block", "tile"]
_MESSAGE_SCHEMA = "block BIGINT, tile BIGINT, cell BINARY, log_paths BINARY"


class _TileShape(NamedTuple):
    players: int
    sources: int

    @property
    def cells(self) -> int:
        return self.players * self.sources


class TiledSearch:
    """Tiled breadth-first search over links with integer ids, weighted by their number of parallel edges."""

    def __init__(self, links: DataFrame, by: Sequence[str]):
        self.loop = GraphLoop(links, per_source=True, settings=_WIDE_ROW_SETTINGS)
        self._by = by
        players_per_tile = TILE_PLAYERS.of(links.sparkSession)
        self._shape = _TileShape(
            players_per_tile, min(players_per_tile, _SOURCES_PER_BLOCK)
        )

    def batches(self) -> Iterator[DataFrame]:
        """Yield every ``source`` with its ``slot``, in batches that are searched together."""
        for sources in source_batches(self.loop.links, self._by):
            yield materialize(
                sources.select("source", F.monotonically_increasing_id().alias("slot"))
            )

    def levels(self, sources: DataFrame) -> list[DataFrame]:
        """Return the frontier cells and their ``log_paths`` at each distance, starting from 0.

        The ``seen`` bitmap of visited cells is carried forward, so each level reads only the previous one.
        """
        initial_messages = sources.mapInArrow(
            partial(_starts, self._shape), _MESSAGE_SCHEMA
        )
        messages = initial_messages.withColumn("seen", F.lit(None).cast("binary"))
        compute_frontier = partial(_compute_frontier, self._shape)
        levels = []
        while True:
            frontier = _reduce_by_partition(
                messages, compute_frontier, f"{_MESSAGE_SCHEMA}, seen BINARY"
            )
            level, metrics = materialize_measured(
                frontier, active=F.count_if(_is_active())
            )
            if not metrics["active"]:
                return levels or [level.drop("seen")]
            levels.append(level.drop("seen"))
            messages = self._send(levels[-1]).unionByName(
                level.select(*_PARTITION_KEY, "seen"), allowMissingColumns=True
            )

    def with_dependencies(
        self, levels: Sequence[DataFrame], credit: Callable[[int], float]
    ) -> list[DataFrame]:
        """Accumulate dependencies over ``levels`` in reverse order.

        Each target's ``credit``, a function of its distance, is split among the shortest paths to it. Adds
        ``dependency``, the credit passing through a cell, and ``offer``, the log of the credit that the cell
        propagates back per incoming path.
        """
        schema = f"{_MESSAGE_SCHEMA}, dependency BINARY, offer BINARY"
        results = []
        for hops in reversed(range(len(levels))):
            rows = levels[hops].withColumn("is_own", F.lit(True))
            if results:
                offers = results[-1].select(
                    *_PARTITION_KEY, "cell", F.col("offer").alias("log_paths")
                )
                rows = rows.unionByName(
                    self._send_back(offers).withColumn("is_own", F.lit(False))
                )
            accumulate = partial(
                _accumulate_dependencies, self._shape, credit(max(hops, 1))
            )
            results.append(materialize(_reduce_by_partition(rows, accumulate, schema)))
        return results[::-1]

    def pairs(self, levels: Sequence[DataFrame], *values: str) -> DataFrame:
        """Explode ``levels`` into one row per cell with the source's ``slot``, ``player``, ``hops`` and ``values``."""
        all_levels = union_all(
            level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)
        )
        schema = ", ".join(
            [
                "slot BIGINT, player BIGINT, hops INT",
                *(f"{name} DOUBLE" for name in values),
            ]
        )
        num_partitions = int(
            all_levels.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        packed = all_levels.select(*_PARTITION_KEY, "hops", "cell", *values).coalesce(
            num_partitions
        )
        return map_wide_rows(packed, partial(_pairs, self._shape, values), schema)

    @cached_property
    def _send(self) -> Step:
        return self._sending_along(self.loop.links)

    @cached_property
    def _send_back(self) -> Step:
        return self._sending_along(reverse_links(self.loop.links))

    def _sending_along(self, links: DataFrame) -> Step:
        """Build the step that sends messages along ``links``.

        Link chunks are broadcast if small. Otherwise they are joined on the chunk key to spread hubs across tasks.
        """
        spark = links.sparkSession
        players_per_tile = self._shape.players
        tiled_links = links.filter(~is_self_loop()).withColumn(
            "tile", F.call_function("div", F.col("src"), F.lit(players_per_tile))
        )
        num_chunks = F.ceil(
            F.count("*") / min(_LINKS_PER_CHUNK, MAX_GROUP_ROWS.of(spark))
        ).alias("pieces")
        link_struct = F.struct(
            (F.col("src") % players_per_tile).alias("src"),
            "dst",
            F.log("weight").alias("log_weight"),
        )
        packed = (
            join_aggregate_skew_safe(
                tiled_links, tiled_links.groupBy("tile").agg(num_chunks), ["tile"]
            )
            .groupBy("tile", F.pmod(F.xxhash64("dst"), F.col("pieces")).alias("piece"))
            .agg(F.collect_list(link_struct).alias("links"))
            .select("tile", "piece", "links.src", "links.dst", "links.log_weight")
        )
        link_chunks, metrics = materialize_measured(
            packed, bytes=F.sum(F.size("src") * _LINK_BYTES + _PIECE_BYTES)
        )
        can_broadcast = (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES.of(spark)

        def send_messages(state: DataFrame) -> DataFrame:
            active = state.filter(_is_active())
            if can_broadcast:
                joined = active.join(F.broadcast(link_chunks), "tile")
            else:
                replicated = active.join(
                    link_chunks.select("tile", "piece").hint("shuffle_hash"), "tile"
                )
                joined = replicated.join(link_chunks.hint("merge"), ["tile", "piece"])
            return map_wide_rows(
                joined, partial(_compute_messages, self._shape), _MESSAGE_SCHEMA
            )

        return send_messages


def _reduce_by_partition(
    rows: DataFrame, reduce_fn: Callable[[Batches], dict[str, np.ndarray]], schema: str
) -> DataFrame:
    """Reduce to one row per (block, tile). Fan-in is unbounded, so ``reduce_fn`` receives rows in small batches."""

    def reduce_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        key_columns = {
            name: pa.repeat(value, 1) for name, value in zip(_PARTITION_KEY, key)
        }
        packed_columns = {
            name: _pack_binary(values, [0, len(values)])
            for name, values in reduce_fn(batches).items()
        }
        yield pa.record_batch(key_columns | packed_columns)

    limit_arrow_batch_size(rows.sparkSession)
    return rows.groupBy(*_PARTITION_KEY).applyInArrow(reduce_group, schema)


def _is_active() -> Column:
    return F.octet_length("cell") > 0


def _starts(
    shape: _TileShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the initial messages: a single path from each source to itself."""
    for batch in batches:
        block, source = np.divmod(batch["slot"].to_numpy(), shape.sources)
        tile, player = np.divmod(batch["source"].to_numpy(), shape.players)
        cell = (player * shape.sources + source).astype(np.int32)
        offsets = range(len(batch) + 1)
        packed_columns = {
            "cell": _pack_binary(cell, offsets),
            "log_paths": _pack_binary(np.zeros(len(batch)), offsets),
        }
        yield pa.record_batch({"block": block, "tile": tile, **packed_columns})


def _compute_messages(
    shape: _TileShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each state partition's messages along a link chunk, summed by destination. Cells must be sorted."""
    for row in _iter_rows(batches):
        cell, log_paths = _entries(row)
        src, dst, log_weight = (
            row[name].flatten().to_numpy() for name in ("src", "dst", "log_weight")
        )
        player_offsets = np.searchsorted(
            cell, np.arange(shape.players + 1, dtype=cell.dtype) * shape.sources
        )
        link_indices, entry_indices = expand_ranges(
            player_offsets[src], player_offsets[src + 1]
        )
        receivers, receiver_indices = np.unique(dst, return_inverse=True)
        heads = (receiver_indices * shape.sources)[link_indices] + (
            cell % shape.sources
        )[entry_indices]
        heads, log_sums = _logsumexp_by_key(
            heads,
            log_paths[entry_indices] + log_weight[link_indices],
            len(receivers) * shape.sources,
        )
        tile, player = np.divmod(receivers, shape.players)
        tiles, tile_starts = np.unique(tile, return_index=True)
        offsets = np.searchsorted(
            heads, np.append(tile_starts, len(receivers)) * shape.sources
        )
        dst_cells = (
            player[heads // shape.sources] * shape.sources + heads % shape.sources
        ).astype(np.int32)
        packed_columns = {
            "cell": _pack_binary(dst_cells, offsets),
            "log_paths": _pack_binary(log_sums, offsets),
        }
        messages = pa.record_batch(
            {
                "block": pa.repeat(row["block"][0], len(tiles)),
                "tile": tiles,
                **packed_columns,
            }
        )
        yield messages.filter(np.diff(offsets) > 0)


def _compute_frontier(shape: _TileShape, batches: Batches) -> dict[str, np.ndarray]:
    log_paths = np.full(shape.cells, -np.inf)
    seen = np.zeros(shape.cells, bool)
    for batch in batches:
        np.logaddexp.at(log_paths, *_entries(batch))
        for bitmap in batch["seen"].drop_null().to_pylist():
            seen |= np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=shape.cells
            ).view(bool)
    cell = np.flatnonzero((log_paths > -np.inf) & ~seen)
    seen[cell] = True
    return {
        "cell": cell.astype(np.int32),
        "log_paths": log_paths[cell],
        "seen": np.packbits(seen),
    }


def _accumulate_dependencies(
    shape: _TileShape, credit: float, batches: Batches
) -> dict[str, np.ndarray]:
    self_messages = []
    incoming_log_credit = np.full(shape.cells, -np.inf)
    for batch in batches:
        self_messages.append(batch.filter(batch["is_own"]))
        np.logaddexp.at(
            incoming_log_credit, *_entries(batch.filter(pc.invert(batch["is_own"])))
        )
    cell, log_paths = _entries(pa.Table.from_batches(self_messages))
    dependency = np.exp(log_paths + incoming_log_credit[cell])
    outgoing_log_credit = np.log(credit + dependency) - log_paths
    return {
        "cell": cell,
        "log_paths": log_paths,
        "dependency": dependency,
        "offer": outgoing_log_credit,
    }


def _pairs(
    shape: _TileShape, values: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        player, source = np.divmod(
            _unpack_binary(row["cell"], np.int32).astype(np.int64), shape.sources
        )
        key_columns = {
            "slot": row["block"][0].as_py() * shape.sources + source,
            "player": row["tile"][0].as_py() * shape.players + player,
            "hops": pa.repeat(row["hops"][0], len(player)),
        }
        yield pa.record_batch(
            {
                **key_columns,
                **{name: _unpack_binary(row[name], np.float64) for name in values},
            }
        )


def _logsumexp_by_key(
    keys: np.ndarray, log_values: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and the log-sum-exp of each key's values. Keys must be below ``size``."""
    max_by_key = np.full(size, -np.inf)
    np.maximum.at(max_by_key, keys, log_values)
    sums = np.bincount(keys, np.exp(log_values - max_by_key[keys]))
    distinct_keys = np.flatnonzero(sums)
    return distinct_keys, max_by_key[distinct_keys] + np.log(sums[distinct_keys])


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _entries(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_binary(rows["cell"], np.int32), _unpack_binary(
        rows["log_paths"], np.float64
    )


def _pack_binary(values: np.ndarray, offsets: Sequence[int]) -> pa.Array:
    """Pack slices of ``values`` as binary, which Spark copies in bulk instead of converting element by element."""
    return pa.array(
        [values[start:stop].tobytes() for start, stop in pairwise(offsets)], pa.binary()
    )


def _unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), dtype)
