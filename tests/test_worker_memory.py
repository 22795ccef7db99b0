"""Tests that Python worker memory stays bounded regardless of task input size. All files are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from passnet.functions import json
from passnet.graph import betweenness, tiles
from passnet.graph.packed import PackedNetworks, run_kernel_in_tasks
from passnet.plans.ingestion import ingest
from passnet.reports import landings
from passnet.session import derive_session
from passnet.settings import TILE_PLAYERS
from passnet.sources import documents, objects
from passnet.sources.feed import RecordedFeed
from passnet.sources.objects import ObjectFolder
from tests.support import assert_rows_equal, make_df

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_ALLOWED_BYTES = 4 << 20


@pytest.fixture
def session(spark):
    """Return a session without any Arrow batch size limit set by earlier jobs."""
    new_session = derive_session(spark, {})
    new_session.conf.unset(BATCH_BYTES_CONFIG_KEY)
    return new_session


@pytest.fixture
def written_batches(monkeypatch, tmp_path):
    """Return a callable that lists the byte sizes of the batches received by file-writing tasks."""
    log_path = tmp_path / "sizes"
    original_write = objects._write_files

    def record_size(batch):
        with log_path.open("a") as log_file:
            log_file.write(f"{batch.nbytes}\n")
        return batch

    monkeypatch.setattr(
        objects,
        "_write_files",
        lambda root, batches: original_write(root, map(record_size, batches)),
    )
    return lambda: [int(size) for size in log_path.read_text().split()]


@pytest.fixture
def small_cuts_only(monkeypatch):
    """Fail any task that splits an oversized batch of JSON into elements."""
    original_split = json._cut_all

    def split_with_size_check(batch, max_bytes=MAX_ALLOWED_BYTES):
        if batch.nbytes >= max_bytes:
            raise MemoryError(f"{batch.nbytes} bytes at once")
        return original_split(batch)

    monkeypatch.setattr(json, "_cut_all", split_with_size_check)


def make_single_partition_df(session, count, **columns):
    return session.range(count, numPartitions=1).withColumns(columns).drop("id")


def make_padded_match_list():
    return F.format_string(
        '[{"match_id": %d, "note": "%100000s"}]', F.col("id") + 1, F.lit("")
    ).cast("binary")


def make_landed_files(session, kind):
    key = F.format_string(f"{kind}/%d.json", "id")
    return make_single_partition_df(
        session,
        100,
        batch_id=F.lit("b1"),
        object_key=key,
        payload=make_padded_match_list(),
    )


def test_files_are_written_in_bounded_batches(session, tmp_path, written_batches):
    files = make_single_partition_df(
        session,
        100,
        path=F.format_string("%d.json", "id"),
        payload=F.lit(b" " * 100_000),
    )
    written_files = ObjectFolder(session, str(tmp_path / "files")).write(files)
    assert_rows_equal(
        written_files.select("path", "byte_count"),
        [(f"{i}.json", 100_000) for i in range(100)],
    )
    assert max(written_batches()) < MAX_ALLOWED_BYTES


def test_files_are_read_in_bounded_batches(tmp_path):
    contents = {f"{i}.json": b"%d" % i * 50_000 for i in range(100)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    batches = list(
        objects._read_files(
            f"file:{tmp_path}", [pa.record_batch({"path": list(contents)})]
        )
    )
    assert {
        row["path"]: row["payload"] for batch in batches for row in batch.to_pylist()
    } == contents
    assert max(batch.nbytes for batch in batches) < MAX_ALLOWED_BYTES


def test_files_are_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(objects, "_LISTED_AT_ONCE", 50)
    sizes = {
        f"batch/{kind}/{i}.json": i % 3
        for kind in ("events", "_é 1")
        for i in range(2_500)
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b" " * size)

    def list_files(folder):
        return objects._list_files(
            f"file:{tmp_path}", [pa.record_batch({"folder": ["missing", folder]})]
        )

    for folder in ("", "batch", "batch/"):
        rows = [
            (row["path"], row["byte_count"])
            for batch in list_files(folder)
            for row in batch.to_pylist()
        ]
        assert sorted(rows) == sorted(sizes.items())
    tracemalloc.start()
    try:
        assert sum(map(len, list_files("batch"))) == len(sizes)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * len(sizes)


@pytest.mark.parametrize("search_tasks", [0, 1])
def test_task_unpacks_networks_in_bounded_batches(session, search_tasks):
    def count_links(graph):
        yield graph.player_rows(held=pa.repeat(len(graph.src), graph.size))

    session.conf.set("spark.sql.shuffle.partitions", 1)
    row_id = F.col("id")
    endpoints = {
        "src": F.format_string("%0200d", row_id % 7),
        "dst": F.format_string("%0200d", row_id % 11),
    }
    links = make_single_partition_df(
        session, 400 * 77, network=row_id % 400, weight=F.lit(1), **endpoints
    )
    players = run_kernel_in_tasks(
        links, ["network"], count_links, "player STRING, held BIGINT", search_tasks
    ).collect()
    assert (
        len({(row.network, row.player) for row in players}) == len(players) == 400 * 11
    )
    assert max(row.held for row in players) * 2 * 200 < MAX_ALLOWED_BYTES


def test_scans_split_json_in_bounded_batches(session, small_cuts_only):
    scanned = documents.scan_matches(make_landed_files(session, "matches"))
    assert_rows_equal(scanned.select("match_id"), [(i + 1,) for i in range(100)])


def test_schema_profile_splits_json_in_bounded_batches(session, small_cuts_only):
    profile = landings.profile_event_schema(make_landed_files(session, "events"))
    assert_rows_equal(
        profile,
        [("b1", "match_id", "number", 100, 100), ("b1", "note", "string", 100, 100)],
    )


def test_coverage_audit_splits_json_in_bounded_batches(session, small_cuts_only):
    audit = landings.coverage_audit(
        make_landed_files(session, "matches"),
        make_df(session, "batch_id STRING", [("b1",)]),
    )
    assert_rows_equal(
        audit, [(str(i + 1), True, "missing", "missing") for i in range(100)]
    )


def make_large_network(count):
    names = pa.array([f"player {i:09d}" for i in range(5_000)])
    rng = np.random.default_rng(1)
    src, dst = (names.take(rng.integers(len(names), size=count)) for _ in range(2))
    fields = {
        "src": src,
        "dst": dst,
        "weight": np.ones(count),
        "from_source": np.ones(count, bool),
    }
    return pa.record_batch(fields).to_struct_array(), names


def test_unpacking_large_network_has_low_memory_overhead():
    links, names = make_large_network(200_000)
    tracemalloc.start()
    try:
        graph = PackedNetworks.searched_from(links, names)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    unpacked = zip(
        graph.names.take(graph.src).to_pylist(), graph.names.take(graph.dst).to_pylist()
    )
    assert list(unpacked) == sorted(
        zip(links.field("src").to_pylist(), links.field("dst").to_pylist())
    )
    assert peak_bytes < 1.5 * links.nbytes


def test_betweenness_processes_components_in_bounded_batches(session, monkeypatch):
    def compute_flows_with_size_check(
        graph, measure, original_flows=betweenness._packed_flows
    ):
        if len(graph.src) * 2 * 10_000 >= MAX_ALLOWED_BYTES:
            raise MemoryError(f"{len(graph.src)} links at once")
        return original_flows(graph, measure)

    monkeypatch.setattr(betweenness, "_packed_flows", compute_flows_with_size_check)
    num_players = 3 * 200 * session.sparkContext.defaultParallelism
    row_id = F.col("id")
    cycle_endpoints = {"src": row_id, "dst": row_id - row_id % 3 + (row_id + 1) % 3}
    links = make_single_partition_df(
        session,
        num_players,
        **{
            name: F.format_string("%010000d", col)
            for name, col in cycle_endpoints.items()
        },
    )
    scores = betweenness.betweenness(links, parallel_edges="collapse")
    assert_rows_equal(scores.groupBy("betweenness").count(), [(1.0, num_players)])


def test_tile_aggregates_incoming_messages_in_bounded_batches(session, monkeypatch):
    def get_entries_with_size_check(rows, original_entries=tiles._entries):
        if rows.nbytes >= MAX_ALLOWED_BYTES:
            raise MemoryError(f"{rows.nbytes} bytes at once")
        return original_entries(rows)

    monkeypatch.setattr(tiles, "_entries", get_entries_with_size_check)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    tile_size = TILE_PLAYERS.default
    sources = range(256)
    targets = range(tile_size, tile_size + 256)
    bridges = {(weight + 1) * tile_size: float(weight) for weight in range(1, 17)}
    in_links = [
        (source, bridge, weight, True)
        for source in sources
        for bridge, weight in bridges.items()
    ]
    out_links = [
        (bridge, target, 1.0, False) for bridge in bridges for target in targets
    ]
    links = make_df(
        session,
        "src BIGINT, dst BIGINT, weight DOUBLE, from_source BOOLEAN",
        in_links + out_links,
    )
    flows = betweenness._joined_player_flows(links, (), betweenness._PLAYER_MEASURE)
    flow_per_weight = len(sources) * len(targets) / sum(bridges.values())
    assert_rows_equal(
        flows.filter("flow != 0"),
        [(bridge, weight * flow_per_weight) for bridge, weight in bridges.items()],
    )


def test_ingestion_writes_files_in_bounded_batches(session, tmp_path, written_batches):
    session.conf.set("spark.sql.shuffle.partitions", 1)
    match_entries = ",".join(
        f'{{"match_id": {match_id}}}' for match_id in range(1, 101)
    )
    bodies = {
        f"{kind}/{n}.json": b"[]" + b" " * 100_000
        for kind in ("events", "lineups")
        for n in range(1, 101)
    }
    bodies |= {
        "competitions.json": b"[]",
        "matches/1/2.json": f"[{match_entries}]".encode(),
    }
    responses = [(path, 200, body) for path, body in bodies.items()]
    recording = make_df(
        session, "source_path STRING, http_status INT, body BINARY", responses
    )
    recording.coalesce(1).write.parquet(str(tmp_path / "recording"))
    feed = RecordedFeed("feed", session.read.parquet(str(tmp_path / "recording")))
    report = ingest(
        feed,
        make_df(session, "competition_id BIGINT, season_id BIGINT", [(1, 2)]),
        str(tmp_path / "bronze"),
    )
    assert_rows_equal(
        report.select("source_path", "byte_count"),
        [(path, len(body)) for path, body in bodies.items()],
    )
    assert max(written_batches()) < MAX_ALLOWED_BYTES
