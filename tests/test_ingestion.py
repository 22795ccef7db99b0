"""Test ingestion into the bronze layer, using a local directory read through file URLs as the feed."""

import io
import json
import urllib.error
import urllib.request
from datetime import UTC, datetime

import pytest

from passnet.plans.ingestion import IngestionFailed, ingest
from passnet.schemas import SEASONS_SCHEMA
from passnet.sources.bronze import BronzeLayer
from passnet.sources.feed import WebFeed, http_get
from passnet.sources.objects import open_filesystem, write_file_atomically
from tests.support import assert_rows_equal, make_df, to_sorted_tuples
from tests.two_matches import EVENT_FILES, MATCH_LIST_KEY, MATCH_LIST, write_files

# The lineups file for match 1002 is deliberately truncated, and match 0 has no files.
SOURCE_FILES = {
    "competitions.json": b" [ ]\n",
    "matches/1/2.json": MATCH_LIST,
    **EVENT_FILES,
    "lineups/1001.json": [],
    "lineups/1002.json": b"[{",
}
EXPECTED_LANDED_KEYS = {
    "competitions.json",
    MATCH_LIST_KEY,
    *EVENT_FILES,
    "lineups/1001.json",
}


class SimulatedInterruption(Exception):
    pass


class SpyFeed:
    """Feed wrapper that records requested paths and raises ``SimulatedInterruption`` when ``stop_at`` is requested."""

    def __init__(self, feed, stop_at=None):
        self.name = feed.name
        self.feed = feed
        self.stop_at = stop_at
        self.asked = set()

    def fetch(self, requests_df):
        self.asked |= {
            path for (path,) in to_sorted_tuples(requests_df.select("source_path"))
        }
        if self.stop_at in self.asked:
            raise SimulatedInterruption
        return self.feed.fetch(requests_df)


@pytest.fixture
def feed(tmp_path):
    write_files(tmp_path / "source", SOURCE_FILES)
    return WebFeed("test feed", (tmp_path / "source").as_uri() + "//", concurrency=2)


@pytest.fixture
def seasons(spark):
    return make_df(spark, SEASONS_SCHEMA, [(1, 2)])


def list_relative_paths(directory):
    return {
        str(path.relative_to(directory))
        for path in directory.rglob("*")
        if path.is_file()
    }


def test_interrupted_batch_resumes_without_refetching_landed_files(
    spark, tmp_path, feed, seasons
):
    bronze_dir = str(tmp_path / "bronze")
    batch_dir = tmp_path / "bronze/batch_id=b1"
    with pytest.raises(SimulatedInterruption):
        ingest(SpyFeed(feed, stop_at="lineups/1001.json"), seasons, bronze_dir, "b1")
    assert list_relative_paths(batch_dir) == EXPECTED_LANDED_KEYS - {
        "lineups/1001.json"
    }
    assert BronzeLayer(spark, bronze_dir).manifests().isEmpty()

    resumed_feed = SpyFeed(feed)
    report_df = ingest(resumed_feed, seasons, bronze_dir, "b1")
    assert resumed_feed.asked == {
        "events/0.json",
        "lineups/1001.json",
        "lineups/1002.json",
    }
    assert list_relative_paths(batch_dir) == EXPECTED_LANDED_KEYS
    assert (batch_dir / "competitions.json").read_bytes() == SOURCE_FILES[
        "competitions.json"
    ]
    expected_failures = [
        ("events/0.json", "unreachable"),
        ("lineups/1002.json", "invalid"),
    ]
    assert_rows_equal(
        report_df.select("object_key", "status"),
        [*((key, "landed") for key in EXPECTED_LANDED_KEYS), *expected_failures],
    )

    manifest = json.loads((tmp_path / "bronze/manifests/b1.json").read_text())
    assert datetime.fromisoformat(manifest.pop("ingested_at")).tzinfo == UTC
    expected_counts = {"total_matches": 4, "failed_matches": 2}
    assert manifest == {
        "batch_id": "b1",
        "source": "test feed",
        "layer": "bronze",
        **expected_counts,
    }

    rerun_feed = SpyFeed(feed)
    assert_rows_equal(ingest(rerun_feed, seasons, bronze_dir, "b1"), report_df)
    assert not rerun_feed.asked


@pytest.mark.parametrize(
    "match_list", [b"[{", [{"match_id": None}, {"match_id": "1001"}]]
)
def test_invalid_match_list_fails_without_writing_manifest(
    tmp_path, feed, seasons, match_list
):
    write_files(tmp_path / "source", {"matches/1/2.json": match_list})
    with pytest.raises(IngestionFailed) as exc_info:
        ingest(feed, seasons, str(tmp_path / "bronze"))
    assert exc_info.value.report.count() == 2
    assert not (tmp_path / "bronze/manifests").exists()


def test_ingest_respects_match_ids_and_match_limit(tmp_path, feed, seasons):
    ingest(
        feed,
        seasons,
        str(tmp_path / "bronze"),
        "b1",
        match_ids=[1001, 1002, 77],
        match_limit=1,
    )
    assert list_relative_paths(
        tmp_path / "bronze/batch_id=b1"
    ) == EXPECTED_LANDED_KEYS - {"events/1002.json"}


def test_rejects_path_traversal(tmp_path, feed, seasons):
    with pytest.raises(ValueError):
        ingest(feed, seasons, str(tmp_path), "../b1")
    with pytest.raises(ValueError):
        write_file_atomically(
            open_filesystem(f"file:{tmp_path}"), "events/../../1.json", b"[]"
        )


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (
            urllib.error.HTTPError(
                "https://feed.example", 429, "slow down", {}, io.BytesIO()
            ),
            (429, None),
        ),
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("no route"), (None, None)),
    ],
)
def test_http_get_reports_failures_without_raising(monkeypatch, failure, answer):
    def failing_urlopen(request, timeout):
        assert (request.full_url, timeout) == ("https://feed.example/1.json", 60)
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get("https://feed.example/1.json", WebFeed.timeout_seconds) == answer
