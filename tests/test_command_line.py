"""Test individual jobs through the CLI entry point."""

import pyarrow.parquet as pq
import pytest

from passnet.cli import main
from passnet.queries.catalogue import all_queries
from passnet.schemas import LIVE_EVENTS_SCHEMA
from passnet.streaming.events import get_live_count_table
from passnet.streaming.leaderboards import get_leaderboard_table
from tests.support import make_arrow_table, assert_rows_equal
from tests.two_matches import EVENT_FILES, make_pass_event, land


def test_live_command_streams_feed_directory_into_count_table(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    event = make_pass_event("Ana", "Bea") | {"event_id": 1, "source_file": "1.json"}
    pq.write_table(
        make_arrow_table(LIVE_EVENTS_SCHEMA, [event]), tmp_path / "feed/1.parquet"
    )
    main(["live", "counts", str(tmp_path / "feed"), str(tmp_path / "counts")], spark)
    assert_rows_equal(
        get_live_count_table(spark, str(tmp_path / "counts")).read(),
        [("1", "Ana", "Bea", "Red", 1)],
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}: " in help_text for name in all_queries())
