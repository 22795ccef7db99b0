"""Tests that scratch tables use the session's checkpoint directory and are deleted once superseded."""

from pyspark.sql import functions as F

from passnet.graph.iteration import GraphLoop
from passnet.graph.pagerank import pagerank
from passnet.scratch import IterationStateStore, get_checkpoint_dir
from passnet.session import applied_settings, build_session
from passnet.settings import MAX_GROUP_ROWS
from tests.support import make_df, to_sorted_tuples

LINKS_SCHEMA = "src STRING, dst STRING, weight DOUBLE"


def test_graph_loop_uses_checkpoint_dir_set_at_runtime(spark, scratch_folder):
    scores = pagerank(make_df(spark, LINKS_SCHEMA, [("a", "b", 1.0), ("b", "a", 1.0)]))
    assert [player for player, _ in to_sorted_tuples(scores)] == ["a", "b"]
    assert get_checkpoint_dir(
        GraphLoop(make_df(spark, LINKS_SCHEMA, [])).links.sparkSession
    ) == str(scratch_folder)
    assert all(str(scratch_folder) in file for file in scores.inputFiles())
    assert list(scratch_folder.rglob("*.parquet"))


def test_graph_loop_inherits_limits_and_skips_static_configs(spark, set_limit):
    set_limit(MAX_GROUP_ROWS, 7)
    with applied_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        build_session(
            settings={
                "spark.executor.memory": "3g",
                "spark.sql.ui.retainedExecutions": "3",
            }
        )
    assert (
        MAX_GROUP_ROWS.of(
            GraphLoop(make_df(spark, LINKS_SCHEMA, [])).links.sparkSession
        )
        == 7
    )


def test_state_store_retains_only_latest_state(spark, scratch_folder):
    store = IterationStateStore()
    state = spark.range(3)
    for _ in range(3):
        state, metrics = store.advance(
            state.select((F.col("id") + 1).alias("id")), total=F.sum("id")
        )
    assert (to_sorted_tuples(state), metrics) == (
        [(3,), (4,), (5,)],
        {"rows": 3, "total": 12},
    )
    assert len(list(scratch_folder.iterdir())) == 1


def test_applied_settings_are_reverted_on_exit(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with applied_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
