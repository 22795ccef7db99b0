"""Tests for keyed tables and their merge and upsert operations."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from passnet.operators.keys import KeyViolation
from passnet.operators.merge import narrow_to
from passnet.session import applied_settings
from passnet.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from passnet.sources import tables
from passnet.sources.storage import VersionLog
from passnet.sources.tables import Table
from tests.support import make_arrow_table, assert_rows_equal, make_df

ROW_SCHEMA = "k STRING, v BIGINT"
TEN_ROWS = [(str(i), i) for i in range(10)]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), ROW_SCHEMA, ("k",))


def test_table_is_empty_before_first_load(table):
    assert (table.version(), table.read().columns, table.read().count()) == (
        0,
        ["k", "v"],
        0,
    )


def test_merge_upserts_without_deleting_rows(spark, table):
    table.replace(
        make_df(
            spark,
            f"{ROW_SCHEMA}, note STRING",
            [("a", 2, "x"), ("b", 2, "y"), ("c", 2, "z"), ("d", None, None)],
        )
    )
    batch = make_df(spark, ROW_SCHEMA, [("a", 5), ("b", None), ("d", None), ("e", 1)])
    assert table.merge(batch) == (1, 2)
    assert_rows_equal(
        table.read(),
        [
            ("a", 5, "x"),
            ("b", None, "y"),
            ("c", 2, "z"),
            ("d", None, None),
            ("e", 1, None),
        ],
    )
    assert (table.merge(batch), table.version()) == ((0, 0), 2)


def test_merge_ignores_stale_revision_even_if_newer_one_changed_no_values(spark, table):
    for value, revision in ((1, "r1"), (1, "r3"), (2, "r2")):
        revision_table = Table(spark, table.path, f"{ROW_SCHEMA}, r STRING", table.key)
        revision_table.merge(
            make_df(spark, revision_table.schema, [("a", value, revision)]),
            revision="r",
        )
    assert_rows_equal(table.read(), [("a", 1, "r3")])


def test_small_upserts_write_deltas_until_compaction(spark, table):
    table.replace(make_df(spark, ROW_SCHEMA, TEN_ROWS))
    table.upsert(make_df(spark, ROW_SCHEMA, [("0", -1), ("1", -1)]))
    table.upsert(make_df(spark, ROW_SCHEMA, [("0", -2), ("new", -2)]))
    expected = dict(TEN_ROWS) | {"0": -2, "1": -1, "new": -2}
    assert len(table.current_folders()) == 3
    assert_rows_equal(table.read(), expected.items())
    table.upsert(make_df(spark, ROW_SCHEMA, [("new", -3), ("2", -3)]))
    assert len(table.current_folders()) == 1
    assert_rows_equal(table.read(), (expected | {"new": -3, "2": -3}).items())


def test_many_small_upserts_are_compacted_without_rewriting_base(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "_FOLD_FOLDERS", 2)
    table.replace(make_df(spark, ROW_SCHEMA, TEN_ROWS))
    (base_folder,) = table.current_folders()
    for row in (("0", -1), ("new", -1), ("new", -2)):
        table.merge(make_df(spark, ROW_SCHEMA, [row]))
    assert (
        len(table.current_folders()) == 2 and table.current_folders()[0] == base_folder
    )
    assert_rows_equal(table.read(), (dict(TEN_ROWS) | {"0": -1, "new": -2}).items())


def test_read_skips_join_for_inserts_and_broadcasts_small_updates(
    spark, table, set_limit, capsys
):
    def capture_read_plan():
        table.read().explain()
        return capsys.readouterr().out

    table.replace(make_df(spark, ROW_SCHEMA, TEN_ROWS))
    table.merge(make_df(spark, ROW_SCHEMA, [("new", 1)]))
    assert "Join" not in capture_read_plan()
    table.merge(make_df(spark, ROW_SCHEMA, [("0", 7), ("new", 7)]))
    assert "BroadcastHashJoin" in capture_read_plan()
    set_limit(MAX_BROADCAST_BYTES, 0)
    assert_rows_equal(table.read(), (dict(TEN_ROWS) | {"0": 7, "new": 7}).items())


def test_adopted_file_is_read_in_place_and_never_modified(spark, table, tmp_path):
    source = tmp_path / "old.parquet"
    schema = "name STRING, v BIGINT, note STRING"
    pq.write_table(
        make_arrow_table(schema, [(*row, "kept") for row in TEN_ROWS]), source
    )
    original_bytes = source.read_bytes()
    table.adopt(str(source), schema, renamed={"name": "k"})
    assert table.current_folders() == [f"file:{source}"]
    assert table.merge(make_df(spark, ROW_SCHEMA, [("0", 7)])) == (0, 1)
    assert_rows_equal(
        table.read(), [(*row, "kept") for row in (dict(TEN_ROWS) | {"0": 7}).items()]
    )
    assert source.read_bytes() == original_bytes
    with pytest.raises(FileExistsError):
        table.adopt(str(source), schema, renamed={"name": "k"})


def test_adopt_rejects_file_with_duplicate_keys(table, tmp_path):
    pq.write_table(
        make_arrow_table(ROW_SCHEMA, [("a", 1), ("a", 2)]), tmp_path / "old.parquet"
    )
    with pytest.raises(KeyViolation):
        table.adopt(str(tmp_path / "old.parquet"), ROW_SCHEMA)
    assert table.version() == 0


@pytest.mark.parametrize("rows", [[("a", 1), ("a", 2)], [(None, 1)]])
def test_upsert_rejects_duplicate_or_null_keys(spark, table, rows):
    table.replace(make_df(spark, ROW_SCHEMA, TEN_ROWS))
    with pytest.raises(KeyViolation):
        table.upsert(make_df(spark, ROW_SCHEMA, rows))
    assert_rows_equal(table.read(), TEN_ROWS)


def test_failed_replace_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, ROW_SCHEMA, TEN_ROWS))
    failing_col = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("stopped")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(100).select(
                F.col("id").cast("string").alias("k"), failing_col.alias("v")
            )
        )
    assert_rows_equal(table.read(), TEN_ROWS)


def test_upsert_skips_already_committed_steps(spark, table):
    for value, step in ((1, 0), (2, 1), (3, 1), (4, 0)):
        table.upsert(make_df(spark, ROW_SCHEMA, [("a", value)]), step)
    assert_rows_equal(table.read(), [("a", 2)])


def test_publishing_existing_version_fails(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    version_log.publish(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        version_log.publish(1, {"by": "second"})
    assert version_log.current() == (1, {"by": "first"})


def test_large_table_is_prefiltered_before_merge(spark, table, set_limit):
    set_limit(MAX_GROUP_ROWS, 1)
    existing_rows = {str(i): i for i in range(50)}
    table.replace(make_df(spark, ROW_SCHEMA, existing_rows.items()))
    assert table.merge(
        make_df(spark, ROW_SCHEMA, [("1", 1), ("2", 0), ("new", 0)])
    ) == (1, 1)
    assert_rows_equal(table.read(), (existing_rows | {"2": 0, "new": 0}).items())


def test_keys_over_size_limit_are_not_broadcast(spark, set_limit):
    target_df = make_df(spark, ROW_SCHEMA, TEN_ROWS)
    set_limit(MAX_BROADCAST_BYTES, 120)
    assert narrow_to(target_df, target_df.filter("v < 2"), "k").count() == 2
    filtered_df = narrow_to(target_df, target_df.filter("v < 5"), "k")
    assert "Join" not in filtered_df._jdf.queryExecution().toString()
    assert_rows_equal(filtered_df, TEN_ROWS[:5])


def test_merge_into_large_table_prunes_files_by_match_id(spark, tmp_path, set_limit):
    set_limit(MAX_GROUP_ROWS, 100)
    facts = Table(
        spark, str(tmp_path), "match_id STRING, n BIGINT, v BIGINT", ("match_id", "n")
    )
    with applied_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        facts.replace(
            spark.range(8000).selectExpr(
                "string(id % 400) AS match_id", "id AS n", "0L AS v"
            )
        )
    batch = make_df(spark, facts.schema, [("7", 7, 1)])
    assert facts.merge(batch) == (0, 1)

    filtered_df = facts.read_for(batch)
    assert len(filtered_df.collect()) == 20
    assert (
        "GreaterThanOrEqual(match_id,7)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    file_stats = [
        pq.read_metadata(file).row_group(0).column(0).statistics
        for file in tmp_path.glob("data-*/*.parquet")
    ]
    assert sum(stats.num_values for stats in file_stats) == 8001
    assert (
        sum(stats.num_values for stats in file_stats if stats.min <= "7" <= stats.max)
        < 3000
    )
