"""Test that streaming tables match batch results despite out-of-order data, restarts and replays."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from passnet.operators.merge import may_replace
from passnet.plans.lake import match_table
from passnet.schemas import EVENTS_SCHEMA, MATCH_DOCUMENTS_SCHEMA
from passnet.settings import MAX_GROUP_ROWS
from passnet.sources import tables
from passnet.sources.tables import Table
from passnet.streaming import events, matches
from passnet.streaming.runner import read_parquet_stream
from tests.support import make_arrow_table, assert_rows_equal
from tests.two_matches import make_pass_event

KICK_OFF = datetime(2024, 1, 1, 15, tzinfo=UTC)


def after_kick_off(seconds):
    return KICK_OFF + timedelta(seconds=seconds)


def make_live_pass(event_id, seconds, received=None, **pass_kwargs):
    timestamps = {
        "event_time": after_kick_off(seconds),
        "received_at": after_kick_off(received or seconds),
    }
    return (
        make_pass_event("Ana", "Bea", **pass_kwargs)
        | timestamps
        | {"event_id": event_id, "source_file": "live/1.json"}
    )


def make_live_receipt(event_id, seconds, player="Bea"):
    return make_live_pass(event_id, seconds) | {
        "type": {"name": "Ball Receipt"},
        "player": {"name": player},
        "pass": None,
    }


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that writes one Parquet file to the feed and starts a streaming job on that feed."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def write_and_run(job, rows, schema=EVENTS_SCHEMA, **options):
        pq.write_table(
            make_arrow_table(schema, rows),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
        return job(read_parquet_stream(spark, str(feed_dir), schema), output, **options)

    return write_and_run


@pytest.fixture(params=["small tables", "large tables"])
def any_table_size(request, set_limit):
    if request.param == "large tables":
        set_limit(MAX_GROUP_ROWS, 0)


@pytest.fixture
def searches(monkeypatch, set_limit):
    """Treat every table as large, and record the table's columns and the batch's optimized plan for each lookup."""
    lookups = []

    def spy_narrow_to(stored_df, batch_df, column, original=tables.narrow_to):
        lookups.append(
            (
                stored_df.columns,
                batch_df._jdf.queryExecution().optimizedPlan().toString(),
            )
        )
        return original(stored_df, batch_df, column)

    set_limit(MAX_GROUP_ROWS, 0)
    monkeypatch.setattr(tables, "narrow_to", spy_narrow_to)
    return lookups


@pytest.fixture
def deliver_and_stop(deliver, monkeypatch):
    """Like ``deliver``, but the job fails immediately after committing to the table at ``table_path``."""

    def write_and_fail(job, rows, table_path):
        def publish_then_fail(table, state, original=Table._publish):
            original(table, state)
            if table.path == table_path:
                raise InterruptedError(
                    "stopped before the stream could note its progress"
                )

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before"
        ):
            patch.setattr(Table, "_publish", publish_then_fail)
            deliver(job, rows)

    return write_and_fail


def test_pass_counts_deduplicate_redelivered_passes(spark, deliver, output):
    pass_without_recipient = make_live_pass(9, 0) | {"pass": None}
    deliver(
        events.keep_pass_counts,
        [make_live_pass(1, 0), make_live_pass(1, 0), pass_without_recipient],
    )
    second_batch = [
        make_live_pass(1, 0, 10**7),
        make_live_pass(2, 1),
        make_live_pass(3, 2, outcome={}),
        pass_without_recipient | {"event_id": 8},
    ]
    deliver(events.keep_pass_counts, second_batch)
    expected = [("1", "Ana", "Bea", "Red", 2), ("1", "Ana", None, "Red", 2)]
    assert_rows_equal(events.get_live_count_table(spark, output).read(), expected)


def test_pass_counts_look_up_stored_passes_once(spark, deliver, output, searches):
    for event_id in (1, 2):
        deliver(events.keep_pass_counts, [make_live_pass(event_id, 0)])
    assert len(searches) == 1
    assert_rows_equal(
        events.get_live_count_table(spark, output).read(),
        [("1", "Ana", "Bea", "Red", 2)],
    )


def test_pass_counts_flag_only_existing_groups_as_updates(spark, deliver, output):
    first_batch = [
        make_live_pass(1, 0) | {"source_file": f"live/{match_id}.json"}
        for match_id in range(4)
    ]
    for rows in (
        first_batch,
        [make_live_pass(2, 0), make_live_pass(3, 0, team="Blue")],
    ):
        deliver(events.keep_pass_counts, rows)
    written_df = spark.read.parquet(
        events.get_live_count_table(spark, output).current_folders()[-1]
    )
    assert_rows_equal(
        written_df.select("team", "pass_count", may_replace()),
        [("Blue", 1, False), ("Red", 2, True)],
    )


def test_passes_with_nulls_or_reused_ids_are_counted_once_per_group(
    spark, deliver, output, any_table_size
):
    null_overrides = (
        {},
        {"event_id": None},
        {"source_file": None},
        {"player": None, "pass": None, "team": None},
    )
    edge_case_rows = [make_live_pass(1, 0) | override for override in null_overrides]
    for rows in (
        [],
        edge_case_rows * 2,
        [*edge_case_rows, edge_case_rows[-1] | {"event_id": 2}],
        edge_case_rows,
        [],
    ):
        deliver(events.keep_pass_counts, rows)
    expected = [("1", "Ana", "Bea", "Red", 2), ("1", None, None, None, 2)]
    assert_rows_equal(events.get_live_count_table(spark, output).read(), expected)


@pytest.mark.parametrize("table", ["/seen", ""])
def test_replayed_batch_counts_passes_exactly_once(
    spark, deliver, deliver_and_stop, output, table
):
    deliver(events.keep_pass_counts, [make_live_pass(1, 0)])
    deliver_and_stop(
        events.keep_pass_counts,
        [make_live_pass(2, 0), make_live_pass(3, 0, team="Blue")],
        output + table,
    )
    deliver(events.keep_pass_counts, [])
    expected = [("1", "Ana", "Bea", "Red", 2), ("1", "Ana", "Bea", "Blue", 1)]
    assert_rows_equal(events.get_live_count_table(spark, output).read(), expected)


def test_late_passes_are_counted_in_their_event_time_window(spark, deliver, output):
    deliver(
        events.keep_team_windows,
        [make_live_pass(1, 900), make_live_pass(2, 0, received=1500)],
    )
    query = deliver(
        events.keep_team_windows,
        [make_live_pass(3, 899.9, received=1500.1, outcome={})],
        interval="1 second",
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    expected = [
        ("1", "Red", after_kick_off(0), 2, 1, 1),
        ("1", "Red", after_kick_off(900), 1, 1, 0),
    ]
    assert_rows_equal(events.get_window_table(spark, output).read(), expected)


def test_late_pass_merges_two_spells_exactly_once_on_replay(
    spark, deliver, output, monkeypatch
):
    deliver(
        events.keep_passing_spells,
        [make_live_pass(1, 0), make_live_pass(2, 30), make_live_pass(3, 45.001)],
    )
    assert events.get_spell_table(spark, output).read().count() == 3

    def upsert_then_fail(table, df, step, original=Table.upsert):
        original(table, df, step)
        raise InterruptedError("stopped before the stream could note its progress")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(Table, "upsert", upsert_then_fail)
        deliver(events.keep_passing_spells, [make_live_pass(4, 15)])
    deliver(events.keep_passing_spells, [])
    expected = [
        ("1", "Red", after_kick_off(0), after_kick_off(30), 3),
        ("1", "Red", after_kick_off(45.001), after_kick_off(45.001), 1),
    ]
    assert_rows_equal(events.get_spell_table(spark, output).read(), expected)


def test_spells_span_midnight(spark, deliver, output):
    midnight = 9 * 3600
    for offsets in ((-35, -15, 0, 15, 30, 45, 75, 200), (-25, 40, 60)):
        deliver(
            events.keep_passing_spells,
            [make_live_pass(1, midnight + offset) for offset in offsets],
        )
    expected = [
        (after_kick_off(midnight - 35), after_kick_off(midnight + 75), 10),
        (after_kick_off(midnight + 200), after_kick_off(midnight + 200), 1),
    ]
    assert_rows_equal(
        events.get_spell_table(spark, output).read().drop("match_id", "team"), expected
    )


def test_passes_and_receipts_are_paired_regardless_of_arrival_order(
    spark, deliver, output
):
    deliver(
        events.keep_pass_receipts,
        [make_live_pass(1, 4), make_live_receipt(20, 100), make_live_receipt(10, 4)],
    )
    second_batch = [
        make_live_pass(2, 99),
        make_live_pass(1, 4),
        make_live_receipt(10, 5),
        make_live_receipt(11, 9),
        make_live_receipt(12, 9.001),
        make_live_receipt(13, 5, "Cy"),
    ]
    deliver(events.keep_pass_receipts, second_batch)
    assert_rows_equal(
        events.read_receipts(spark, output),
        [("1", 1, 10, "Bea"), ("1", 1, 11, "Bea"), ("1", 2, 20, "Bea")],
    )


def test_pairing_uses_one_join_free_lookup_per_table(spark, deliver, output, searches):
    deliver(
        events.keep_pass_receipts,
        [make_live_pass(1, 0), make_live_receipt(10, 1), make_live_pass(2, 59)],
    )
    deliver(events.keep_pass_receipts, [make_live_receipt(20, 61)])
    assert ["slot" in columns for columns, _ in searches] == [True, False]
    assert not any("Join" in plan for _, plan in searches)
    assert_rows_equal(
        events.read_receipts(spark, output), [("1", 1, 10, "Bea"), ("1", 2, 20, "Bea")]
    )


def test_pairing_does_not_reprocess_entire_match(deliver, output, monkeypatch):
    first_batch = [
        make_live_pass(1, 0),
        make_live_receipt(10, 1),
        make_live_pass(2, 99),
        make_live_pass(3, 200),
        make_live_receipt(30, 201),
    ]
    deliver(events.keep_pass_receipts, first_batch)
    candidate_pairs = []

    def spy_insert_missing(table, df, original=Table.insert_missing, **kwargs):
        if table.path == output:
            candidate_pairs.extend(df.collect())
        return original(table, df, **kwargs)

    monkeypatch.setattr(Table, "insert_missing", spy_insert_missing)
    deliver(events.keep_pass_receipts, [make_live_receipt(20, 100)])
    assert_rows_equal(candidate_pairs, [("1", 2, 20, "Bea")])


def test_events_with_nulls_or_reused_ids_are_paired_once(
    spark, deliver, output, any_table_size
):
    pair = [make_live_pass(1, 0), make_live_receipt(10, 1)]
    null_overrides = (
        {"source_file": None},
        {"event_time": None},
        {"player": None, "pass": None},
    )
    unmatched_rows = [
        row | override | {"event_id": 7} for row in pair for override in null_overrides
    ]
    edge_case_rows = [*pair, make_live_pass(None, 0), *unmatched_rows]
    for rows in (
        [],
        edge_case_rows * 2,
        edge_case_rows,
        [make_live_pass(1, 3000), make_live_receipt(10, 3001)],
        [],
    ):
        deliver(events.keep_pass_receipts, rows)
    assert_rows_equal(
        events.read_receipts(spark, output),
        [("1", 1, 10, "Bea"), ("1", None, 10, "Bea")],
    )


@pytest.mark.parametrize("table", ["/seen", ""])
def test_replayed_batch_writes_pairs_exactly_once(
    spark, deliver, deliver_and_stop, output, table
):
    deliver(events.keep_pass_receipts, [make_live_pass(1, 28)])
    deliver_and_stop(
        events.keep_pass_receipts,
        [make_live_receipt(10, 31), make_live_pass(2, 99), make_live_receipt(20, 99)],
        output + table,
    )
    deliver(events.keep_pass_receipts, [])
    assert_rows_equal(
        events.read_receipts(spark, output), [("1", 1, 10, "Bea"), ("1", 2, 20, "Bea")]
    )


def test_event_and_pair_tables_are_compacted_only_above_folder_threshold(
    spark, deliver, output, monkeypatch
):
    monkeypatch.setattr(tables, "_FOLD_FOLDERS", 2)
    output_tables = [
        Table(spark, path, "match_id STRING", ("match_id",))
        for path in (f"{output}/seen", output)
    ]
    for i, expected_folder_count in enumerate((1, 2, 3, 1)):
        deliver(
            events.keep_pass_receipts,
            [make_live_pass(i, 100 * i), make_live_receipt(10 + i, 100 * i + 1)],
        )
        assert [len(table.current_folders()) for table in output_tables] == [
            expected_folder_count,
            expected_folder_count,
        ]
    assert_rows_equal(
        events.read_receipts(spark, output), [("1", i, 10 + i, "Bea") for i in range(4)]
    )


def make_two_day_events():
    next_day_events = [
        row | {"source_file": "live/2.json"}
        for row in (make_live_pass(2, 86_400), make_live_receipt(20, 86_401))
    ]
    return [make_live_pass(1, 28), make_live_receipt(10, 31), *next_day_events] * 2


def test_watermark_evicts_old_window_state_and_preserves_results(
    spark, deliver, output
):
    query = deliver(
        events.keep_team_windows, make_two_day_events(), max_lateness="1 hour"
    )
    assert (
        sum(
            operator.numRowsRemoved
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        > 0
    )
    assert_rows_equal(
        events.get_window_table(spark, output)
        .read()
        .filter("attempts = 2")
        .select("match_id"),
        [("1",), ("2",)],
    )


@pytest.mark.parametrize(
    ("job", "read"),
    [
        (
            events.keep_pass_counts,
            lambda *args: events.get_live_count_table(*args)
            .read()
            .filter("pass_count = 1"),
        ),
        (events.keep_pass_receipts, events.read_receipts),
    ],
)
def test_event_level_jobs_use_no_stateful_operators(spark, deliver, output, job, read):
    assert not any(
        progress.stateOperators
        for progress in deliver(job, make_two_day_events()).recentProgress
    )
    assert_rows_equal(read(spark, output).select("match_id"), [("1",), ("2",)])


def test_match_metadata_keeps_latest_document_regardless_of_arrival_order(
    spark, deliver, output
):
    first_batch = [("b", 0, 1, "newest"), ("a", 0, 2, "old"), ("a", 1, 0, "no id")]
    second_batch = [("a", 5, 1, "old"), ("a", 2, 2, None), ("a", 3, None, "no id")]
    for documents in (first_batch, second_batch):
        deliver(matches.keep_match_metadata, documents, MATCH_DOCUMENTS_SCHEMA)
    table = match_table(spark, output)
    assert_rows_equal(
        table.read().select("match_id", "match_date"), [(1, "newest"), (2, None)]
    )
    assert_rows_equal(
        matches.get_quarantine_table(table).read().select("doc_index"), [(1,), (3,)]
    )
