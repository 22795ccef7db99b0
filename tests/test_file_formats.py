"""Compare the JSON and CSV readers with reference parsers. All malformed input is synthetic."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from passnet.functions.json import is_json
from passnet.settings import MAX_BROADCAST_BYTES, TASK_BYTES
from passnet.sources import documents
from passnet.sources.dataset import TABLE_SCHEMAS
from passnet.sources.edge_csv import read_edge_csv
from passnet.sources.feed import with_status
from tests.brute_force import lake
from tests.odd_dataset import MALFORMED_FILES, EDGE_CASE_ELEMENTS
from tests.support import assert_rows_equal, make_df, read_table_rows
from tests.two_matches import make_pass_event, write_files

VALID_EVENTS = [
    make_pass_event("Ana", "Zoé"),
    make_pass_event("Zoé", 'Bo "B"', outcome={}, length=1.5e3),
]

# Malformed JSON that becomes valid when wrapped in brackets, or whose only error is in a field the parser skips.
ADVERSARIAL_FILES = [
    *(
        b'[{}]],"x":[[{}]',
        b'[{}],[{}]],"values":[[{}]',
        b"[{}],[{}]]}",
        b'[{}],[{"mark":""}]',
        b"[{}],",
    ),
    *(
        b'[{"x": 01}]',
        b'[{"x": [Infinity]}]',
        b'[{"x": "\t"}]',
        b'[{"x": "\\q"}]',
        b'[{"x": tru}]',
        b"[{} /**/]",
    ),
]

FIELD_NAME_STRATEGY = st.sampled_from(
    ["type", "player", "pass", "recipient", "outcome", "other"]
)
JSON_VALUE_STRATEGY = st.recursive(
    st.sampled_from([None, True, 7, 1.5, "", "{}", {}, {"name": "Pass"}]),
    lambda children: st.dictionaries(FIELD_NAME_STRATEGY, children, max_size=3)
    | st.lists(children, max_size=2),
    max_leaves=6,
)


def assert_scan_matches_reference(spark, payloads):
    files = [
        {
            "object_key": f"events/{file_index}.json",
            "batch_id": "b1",
            "payload": payload,
        }
        for file_index, payload in enumerate(payloads)
    ]
    expected = [
        (
            *(file["object_key"], index, reason),
            *(
                None if reason else lake.get_nested(event, path)
                for path in ("type.name", "pass.recipient.name")
            ),
            not reason and lake.get_nested(event, "pass.outcome") is not None,
        )
        for file, index, reason, event in lake.scan(files, "events")
    ]
    scanned_df = documents.scan_events(
        make_df(spark, TABLE_SCHEMAS["bronze_files"], files)
    )
    columns = (
        "object_key",
        "element_index",
        "reason",
        "type.name",
        "pass.recipient.name",
        "pass.outcome IS NOT NULL",
    )
    assert_rows_equal(scanned_df.selectExpr(*columns), expected)


def test_handles_edge_case_element_at_any_position_in_valid_file(spark):
    files = [
        [*VALID_EVENTS[:index], element, *VALID_EVENTS[index:]]
        for element in EDGE_CASE_ELEMENTS
        for index in range(3)
    ]
    assert_scan_matches_reference(
        spark, [json.dumps(events).encode() for events in [VALID_EVENTS, *files]]
    )


def test_rejects_entire_file_when_malformed(spark):
    assert_scan_matches_reference(spark, [*MALFORMED_FILES, *ADVERSARIAL_FILES])


def test_rejects_file_truncated_at_any_offset(spark):
    payload = json.dumps(VALID_EVENTS, ensure_ascii=False).encode()
    assert_scan_matches_reference(
        spark, [payload[:length] for length in range(len(payload) + 1)]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(JSON_VALUE_STRATEGY, max_size=3), min_size=15, max_size=30))
def test_scan_matches_reference_for_arbitrarily_nested_schema_fields(spark, files):
    assert_scan_matches_reference(
        spark, [json.dumps(events).encode() for events in files]
    )


def test_rejected_elements_preserve_raw_bytes(spark):
    invalid_elements = [
        b'{"z": 1.50, "type" : 7,\n "z": "\\u00e9\\\\", "a": "],\\"{"}',
        b"9" * 50,
        '"é"'.encode(),
        b"[ 1e3, {} ]",
    ]
    payload = (
        b" [ "
        + b" ,\n".join([json.dumps(VALID_EVENTS[0]).encode(), *invalid_elements])
        + b"\n]\n"
    )
    scanned_df = documents.scan_events(
        make_df(
            spark, TABLE_SCHEMAS["bronze_files"], [("events/1.json", "b1", payload)]
        )
    )
    assert_rows_equal(
        documents.rejected(scanned_df).select("element_index", "raw"),
        enumerate(invalid_elements, 1),
    )


@pytest.mark.parametrize("last", [b"{}", b"7"])
def test_accepts_long_numbers_and_deep_nesting_in_unknown_fields(spark, last):
    event = b'{"type": {"name": "Pass"}, "n": %b, "deep": %b}' % (
        b"9" * 1200,
        b"[" * 3000 + b"]" * 3000,
    )
    files_df = make_df(
        spark,
        TABLE_SCHEMAS["bronze_files"],
        [("events/1.json", "b1", b"[%b, %b]" % (event, last))],
    )
    assert_rows_equal(
        documents.scan_events(files_df)
        .filter("element_index = 0")
        .select("reason", "type.name"),
        [(None, "Pass")],
    )


def test_accepts_and_scans_file_exceeding_variant_size_limit(spark):
    event = json.dumps({"type": {"name": "Pass"}, "padding": "x" * 100_000})
    payload = F.concat(
        F.lit("["), F.repeat(F.lit(f"{event},"), F.col("id").cast("int")), F.lit("7]")
    ).cast("binary")
    response_df = spark.range(1400, 1401, numPartitions=1).select(
        F.lit(200).alias("http_status"), payload.alias("body")
    )
    assert_rows_equal(with_status(response_df).select("status"), [("landed",)])
    files_df = response_df.selectExpr(
        "'b1' AS batch_id", "'events/1.json' AS object_key", "body AS payload"
    )
    assert_rows_equal(
        documents.scan_events(files_df).groupBy("reason").count(),
        [(None, 1400), ("not_object", 1)],
    )


def test_is_json_requires_exactly_one_complete_value(spark):
    fragments = [b'1,"x":2', b'1],"x":[2', b"1,2", b"1}", b" 1 ", b"null", b'"]"', None]
    payloads = [*MALFORMED_FILES, *ADVERSARIAL_FILES, *fragments]
    result_df = make_df(
        spark, "body BINARY", [(payload,) for payload in payloads]
    ).withColumn("ok", is_json(F.col("body")))
    assert_rows_equal(
        result_df, [(payload, lake.decode(payload)[0] is None) for payload in payloads]
    )


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_csv_records_are_independent_of_size_limits_and_file_names(
    spark, tmp_path, odd_dir, set_limit, limit
):
    lines = [
        "",
        "team,pass_count,match_id,passer,recipient",
        *['R,1,7,O"Neil,Al', 'R,2,7,"a\r\nb","c\nd"', ""] * 9,
    ]
    line_endings = {
        "_late.csv": "\n",
        ".dot/a b+%20.csv": "\r\n",
        "_a=b.csv": "\r\n",
        "é [1].csv": "\n",
    }
    special_name_files = [
        {"file_name": name, "csv_text": line_ending.join(lines)}
        for name, line_ending in line_endings.items()
    ]
    files = [*read_table_rows(odd_dir, "edge_csv_files"), *special_name_files]
    committer_files = {"_SUCCESS": b"a\nb", "_temporary/0/part.csv": b"a\nb"}
    write_files(
        tmp_path,
        committer_files
        | {file["file_name"]: file["csv_text"].encode() for file in files},
    )
    set_limit(TASK_BYTES, limit + 56)
    set_limit(MAX_BROADCAST_BYTES, limit)
    records_df = read_edge_csv(spark, str(tmp_path)).drop("count_text")
    assert_rows_equal(
        records_df, [tuple(record.values()) for record in lake.parse_csv_records(files)]
    )
    assert not re.search(
        "Python|Arrow", records_df._jdf.queryExecution().optimizedPlan().toString()
    )
