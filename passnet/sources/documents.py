"""Permissive parsing of event files and match lists.

Each scan takes files as rows of ``batch_id``, ``object_key`` and ``payload`` and returns one row per element.
Malformed elements and unreadable files do not affect other rows. They are returned with a ``reason`` and their
``raw`` bytes, so a single pass feeds both the load (``filter_valid_records``) and the quarantine (``rejected``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passnet import schemas
from passnet.functions import json
from passnet.functions.paths import match_id_from_path, parse_match_list_key
from passnet.workers import limit_arrow_batch_size

REJECTS_SCHEMA = (
    "batch_id STRING, object_key STRING, element_index INT, reason STRING, raw BINARY"
)
_LINEAGE_COLUMNS = ("batch_id", "object_key", "element_index")


def scan_events(
    files: DataFrame, schema: StructType = schemas.RAW_EVENT_SCHEMA
) -> DataFrame:
    """Parse event files into one row per event, with ``type``, ``team``, ``player`` and ``pass`` as in a typed feed.

    Nearly all files are valid and take the fast path: a single parse that skips undeclared fields.
    The rest fall back to per-element parsing, which is several times slower.
    """
    payload = F.col("payload")
    valid_records = F.col("sound")
    parsed_df = files.withColumn("sound", json.parse_json_array(payload, schema))
    fast_path_elements = F.transform(
        valid_records, lambda record, index: _build_element_struct(index, record)
    )
    pruned_df = parsed_df.withColumn("payload", F.when(valid_records.isNull(), payload))
    scanned_df = _scan(
        pruned_df,
        "events",
        F.coalesce(fast_path_elements, _parse_elements_individually(payload, schema)),
    )
    raw = F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw")
    return scanned_df.select(
        *_LINEAGE_COLUMNS,
        "reason",
        raw,
        F.col("object_key").alias("source_file"),
        "record.*",
    )


def flatten_events(events_df: DataFrame) -> DataFrame:
    """Flatten the nested fields of scanned events into top-level columns."""
    return events_df.select(
        *_LINEAGE_COLUMNS,
        match_id_from_path("object_key").alias("match_id"),
        F.col("type.name").alias("event_type"),
        F.col("team.name").alias("team"),
        F.col("player.name").alias("player"),
        F.col("pass.recipient.name").alias("recipient"),
        F.col("pass.outcome").isNotNull().alias("has_outcome"),
    )


def filter_match_lists(
    files: DataFrame, competition_id: int | None = None, season_id: int | None = None
) -> DataFrame:
    """Filter match lists by competition, season or both. Apply to a listing to avoid opening the other files."""
    partition_values = parse_match_list_key("object_key")
    for name, value in (("competition_id", competition_id), ("season_id", season_id)):
        if value is not None:
            files = files.filter(partition_values[name] == value)
    return files


def scan_matches(files: DataFrame) -> DataFrame:
    """Parse match lists into typed feed documents, taking competition and season ids from the file path."""
    scanned_df = _scan(
        files,
        "matches",
        _parse_elements_individually(F.col("payload"), schemas.RAW_MATCH_SCHEMA),
    )
    team_columns = {
        side: F.col(side).withField(
            "managers",
            F.transform(json.array_elements(F.col(side)["managers"]), _parse_manager),
        )
        for side in ("home_team", "away_team")
    }
    return scanned_df.select(
        *_LINEAGE_COLUMNS, "reason", "raw", "record.*"
    ).withColumns(
        {
            "match_id": json.integer_value(F.col("match_id")),
            "source_file": F.col("object_key"),
            "doc_index": F.col("element_index"),
            **team_columns,
            **parse_match_list_key("object_key"),
        }
    )


def flatten_matches(matches_df: DataFrame) -> DataFrame:
    """Flatten the home and away team names, dropping matches without a competition or season id."""
    return matches_df.dropna(subset=["competition_id", "season_id"]).select(
        "batch_id",
        "competition_id",
        "season_id",
        "doc_index",
        "match_id",
        "match_date",
        F.col("home_team.home_team_name").alias("home_team"),
        F.col("away_team.away_team_name").alias("away_team"),
    )


def scan_lineups(files: DataFrame) -> DataFrame:
    """Parse lineup files into one row per team sheet entry, indexed by ``entry_index``. Type mismatches become null.

    Sheets without a ``lineup`` array are rejected as 'no_lineup', and entries without an integer id as 'no_player_id'.
    """
    sheets_df = _scan(
        files,
        "lineups",
        _parse_elements_individually(F.col("payload"), schemas.RAW_TEAM_SHEET_SCHEMA),
    )
    lineup = json.array_elements(F.when(F.isnull("reason"), F.col("record.lineup")))
    entry = F.col("entry")
    non_empty_df = sheets_df.filter(~F.array_size(lineup).eqNullSafe(0))
    player_id = json.integer_field(entry, "player_id")
    is_entry = F.isnotnull("entry_index")
    name, role = (
        F.try_variant_get(entry, f"$.{field}", "variant")
        for field in ("player_name", "position")
    )
    return non_empty_df.select(
        "*", F.posexplode_outer(lineup).alias("entry_index", "entry")
    ).select(
        *_LINEAGE_COLUMNS,
        "entry_index",
        F.coalesce(
            "reason",
            F.when(~is_entry, "no_lineup").when(player_id.isNull(), "no_player_id"),
        ).alias("reason"),
        F.when(is_entry, F.to_json(entry).cast("binary"))
        .otherwise(F.col("raw"))
        .alias("raw"),
        player_id.alias("player_id"),
        json.string_value(F.col("record.team_name")).alias("team"),
        json.string_value(name).alias("player"),
        json.integer_field(entry, "jersey_number")
        .try_cast("int")
        .alias("jersey_number"),
        json.string_value(role).alias("pitch_role"),
    )


def filter_valid_records(scanned_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid records from a scan. If ``strict``, fail the job on the first invalid file or element."""
    is_valid = F.col("reason").isNull()
    if strict:
        error_message = F.format_string(
            "%s in batch %s, file %s, element %s", "reason", *_LINEAGE_COLUMNS
        )
        is_valid = F.assert_true(is_valid, error_message).isNull()
    return scanned_df.filter(is_valid).drop("reason", "raw")


def rejected(scanned_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected records from a scan. ``element_index`` is null when an entire file was rejected."""
    return scanned_df.filter(F.col("reason").isNotNull()).select(
        *_LINEAGE_COLUMNS, "reason", "raw", *extra_columns
    )


def _scan(files: DataFrame, kind: str, elements: Column) -> DataFrame:
    """Explode each file's ``elements`` into rows, or emit one file-level reject if ``elements`` is null."""
    json.allow_duplicate_keys(files.sparkSession)
    limit_arrow_batch_size(files.sparkSession)
    payload = F.col("payload")
    file_reject = _build_element_struct(
        reason=F.when(json.is_utf8(payload), "bad_json").otherwise("bad_encoding"),
        raw=payload,
    )
    filtered_df = files.filter(F.col("object_key").startswith(f"{kind}/"))
    return filtered_df.select(
        "batch_id", "object_key", F.inline(F.coalesce(elements, F.array(file_reject)))
    )


def _parse_elements_individually(payload: Column, schema: StructType) -> Column:
    """Parse a file's elements, validating each against ``schema`` separately. Return null if the file is unreadable."""

    def parse_element(text: Column, index: Column) -> Column:
        def with_reject_reason(record: Column) -> Column:
            reason = F.when(~text.startswith("{"), "not_object").when(
                record.isNull(), "bad_field"
            )
            return _build_element_struct(index, record, reason, text.cast("binary"))

        return json.evaluate_once(
            json.parse_json_object(text, schema), with_reject_reason
        )

    return F.transform(json.document_elements(payload), parse_element)


def _build_element_struct(
    index: Column | None = None,
    record: Column | None = None,
    reason: Column | None = None,
    raw: Column | None = None,
) -> Column:
    fields = {"element_index": index, "record": record, "reason": reason, "raw": raw}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _parse_manager(entry: Column) -> Column:
    """Parse a manager's known fields into a typed struct, preserving the remaining fields as JSON."""
    manager_id = json.integer_field(entry, "id")

    def is_other_field(name: Column, value: Column) -> Column:
        is_typed = name.isin("name", "dob") | ((name == "id") & manager_id.isNotNull())
        return ~is_typed & ~F.is_variant_null(value)

    other_fields = F.map_filter(json.object_fields(entry), is_other_field)
    return F.when(
        json.is_object(entry),
        F.struct(
            manager_id.alias("id"),
            F.try_variant_get(entry, "$.name", "string").alias("name"),
            F.try_variant_get(entry, "$.dob", "string").alias("dob"),
            F.when(F.size(other_fields) > 0, F.to_json(other_fields)).alias(
                "other_fields"
            ),
        ),
    )
