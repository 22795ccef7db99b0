"""Explicit schemas and keys. Schemas are never inferred, so fields missing from the input are read as null."""

from pyspark.sql.types import StringType, StructType, VariantType


def _build_name_struct(field_name: str = "name") -> StructType:
    return StructType().add(field_name, StringType())


def _build_event_schema(player_schema: StructType) -> StructType:
    pass_schema = (
        StructType()
        .add("recipient", player_schema)
        .add("outcome", _build_name_struct())
    )
    return (
        StructType()
        .add("type", _build_name_struct())
        .add("team", _build_name_struct())
        .add("player", player_schema)
        .add("pass", pass_schema)
    )


# Fields read from the source JSON. All other fields are ignored, and variant fields accept any JSON value.
RAW_EVENT_SCHEMA = _build_event_schema(_build_name_struct())
RAW_EVENT_WITH_IDS_SCHEMA = _build_event_schema(StructType().add("id", VariantType()))
RAW_TEAM_SHEET_SCHEMA = (
    StructType().add("team_name", VariantType()).add("lineup", VariantType())
)
RAW_MATCH_SCHEMA = (
    StructType()
    .add("match_id", VariantType())
    .add("match_date", StringType())
    .add("competition", _build_name_struct("competition_name"))
    .add("season", _build_name_struct("season_name"))
    .add(
        "home_team", _build_name_struct("home_team_name").add("managers", VariantType())
    )
    .add(
        "away_team", _build_name_struct("away_team_name").add("managers", VariantType())
    )
)

MANIFEST_SCHEMA = "batch_id STRING, ingested_at TIMESTAMP, source STRING, layer STRING, total_matches BIGINT, failed_matches BIGINT"

# Typed feeds of events and match documents.
EVENTS_SCHEMA = """
    event_id BIGINT, source_file STRING, event_index INT, match_period INT, possession INT,
    event_time TIMESTAMP, received_at TIMESTAMP, team_id BIGINT, player_id BIGINT,
    type STRUCT<name: STRING>, team STRUCT<name: STRING>, player STRUCT<name: STRING>,
    start_xy ARRAY<DOUBLE>, under_pressure BOOLEAN,
    pass STRUCT<recipient: STRUCT<name: STRING>, outcome: STRUCT<name: STRING>, height: STRUCT<name: STRING>,
                length: DOUBLE, end_xy: ARRAY<DOUBLE>>
"""
# The subset of event fields read by the streaming jobs.
LIVE_EVENTS_SCHEMA = """
    event_id BIGINT, source_file STRING, event_time TIMESTAMP, received_at TIMESTAMP,
    type STRUCT<name: STRING>, team STRUCT<name: STRING>, player STRUCT<name: STRING>,
    pass STRUCT<recipient: STRUCT<name: STRING>, outcome: STRUCT<name: STRING>>
"""
# other_fields stores any remaining manager attributes from the source as a JSON object.
MANAGERS_TYPE = (
    "ARRAY<STRUCT<id: BIGINT, name: STRING, dob: STRING, other_fields: STRING>>"
)
MATCH_DOCUMENTS_SCHEMA = f"""
    source_file STRING, doc_index INT, match_id BIGINT, match_date STRING,
    competition STRUCT<competition_name: STRING>, season STRUCT<season_name: STRING>,
    home_team STRUCT<home_team_name: STRING, managers: {MANAGERS_TYPE}>,
    away_team STRUCT<away_team_name: STRING, managers: {MANAGERS_TYPE}>,
    home_score INT, away_score INT
"""
LINEUPS_SCHEMA = """
    match_id BIGINT, team_id BIGINT, team_name STRING, player_id BIGINT, player_name STRING,
    jersey_number INT, starter BOOLEAN, pitch_role STRING
"""
SEASONS_SCHEMA = "competition_id BIGINT, season_id BIGINT, name STRING"

# Silver and gold share these columns. Silver's grain includes the team; gold's key does not.
PASS_COUNTS_SCHEMA = (
    "match_id STRING, passer STRING, recipient STRING, team STRING, pass_count BIGINT"
)
FACT_KEY = ("match_id", "passer", "recipient")
FACT_COLUMNS = (*FACT_KEY, "team", "pass_count")

MATCHES_SCHEMA = f"""
    match_id BIGINT, match_date STRING, competition STRING, season STRING, home_team STRING, away_team STRING,
    home_team_managers {MANAGERS_TYPE}, away_team_managers {MANAGERS_TYPE}
"""
MATCH_COLUMNS = (
    "match_id",
    "match_date",
    "competition",
    "season",
    "home_team",
    "away_team",
)

# Players are keyed by name only. A pair of players has a separate edge for each match.
PLAYERS_SCHEMA = "player STRING, team STRING, pagerank DOUBLE, betweenness DOUBLE"
EDGES_SCHEMA = "src STRING, dst STRING, match_id STRING, weight BIGINT"
EDGE_KEY = ("src", "dst", "match_id")

SUMMARIES_SCHEMA = "match_id STRING, team STRING, playmaker STRING, bridge STRING, summary STRING, written_by STRING"

APPEARANCES_SCHEMA = """
    match_id STRING, player_id BIGINT, team STRING, player STRING, jersey_number INT, pitch_role STRING,
    passes_made BIGINT, passes_received BIGINT
"""
APPEARANCE_KEY = ("match_id", "player_id")
