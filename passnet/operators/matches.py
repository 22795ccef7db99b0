"""Flatten source documents into match metadata, and look up matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.operators.ranking import greatest_per_key, top_n
from passnet.schemas import MATCH_COLUMNS

# A document's lineage. Later revisions sort higher.
REVISION_FIELD = (
    "revision STRUCT<batch_id: STRING, source_file: STRING, doc_index: INT>"
)


def has_valid_match_id() -> Column:
    """Check that ``match_id`` is neither null nor 0, the values the source sends for a missing id."""
    return F.coalesce(F.col("match_id") != 0, F.lit(False))


def match_metadata(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the latest document for each match into a single row with its ``revision``.

    A missing parent struct yields null, and a missing manager list an empty array. ``extra_cols`` are passed through.
    """
    batch_id = (
        F.col("batch_id")
        if "batch_id" in documents.columns
        else F.lit(None).cast("string")
    )
    flattened = documents.filter(has_valid_match_id()).select(
        "match_id",
        "match_date",
        *(
            F.col(f"{parent}.{parent}_name").alias(parent)
            for parent in MATCH_COLUMNS[2:]
        ),
        *(
            F.coalesce(f"{side}.managers", F.array()).alias(f"{side}_managers")
            for side in ("home_team", "away_team")
        ),
        *extra_cols,
        F.struct(batch_id.alias("batch_id"), "source_file", "doc_index").alias(
            "revision"
        ),
    )
    return greatest_per_key(flattened, ["match_id"], ["revision"])


def with_manager_names(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Format matches for display, reducing each team's managers to their names."""
    return matches.select(
        *MATCH_COLUMNS,
        F.col("home_team_managers.name").alias("home_managers"),
        F.col("away_team_managers.name").alias("away_managers"),
        *extra_cols,
    )


def select_with_string_id(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` along with ``match_id`` cast to string, the type used in facts and file names."""
    return df.select(F.col("match_id").cast("string").alias("match_id"), *columns)


def with_match_date(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``match_date``, dropping rows whose match has no known date."""
    return df.join(
        select_with_string_id(
            matches.filter(F.col("match_date").isNotNull()), "match_date"
        ),
        "match_id",
    )


def matches_by_id(matches: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return one row per distinct ``match_id`` in ``requested_ids``, with its metadata and a ``found`` flag."""
    metadata = matches.select(*MATCH_COLUMNS, F.lit(True).alias("found"))
    return (
        requested_ids.select("match_id")
        .distinct()
        .join(metadata, "match_id", "left")
        .fillna({"found": False})
    )


def matches_between(
    matches: DataFrame, team: str, opponent: str, either_venue: bool = True
) -> DataFrame:
    """Return the matches between two teams. If ``either_venue`` is false, ``team`` must be the home team."""

    def is_matchup(home: str, away: str) -> Column:
        return (F.col("home_team") == home) & (F.col("away_team") == away)

    condition = (
        is_matchup(team, opponent) | is_matchup(opponent, team)
        if either_venue
        else is_matchup(team, opponent)
    )
    return matches.filter(condition).select(*MATCH_COLUMNS)


def competition_matches(matches: DataFrame, competition: str) -> DataFrame:
    """Return a competition's matches across all seasons."""
    return matches.filter(F.col("competition") == competition).select(*MATCH_COLUMNS)


def latest_matches(matches: DataFrame, count: int) -> DataFrame:
    """Return the latest matches, ranked by ``place``. Dates sort as strings, which is chronological for ISO dates."""
    order_by = [F.col("match_date").desc_nulls_last(), "match_id"]
    return top_n(matches.select(*MATCH_COLUMNS), count, order_by).select(
        "place", *MATCH_COLUMNS
    )
