"""Column expressions for an event's match, type, players and pitch location."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column
from pyspark.sql import functions as F

from passnet.functions.paths import match_id_from_path

# Pitch dimensions in the source's coordinate system. x increases towards the opponent's goal.
PITCH_LENGTH = 120
PITCH_WIDTH = 80


def match_id() -> Column:
    """Derive the match id from the source file name, since event records don't include it."""
    return match_id_from_path("source_file").alias("match_id")


def team() -> Column:
    return F.col("team.name").alias("team")


def passer() -> Column:
    return F.col("player.name").alias("passer")


def recipient() -> Column:
    return F.col("pass.recipient.name").alias("recipient")


def is_pass() -> Column:
    """Check whether the event type is exactly "Pass". Other spellings show up in the event quality report."""
    return F.col("type.name") == "Pass"


def has_no_outcome() -> Column:
    """Check whether the pass outcome is null. Only failed passes have an outcome, and one with no name still counts."""
    return F.col("pass.outcome").isNull()


def is_completed_pass() -> Column:
    return is_pass() & has_no_outcome()


def x_coordinate(location_col: str) -> Column:
    return F.get(location_col, 0)


def y_coordinate(location_col: str) -> Column:
    return F.get(location_col, 1)


def is_on_pitch(location_col: str) -> Column:
    """Check whether the location's x and y coordinates are within the pitch bounds (inclusive)."""
    return x_coordinate(location_col).between(0, PITCH_LENGTH) & y_coordinate(
        location_col
    ).between(0, PITCH_WIDTH)


@dataclass(frozen=True)
class PitchGrid:
    """A grid of square pitch zones of size ``side``, numbered from 0 across the width and then along the length."""

    side: int

    @property
    def along(self) -> int:
        return ceil(PITCH_LENGTH / self.side)

    @property
    def across(self) -> int:
        return ceil(PITCH_WIDTH / self.side)

    @property
    def count(self) -> int:
        return self.along * self.across

    def of(self, location_col: str) -> Column:
        """Return the zone index, or null if out of bounds. Interior boundaries belong to the higher zone."""
        row = F.least(
            F.floor(x_coordinate(location_col) / self.side), F.lit(self.along - 1)
        )
        column = F.least(
            F.floor(y_coordinate(location_col) / self.side), F.lit(self.across - 1)
        )
        return F.when(is_on_pitch(location_col), row * self.across + column).cast("int")


def utc_year(timestamp_col: str) -> Column:
    """Extract the year in UTC, regardless of the session time zone."""
    return F.year(
        F.date_from_unix_date(
            F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
        )
    )


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the timestamp's bucket index, counting intervals of ``bucket_seconds`` from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp_col) / bucket_seconds)
