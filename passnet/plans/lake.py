"""Table definitions and directory layout of a lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from passnet import schemas
from passnet.operators.matches import REVISION_FIELD
from passnet.sources.bronze import BronzeLayer
from passnet.sources.tables import Table

# The row's source batch, if known. Prevents an older batch from overwriting a newer one.
_BATCH_ID_FIELD = "batch_id STRING"


def silver_table(spark: SparkSession, folder: str) -> Table:
    """Return the silver table of pass counts. All rows for a match are replaced together."""
    return Table(
        spark,
        folder,
        f"{schemas.PASS_COUNTS_SCHEMA}, {_BATCH_ID_FIELD}",
        ("match_id",),
        unique=False,
    )


def fact_table(spark: SparkSession, folder: str) -> Table:
    """Return the gold fact table, with one pass count per match, passer and recipient."""
    return Table(
        spark,
        folder,
        f"{schemas.PASS_COUNTS_SCHEMA}, {_BATCH_ID_FIELD}",
        schemas.FACT_KEY,
    )


def match_table(spark: SparkSession, folder: str) -> Table:
    """Return the match metadata table. User-added columns are preserved across loads."""
    return Table(
        spark, folder, f"{schemas.MATCHES_SCHEMA}, {REVISION_FIELD}", ("match_id",)
    )


def appearance_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of lineup entries and passing statistics per player and match."""
    return Table(spark, folder, schemas.APPEARANCES_SCHEMA, schemas.APPEARANCE_KEY)


def quarantine_table(
    table: Table, name: str, schema: str, source_key: tuple[str, ...]
) -> Table:
    """Return a quarantine table for rows rejected from ``table``. Reloads replace entries by ``source_key``."""
    return Table(
        table.spark, f"{table.path}/quarantine/{name}", schema, source_key, unique=False
    )


@dataclass(frozen=True)
class PlayerGraph:
    """The graph's tables: players with their scores, and the edges between them."""

    spark: SparkSession
    folder: str

    @property
    def players(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/players", schemas.PLAYERS_SCHEMA, ("player",)
        )

    @property
    def edges(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/edges",
            f"{schemas.EDGES_SCHEMA}, {_BATCH_ID_FIELD}",
            schemas.EDGE_KEY,
        )


@dataclass(frozen=True)
class Lake:
    """The layers and tables stored under ``folder``. Each table is created on its first load."""

    spark: SparkSession
    folder: str

    @property
    def bronze(self) -> BronzeLayer:
        return BronzeLayer(self.spark, f"{self.folder}/bronze")

    @property
    def silver(self) -> Table:
        return silver_table(self.spark, f"{self.folder}/silver")

    @property
    def facts(self) -> Table:
        return fact_table(self.spark, f"{self.folder}/gold")

    @property
    def matches(self) -> Table:
        return match_table(self.spark, f"{self.folder}/matches")

    @property
    def appearances(self) -> Table:
        return appearance_table(self.spark, f"{self.folder}/appearances")

    @property
    def graph(self) -> PlayerGraph:
        return PlayerGraph(self.spark, f"{self.folder}/graph")

    @property
    def summaries(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/summaries",
            schemas.SUMMARIES_SCHEMA,
            ("match_id", "team"),
        )
