"""Read datasets: folders with one Parquet table, ``<name>.parquet``, per input type."""

from pyspark.sql import DataFrame, SparkSession

from passnet import schemas
from passnet.sources.tables import Table

TABLE_SCHEMAS = {
    "match_events": schemas.EVENTS_SCHEMA,
    "match_docs": schemas.MATCH_DOCUMENTS_SCHEMA,
    "lineups": schemas.LINEUPS_SCHEMA,
    "seasons": schemas.SEASONS_SCHEMA,
    "source_responses": "source_path STRING, http_status INT, body BINARY",
    "bronze_files": "object_key STRING, batch_id STRING, payload BINARY",
    "manifests": "batch_id STRING, ingested_at TIMESTAMP, source STRING, layer STRING",
    "edge_csv_files": "file_name STRING, csv_text STRING",
    "stored_facts": schemas.PASS_COUNTS_SCHEMA,
    "stored_matches": f"{schemas.MATCHES_SCHEMA}, note STRING",
    "stored_players": "player STRING, team STRING",
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def init_table_from_dataset(table: Table, data_dir: str, name: str) -> Table:
    """Initialize a new keyed ``table`` from a dataset table without modifying the source."""
    table.adopt(get_table_path(data_dir, name), TABLE_SCHEMAS[name])
    return table
