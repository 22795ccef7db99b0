"""Load silver into the gold fact table and publish it for dashboards."""

import logging

from pyspark.sql import DataFrame, SparkSession

from passnet.concurrency import run_concurrently
from passnet.operators.passes import (
    filter_valid_counts,
    validate_counts,
    filter_invalid_counts,
)
from passnet.plans.lake import fact_table, quarantine_table, silver_table
from passnet.plans.silver import read_silver
from passnet.schemas import FACT_COLUMNS, FACT_KEY, PASS_COUNTS_SCHEMA
from passnet.scratch import materialize, scratch_scope
from passnet.sources.tables import MergeCounts, Table

log = logging.getLogger(__name__)

_TEAM_SUMMARY_SQL = """
    SELECT team,
           count(DISTINCT match_id) AS matches,
           count(DISTINCT passer) AS passers,
           count(*) AS fact_rows,
           sum(pass_count) AS passes,
           sum(pass_count) / count(DISTINCT match_id) AS passes_per_match
    FROM IDENTIFIER(:name)
    GROUP BY team
"""


def rejected_counts(facts: Table) -> Table:
    """Return the quarantine table for pass counts that violate the fact key constraint."""
    return quarantine_table(
        facts,
        "counts",
        f"{PASS_COUNTS_SCHEMA}, batch_id STRING, reason STRING",
        ("batch_id", "match_id"),
    )


def load_gold(spark: SparkSession, silver_dir: str, table_dir: str) -> MergeCounts:
    """Upsert silver into the fact table, creating it if needed. Counts are overwritten and no facts are deleted."""
    silver = silver_table(spark, silver_dir)
    if not silver.version():
        raise FileNotFoundError(f"no silver table in {silver_dir}")
    with scratch_scope(spark):
        return upsert_facts(
            fact_table(spark, table_dir),
            materialize(validate_counts(read_silver(silver))),
        )


def upsert_facts(table: Table, validated: DataFrame) -> MergeCounts:
    """Merge the valid pass counts in ``validated`` into the table and quarantine the invalid ones."""
    merge_counts, rejected_row_count = run_concurrently(
        table.spark,
        lambda: table.merge(filter_valid_counts(validated)),
        lambda: rejected_counts(table).upsert(filter_invalid_counts(validated)),
    )
    log.info(
        "gold: %d inserted, %d modified, %d set aside",
        *merge_counts,
        rejected_row_count,
    )
    return merge_counts


def publish_facts(
    facts: DataFrame, serving_dir: str, table_name: str = "fact_passes"
) -> None:
    """Publish a snapshot of ``facts`` as a catalog table. Queries see the previous one until the write completes."""
    spark = facts.sparkSession
    snapshots = Table(spark, serving_dir, PASS_COUNTS_SCHEMA, FACT_KEY)
    snapshots.replace(facts.select(*FACT_COLUMNS))
    (location,) = snapshots.current_folders()
    if spark.catalog.tableExists(table_name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
            {"name": table_name, "location": location},
        )
        spark.catalog.refreshTable(table_name)
    else:
        spark.catalog.createTable(
            table_name, location, "parquet", snapshots.read().schema
        )


def team_summary(spark: SparkSession, table_name: str = "fact_passes") -> DataFrame:
    """Return per-team dashboard totals from the published table."""
    return spark.sql(_TEAM_SUMMARY_SQL, {"name": table_name})
