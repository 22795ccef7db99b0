"""Initialize or extend a lake from another system's CSV edge lists."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.concurrency import run_concurrently
from passnet.operators.players import facts_to_edges, new_players
from passnet.operators.ranking import greatest_per_key
from passnet.plans.graph import is_accepted, quarantine_invalid_records
from passnet.plans.lake import Lake
from passnet.plans.lease import exclusive
from passnet.schemas import FACT_COLUMNS, FACT_KEY
from passnet.scratch import materialize, scratch_scope
from passnet.sources.edge_csv import EdgeCsvReader
from passnet.sources.tables import Table

_METRIC_COLUMNS = ["records", "rejected", "facts", "passes"]
_REPORT_SCHEMA = f"file_name STRING, status STRING, {', '.join(f'{name} BIGINT' for name in _METRIC_COLUMNS)}, missing ARRAY<STRING>"


def import_edge_lists(
    spark: SparkSession, csv_dir: str, header_names: Mapping[str, str], lake_dir: str
) -> DataFrame:
    """Upsert CSV files into gold and the graph, using ``header_names`` as the column mapping.

    Facts are deduplicated by key, keeping the greatest file name, then pass count, then team. Files missing a
    required column get status 'refused'; the others get 'loaded'. The returned report, also saved to
    ``<lake_dir>/last_import``, lists each file's ``missing`` columns, its record counts, and the facts and passes
    stored from it. A sum that overflows 64 bits is null.
    """
    lake = Lake(spark, lake_dir)
    report = Table(spark, f"{lake_dir}/last_import", _REPORT_SCHEMA, ("file_name",))
    with exclusive(spark, lake_dir), scratch_scope(spark):
        reader = EdgeCsvReader(spark, csv_dir, header_names)
        records = quarantine_invalid_records(
            lake.graph, reader, reader.records(complete_files_only=True)
        )
        accepted = records.filter(is_accepted()).select("file_name", *FACT_COLUMNS)
        deduped = materialize(
            greatest_per_key(accepted, FACT_KEY, ["file_name", "pass_count", "team"])
        )
        run_concurrently(
            spark,
            lambda: lake.facts.merge(deduped.drop("file_name")),
            lambda: lake.graph.players.upsert(
                new_players(lake.graph.players.read(), accepted)
            ),
            lambda: lake.graph.edges.merge(facts_to_edges(deduped)),
        )
        stored_facts = lake.facts.read_for(deduped).join(
            deduped.select("file_name", *FACT_KEY), list(FACT_KEY)
        )
        report.replace(_build_file_report(reader.files(), records, stored_facts))
    return report.read()


def _build_file_report(
    files: DataFrame, records: DataFrame, facts: DataFrame
) -> DataFrame:
    record_stats = records.groupBy("file_name").agg(
        F.count("*").alias("records"), F.count_if(~is_accepted()).alias("rejected")
    )
    fact_stats = facts.groupBy("file_name").agg(
        F.count("*").alias("facts"), F.try_sum("pass_count").alias("passes")
    )
    joined = (
        files.join(record_stats, "file_name", "left")
        .join(fact_stats, "file_name", "left")
        .fillna(0, _METRIC_COLUMNS[:-1])
    )
    status = F.when(F.size("missing") > 0, "refused").otherwise("loaded")
    return joined.withColumns(
        {
            "status": status,
            "passes": F.when(F.col("facts") > 0, F.col("passes")).otherwise(0),
        }
    )
