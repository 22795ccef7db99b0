"""Audits of ingested files, given as rows of ``batch_id``, ``object_key`` and ``payload``.

Each audit reduces a file to a few values in the scan stage, so payloads are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passnet.functions import json
from passnet.functions.paths import match_id_from_path
from passnet.operators.frames import union_all
from passnet.scratch import materialize_measured
from passnet.sources.bronze import get_latest_files
from passnet.workers import limit_arrow_batch_size

_NESTING_LEVELS_PER_ITERATION = 3


def coverage_audit(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Report whether each match is listed and has readable events and lineups.

    Uses the latest version of each file from completed batches.
    """
    limit_arrow_batch_size(files.sparkSession)
    file_type = F.regexp_extract("object_key", "^(matches|events|lineups)/", 1)
    payload = F.col("payload")
    documents = json.document_elements(F.when(file_type == "matches", payload))
    listed_ids = F.transform(
        documents, lambda document: json.integer_member(document, "match_id")
    )
    ids_from_path = F.array(match_id_from_path("object_key"))
    match_ids = F.when(
        file_type == "matches", F.array_remove(listed_ids, 0).cast("array<string>")
    ).otherwise(ids_from_path)
    summaries = files.filter(file_type != "").select(
        "batch_id",
        "object_key",
        file_type.alias("kind"),
        json.is_document(payload).alias("readable"),
        match_ids.alias("match_ids"),
    )
    match_files = get_latest_files(
        _filter_completed_batches(summaries, manifests)
    ).withColumn("match_id", F.explode("match_ids"))

    def aggregate_file_state(target_type: str) -> Column:
        is_readable = F.bool_or(F.when(F.col("kind") == target_type, F.col("readable")))
        return (
            F.when(is_readable, "ok")
            .when(~is_readable, "unreadable")
            .otherwise("missing")
            .alias(f"{target_type}_state")
        )

    by_match = match_files.filter(F.col("match_id").isNotNull()).groupBy("match_id")
    return by_match.agg(
        F.bool_or(F.col("kind") == "matches").alias("listed"),
        aggregate_file_state("events"),
        aggregate_file_state("lineups"),
    )


def landing_changes(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Classify each file in a completed batch as 'new', 'changed' or 'identical' relative to its previous version."""
    digests = files.select(
        "object_key",
        "batch_id",
        F.sha2("payload", 256).alias("digest"),
        F.length("payload").alias("byte_count"),
    )
    # An object key appears at most once per batch, which bounds the window partition size.
    version_window = Window.partitionBy("object_key").orderBy("batch_id")
    is_unchanged = F.col("digest") == F.lag("digest").over(version_window)
    return _filter_completed_batches(digests, manifests).select(
        "object_key",
        "batch_id",
        F.lag("batch_id").over(version_window).alias("previous_batch_id"),
        F.when(is_unchanged, "identical")
        .when(~is_unchanged, "changed")
        .otherwise("new")
        .alias("status"),
        F.col("byte_count").cast("bigint"),
    )


def profile_event_schema(files: DataFrame) -> DataFrame:
    """Count occurrences and distinct files for each event field path and value type, per batch.

    Nested objects are flattened to any depth; arrays are not expanded. Each iteration flattens a few
    levels, which is enough for typical events. Deeper objects are passed to the next iteration as JSON.
    """
    json.allow_duplicate_keys(files.sparkSession)
    limit_arrow_batch_size(files.sparkSession)
    event_files = files.filter(F.col("object_key").startswith("events/"))
    elements = event_files.withColumn(
        "text", F.explode(json.document_elements(F.col("payload")))
    )
    nodes = elements.select(
        "batch_id", "object_key", json.parse_variant(F.col("text")).alias("unopened")
    ).withColumns(
        {
            "field_path": F.lit(None).cast("string"),
            "value_kind": F.lit(None).cast("string"),
            "occurrences": F.lit(1),
        }
    )
    iteration_results = []
    while True:
        for _ in range(_NESTING_LEVELS_PER_ITERATION):
            nodes = _expand_nested_objects(nodes)
        counts_per_file = nodes.groupBy(
            "batch_id",
            "object_key",
            "field_path",
            "value_kind",
            F.to_json("unopened").alias("unopened"),
        ).agg(F.sum("occurrences").alias("occurrences"))
        counts_per_file, metrics = materialize_measured(
            counts_per_file, unopened=F.count("unopened")
        )
        iteration_results.append(
            counts_per_file.filter(F.col("value_kind").isNotNull())
        )
        if not metrics["unopened"]:
            break
        unexpanded_nodes = counts_per_file.filter(F.col("unopened").isNotNull())
        nodes = unexpanded_nodes.withColumns(
            {
                "unopened": F.parse_json("unopened"),
                "value_kind": F.lit(None).cast("string"),
            }
        )
    by_field = union_all(iteration_results).groupBy(
        "batch_id", "field_path", "value_kind"
    )
    return by_field.agg(
        F.sum("occurrences").alias("occurrences"),
        F.count_distinct("object_key").alias("files"),
    )


def _expand_nested_objects(nodes: DataFrame) -> DataFrame:
    """Keep each node and add a row per field of its ``unopened`` object. A null entry represents the node itself."""
    entries = F.array_prepend(
        F.map_entries(json.object_fields(F.col("unopened"))), F.lit(None)
    )
    is_field = F.col("entry").isNotNull()
    value = F.col("entry.value")
    path = F.coalesce(
        F.concat("field_path", F.lit("."), "entry.key"), "entry.key", "field_path"
    )
    return (
        nodes.withColumn("entry", F.explode_outer(entries))
        .withColumn("field_path", path)
        .withColumn(
            "value_kind",
            F.when(is_field, json.value_kind(value)).otherwise(F.col("value_kind")),
        )
        .withColumn("unopened", F.when(F.col("value_kind") == "object", value))
        .drop("entry")
    )


def _filter_completed_batches(df: DataFrame, manifests: DataFrame) -> DataFrame:
    """Keep only rows whose batch has a manifest.

    Uses an inner join because the optimizer would push a semi-join below the projection that drops the payloads.
    """
    return df.join(manifests.select("batch_id"), "batch_id")
