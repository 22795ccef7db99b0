"""Point-in-time playmaker leaderboards, one per ingestion batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passnet.graph.packed import store_links
from passnet.graph.pagerank import top_playmakers
from passnet.operators.frames import frame_from_strings
from passnet.operators.passes import counts_to_facts
from passnet.plans.refresh import BatchCommitLog
from passnet.plans.silver import count_passes_by_batch
from passnet.schemas import FACT_KEY, PASS_COUNTS_SCHEMA
from passnet.scratch import materialize, scratch_scope
from passnet.sources.bronze import BronzeLayer
from passnet.sources.tables import Table
from passnet.streaming.arrivals import BATCHES_PER_TRIGGER, stream_completed_batches

_FACTS_SCHEMA = f"{PASS_COUNTS_SCHEMA}, batch_id STRING"
_WEIGHTS_SCHEMA = "batch_id STRING, src STRING, dst STRING, weight DOUBLE"


def get_leaderboard_table(spark: SparkSession, history_dir: str) -> Table:
    """Return the output table of ``stream_leaderboard_history``."""
    schema = "batch_id STRING, place INT, player STRING, pagerank DOUBLE"
    return Table(
        spark, f"{history_dir}/leaderboards", schema, ("batch_id",), unique=False
    )


def stream_leaderboard_history(
    spark: SparkSession,
    bronze_dir: str,
    history_dir: str,
    size: int = 5,
    interval: str | None = None,
    per_trigger: int = BATCHES_PER_TRIGGER,
) -> StreamingQuery:
    """Record the top players of the cumulative pass graph as of each completed batch, in batch id order.

    Link weights are stored as of the latest batch, so a trigger reads only those, its own facts, and the prior facts
    of re-ingested matches. Each leaderboard is written once, unless a batch with a lower id completes out of order and
    invalidates it. Only that case requires a full scan of the facts.
    """
    bronze = BronzeLayer(spark, bronze_dir)
    commit_log = BatchCommitLog(spark, history_dir)
    fact_table = Table(
        spark,
        f"{history_dir}/facts",
        _FACTS_SCHEMA,
        ("match_id", "batch_id"),
        unique=False,
    )
    weight_table = Table(
        spark, f"{history_dir}/weights", _WEIGHTS_SCHEMA, ("src", "dst"), unique=False
    )

    def update_leaderboards(incoming_ids: list[str]) -> None:
        completed_df = bronze.manifests().select("batch_id")
        committed_df = commit_log.read()
        batch_id = F.col("batch_id")
        eligible_df = completed_df.filter(
            batch_id <= max([*incoming_ids, _newest(committed_df) or ""])
        )
        if not (
            pending_ids := _collect_sorted_batch_ids(
                eligible_df.join(committed_df, "batch_id", "left_anti")
            )
        ):
            return
        with scratch_scope(spark):
            files_df = materialize(
                bronze.files(
                    "events", frame_from_strings(spark, "batch_id", pending_ids)
                )
            )
            new_facts_df = materialize(
                counts_to_facts(
                    count_passes_by_batch(bronze, files_df, fact_table), ["batch_id"]
                )
            )
            fact_table.upsert(new_facts_df)
            if (
                high_water_mark := _newest(weight_table.read())
            ) is not None and high_water_mark < pending_ids[0]:
                deltas_df = weight_table.read().unionByName(
                    _compute_weight_deltas(fact_table.read_for(new_facts_df)).filter(
                        batch_id > high_water_mark
                    )
                )
            else:
                deltas_df = _compute_weight_deltas(fact_table.read())
            batch_ids = _collect_sorted_batch_ids(
                eligible_df.filter(batch_id >= pending_ids[0])
            )
            links_df, stored = store_links(compute_links_as_of(deltas_df, batch_ids))
            get_leaderboard_table(spark, history_dir).upsert(
                top_playmakers(links_df, ["batch_id"], size, stored)
            )
            weight_table.replace(links_df.filter(batch_id == batch_ids[-1]))
        for pending_id in pending_ids:
            commit_log.add(pending_id)

    return stream_completed_batches(
        bronze, update_leaderboards, history_dir, interval, per_trigger
    )


def compute_links_as_of(deltas_df: DataFrame, batch_ids: Sequence[str]) -> DataFrame:
    """Sum ``deltas_df`` into cumulative link weights as of each of ``batch_ids``, which must be in ascending order.

    Deltas from earlier batches are assigned to the first id. Each weight is repeated only over its validity range.
    """
    id_array = F.lit(list(batch_ids))
    window_spec = Window.partitionBy("src", "dst").orderBy("since")
    valid_from = F.greatest(
        F.array_position(id_array, F.col("batch_id")).cast("int"), F.lit(1)
    ).alias("since")
    in_scope_df = deltas_df.filter(F.col("batch_id") <= batch_ids[-1])
    batch_deltas_df = in_scope_df.groupBy("src", "dst", valid_from).agg(
        F.sum("weight").alias("by")
    )
    valid_to = F.lead("since", default=len(batch_ids) + 1).over(window_spec) - 1
    ranges_df = batch_deltas_df.withColumns(
        {
            "weight": F.sum("by").over(window_spec),
            "numbers": F.sequence("since", valid_to),
        }
    )
    exploded_df = ranges_df.withColumn("number", F.explode("numbers"))
    return exploded_df.select(
        F.element_at(id_array, F.col("number")).alias("batch_id"),
        "src",
        "dst",
        "weight",
    )


def _compute_weight_deltas(facts_df: DataFrame) -> DataFrame:
    """Compute each fact's change in link weight relative to the previous batch with the same fact key."""
    previous_count = F.lag("pass_count", default=0).over(
        Window.partitionBy(*FACT_KEY).orderBy("batch_id")
    )
    delta = (F.col("pass_count") - previous_count).cast("double")
    return facts_df.select("batch_id", "passer", "recipient", delta).toDF(
        "batch_id", "src", "dst", "weight"
    )


def _newest(df: DataFrame) -> str | None:
    return df.agg(F.max("batch_id")).first()[0]


def _collect_sorted_batch_ids(batches_df: DataFrame) -> list[str]:
    return sorted({row.batch_id for row in batches_df.collect()})
