"""Load and score the stored player graph."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.concurrency import run_concurrently
from passnet.graph.betweenness import betweenness, estimated_betweenness
from passnet.graph.links import merge_parallel_edges
from passnet.graph.packed import store_links
from passnet.graph.pagerank import base_score, pagerank
from passnet.graph.routing import precompute_components
from passnet.operators import players as rows
from passnet.operators.merge import classify_changes
from passnet.plans.lake import PlayerGraph, quarantine_table
from passnet.schemas import EDGE_KEY
from passnet.scratch import materialize, materialize_measured, scratch_scope
from passnet.sources.edge_csv import CSV_RECORDS_SCHEMA, EdgeCsvReader
from passnet.sources.storage import Storage
from passnet.sources.tables import MergeCounts, Table

log = logging.getLogger(__name__)


def rejected_records(graph: PlayerGraph) -> Table:
    """Return the quarantine table for rejected CSV edge records."""
    return quarantine_table(graph.edges, "records", CSV_RECORDS_SCHEMA, ("file_name",))


def load_graph(
    spark: SparkSession,
    csv_dir: str,
    graph_dir: str,
    strict: bool = False,
    header_names: Mapping[str, str] | None = None,
) -> MergeCounts | None:
    """Insert new players from CSV edge lists into the graph and upsert one edge per player pair and match.

    If ``csv_dir`` is missing, log an error and return None without writing. See ``EdgeCsvReader`` for the options.
    """
    if not Storage(spark).exists(csv_dir):
        log.error("no edge lists at %s; the graph is unchanged", csv_dir)
        return None
    graph = PlayerGraph(spark, graph_dir)
    with scratch_scope(spark):
        reader = EdgeCsvReader(spark, csv_dir, header_names)
        records = quarantine_invalid_records(
            graph, reader, reader.records(strict)
        ).filter(is_accepted())
        graph.players.upsert(rows.new_players(graph.players.read(), records))
        merge_counts = graph.edges.merge(rows.records_to_edges(records))
    log.info("edges: %d inserted, %d modified", *merge_counts)
    return merge_counts


def upsert_known_edges(spark: SparkSession, csv_dir: str, graph_dir: str) -> DataFrame:
    """Upsert the CSV edges between existing players and return every edge with its merge ``action``.

    Records that reference any other player are quarantined as 'unknown_player'.
    """
    graph = PlayerGraph(spark, graph_dir)
    reader = EdgeCsvReader(spark, csv_dir)
    records = quarantine_invalid_records(
        graph, reader, rows.mark_unknown_players(reader.records(), graph.players.read())
    )
    existing_edges = graph.edges.read()
    incoming_edges = rows.records_to_edges(records.filter(is_accepted()))
    graph.edges.merge(incoming_edges)
    weight = F.coalesce("new.weight", "old.weight").alias("weight")
    return classify_changes(existing_edges, incoming_edges, EDGE_KEY).select(
        *EDGE_KEY, weight, "action"
    )


def merge_facts(
    graph: PlayerGraph, facts: DataFrame, revision: str | None = None
) -> None:
    """Insert new players from ``facts``, then upsert the facts as edges."""
    graph.players.upsert(rows.new_players(graph.players.read(), facts))
    graph.edges.merge(
        rows.facts_to_edges(facts, *([revision] if revision else [])), revision
    )


def score_players(
    players: DataFrame, edges: DataFrame, pivots: int | None = None
) -> DataFrame:
    """Return ``players`` with ``pagerank`` and ``betweenness`` recomputed from the edges between them in all matches.

    Exact betweenness is quadratic in the size of a connected component; set ``pivots`` to approximate it instead.
    """
    links, size = store_links(
        rows.filter_edges_by_players(merge_parallel_edges(edges), players)
    )
    links = precompute_components(links, size)
    pagerank_df, betweenness_df = run_concurrently(
        players.sparkSession,
        lambda: pagerank(links, stored=size),
        lambda: materialize(
            estimated_betweenness(links, pivots)
            if pivots
            else betweenness(links, stored=size)
        ),
    )
    scored = (
        players.drop("pagerank", "betweenness")
        .join(pagerank_df, "player", "left")
        .join(betweenness_df, "player", "left")
    )
    return scored.fillna({"pagerank": base_score(), "betweenness": 0.0})


def score_graph(
    spark: SparkSession, graph_dir: str, pivots: int | None = None
) -> DataFrame:
    """Update every player's stored centrality scores, preserving other columns, and return the players."""
    graph = PlayerGraph(spark, graph_dir)
    with scratch_scope(spark):
        graph.players.replace(
            score_players(graph.players.read(), graph.edges.read(), pivots)
        )
    return graph.players.read()


def load_and_rank(
    spark: SparkSession,
    csv_dir: str,
    graph_dir: str,
    size: int = 5,
    pivots: int | None = None,
) -> DataFrame:
    """Load the edge lists, score all players, and return the top ``size`` playmakers from the stored scores."""
    if load_graph(spark, csv_dir, graph_dir) is not None:
        score_graph(spark, graph_dir, pivots)
    return rows.leaderboard(PlayerGraph(spark, graph_dir).players.read(), size)


def is_accepted() -> Column:
    return F.col("status") == "ok"


def quarantine_invalid_records(
    graph: PlayerGraph, reader: EdgeCsvReader, records: DataFrame
) -> DataFrame:
    """Materialize and return ``records``. The rejected ones replace all quarantine entries for the reader's files."""
    records, metrics = materialize_measured(records, bad=F.count_if(~is_accepted()))
    quarantine = rejected_records(graph)
    rejected = records.filter(~is_accepted())
    if metrics["bad"]:
        log.warning(
            "%d of %d CSV records were set aside", metrics["bad"], metrics["rows"]
        )
        quarantine.upsert(rejected)
    if quarantine.version() > bool(metrics["bad"]):
        clean_files = reader.files().join(
            rejected.select("file_name").distinct(), "file_name", "left_anti"
        )
        if not quarantine.read().join(clean_files, "file_name", "left_semi").isEmpty():
            quarantine.replace(
                quarantine.read().join(clean_files, "file_name", "left_anti")
            )
    return records
