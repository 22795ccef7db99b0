"""Adapters that load dataset tables as inputs for jobs and graph algorithms."""

from pyspark.sql import DataFrame, SparkSession

from passnet.concurrency import run_concurrently
from passnet.graph.links import fact_links
from passnet.plans.lake import PlayerGraph
from passnet.sources.dataset import init_table_from_dataset, read_table, get_table_path
from passnet.sources.feed import RecordedFeed

FEED_NAME = "open-match-feed"
FEED_URL = "https://feed.example/data/"


def recorded_feed(spark: SparkSession, data_dir: str) -> RecordedFeed:
    """Return a feed that replays the dataset's ``source_responses``."""
    return RecordedFeed(FEED_NAME, read_table(spark, data_dir, "source_responses"))


def stored_links(spark: SparkSession, data_dir: str, *group_cols: str) -> DataFrame:
    """Read the stored facts as links, with one network per ``group_cols`` group or a single network if omitted."""
    return fact_links(read_table(spark, data_dir, "stored_facts"), group_cols)


def stored_graph(spark: SparkSession, data_dir: str, graph_dir: str) -> PlayerGraph:
    """Initialise a graph in ``graph_dir`` from the dataset's stored players and facts."""
    graph = PlayerGraph(spark, graph_dir)
    edge_schema = "passer STRING, recipient STRING, match_id STRING, pass_count BIGINT"
    column_mapping = {"passer": "src", "recipient": "dst", "pass_count": "weight"}
    run_concurrently(
        spark,
        lambda: init_table_from_dataset(graph.players, data_dir, "stored_players"),
        lambda: graph.edges.adopt(
            get_table_path(data_dir, "stored_facts"), edge_schema, column_mapping
        ),
    )
    return graph
