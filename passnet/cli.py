"""Command line: ``python -m passnet <job> ...``, or ``spark-submit`` with ``passnet/__main__.py``."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from passnet.models.summaries import build_tactical_briefs, generate_summaries
from passnet.operators.players import leaderboard
from passnet.plans import (
    appearances,
    edge_import,
    gold,
    graph,
    ingestion,
    lookups,
    metadata,
    refresh,
    silver,
)
from passnet.plans.lake import Lake
from passnet.queries.catalogue import all_queries
from passnet.schemas import LIVE_EVENTS_SCHEMA, MATCH_DOCUMENTS_SCHEMA
from passnet.scratch import scratch_scope
from passnet.session import build_session
from passnet.sources.database import Database, export_facts
from passnet.sources.feed import WebFeed
from passnet.sources.language_model import ChatModel
from passnet.streaming import events
from passnet.streaming.arrivals import refresh_on_arrival
from passnet.streaming.leaderboards import stream_leaderboard_history
from passnet.streaming.matches import keep_match_metadata
from passnet.streaming.runner import read_parquet_stream

_MAX_DISPLAY_ROWS = 100

# The tables that can follow a live feed, each with its job and the feed's schema.
_STREAMING_TABLES = {
    "counts": (events.keep_pass_counts, LIVE_EVENTS_SCHEMA),
    "windows": (events.keep_team_windows, LIVE_EVENTS_SCHEMA),
    "spells": (events.keep_passing_spells, LIVE_EVENTS_SCHEMA),
    "receipts": (events.keep_pass_receipts, LIVE_EVENTS_SCHEMA),
    "matches": (keep_match_metadata, MATCH_DOCUMENTS_SCHEMA),
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download seasons from a web source into a new bronze batch."""
    seasons = spark.createDataFrame(
        args.season, "competition_id BIGINT, season_id BIGINT"
    )
    feed = WebFeed(
        args.source_name or args.url, args.url, args.concurrency, args.timeout
    )
    bronze_dir = Lake(spark, args.lake).bronze.folder
    report = ingestion.ingest(
        feed, seasons, bronze_dir, args.batch_id, args.match_id, args.match_limit
    )
    report.groupBy("status").count().show()


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the pass counts and their CSV copy from bronze."""
    lake = Lake(spark, args.lake)
    silver.build_silver(spark, lake.bronze.folder, lake.silver.path)


def _matches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the landed match lists into the match metadata."""
    lake = Lake(spark, args.lake)
    metadata.load_match_metadata(
        spark,
        lake.bronze.folder,
        lake.matches.path,
        args.competition_id,
        args.season_id,
    )


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert silver into the fact table."""
    lake = Lake(spark, args.lake)
    gold.load_gold(spark, lake.silver.path, lake.facts.path)


def _graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV edge lists into the player graph, score it and show the leaders."""
    lake = Lake(spark, args.lake)
    csv_dir = args.csv or f"{lake.silver.path}/csv"
    graph.load_and_rank(spark, csv_dir, lake.graph.folder, args.size, args.pivots).show(
        args.size, truncate=False
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load another system's edge lists into gold and the graph, and report what became of each file."""
    _write_or_show(
        edge_import.import_edge_lists(spark, args.csv, dict(args.column), args.lake),
        args.output,
    )


def _appearances(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert each player's team-sheet entry and passing in each match from the landed lineups."""
    lake = Lake(spark, args.lake)
    appearances.load_appearances(spark, lake.bronze.folder, lake.appearances.path)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a question about matches, squads or networks from the stored tables."""
    _write_or_show(
        lookups.run_lookup(Lake(spark, args.lake), args.name, *args.parameters),
        args.output,
    )


def _leaders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the leading playmakers from the stored scores."""
    leaderboard(Lake(spark, args.lake).graph.players.read(), args.size).show(
        args.size, truncate=False
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh every table from all finished batches."""
    refresh.full_refresh(spark, args.lake, args.pivots)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the batches that have finished since the last run, and with --every keep doing so."""
    refresh_on_arrival(
        spark, args.lake, args.every, pivots=args.pivots
    ).awaitTermination()


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record the leading playmakers as they stood after each finished batch."""
    bronze_dir = Lake(spark, args.lake).bronze.folder
    stream_leaderboard_history(
        spark, bronze_dir, f"{args.lake}/history", args.size, args.every
    ).awaitTermination()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the facts as a table of the session's catalog."""
    gold.publish_facts(
        Lake(spark, args.lake).facts.read(),
        f"{args.lake}/serving/{args.table}",
        args.table,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the facts into a database, signing in with PASSNET_DB_USER and PASSNET_DB_PASSWORD if they are set."""
    login = {
        name: os.environ.get(f"PASSNET_DB_{name.upper()}")
        for name in ("user", "password")
    }
    database = Database(
        args.jdbc_url, {name: value for name, value in login.items() if value}
    )
    with scratch_scope(spark):
        export = export_facts(Lake(spark, args.lake).facts.read(), database, args.table)
        print(f"{export.written} facts written, {export.rejected.count()} rejected")


def _summarise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a tactical summary of each team in each match, phrased by a language model if one is named."""
    lake = Lake(spark, args.lake)
    model = ChatModel(*args.model) if args.model else None
    with scratch_scope(spark):
        lake.summaries.replace(
            generate_summaries(
                build_tactical_briefs(lake.facts.read(), lake.matches.read()), model
            )
        )


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from a folder in which Parquet files of events or match documents arrive."""
    job, schema = _STREAMING_TABLES[args.table]
    job(
        read_parquet_stream(spark, args.feed, schema), args.output, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a dataset folder, and show or store its result."""
    with scratch_scope(spark):
        _write_or_show(all_queries()[args.name](spark, args.dataset), args.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _season(text: str) -> tuple[int, int]:
    competition_id, season_id = text.split("/")
    return int(competition_id), int(season_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "passnet", description="Football passing networks on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def shared(*names: str, **details) -> argparse.ArgumentParser:
        holder = argparse.ArgumentParser(add_help=False)
        holder.add_argument(*names, **details)
        return holder

    def command(
        job: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = jobs.add_parser(
            job.__name__.lstrip("_"),
            help=job.__doc__,
            description=job.__doc__,
            parents=options,
        )
        added.set_defaults(job=job)
        return added

    lake = shared("lake", help="the lake's folder")
    size = shared("--size", type=int, default=5, help="players on the leaderboard")
    pivots = shared(
        "--pivots",
        type=int,
        help="estimate betweenness from so many players per component",
    )
    every = shared(
        "--every",
        metavar="INTERVAL",
        help="keep watching at this interval, such as '10 minutes'",
    )
    table = shared("--table", default="fact_passes", help="the table's name")
    output = shared(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )

    option = command(_ingest, lake).add_argument
    option(
        "--url", required=True, help="the address under which competitions.json lies"
    )
    option(
        "--season",
        required=True,
        action="append",
        type=_season,
        metavar="COMPETITION_ID/SEASON_ID",
    )
    option(
        "--source-name",
        help="the source's name in the manifest; by default its address",
    )
    option("--batch-id", help="give the id of a stopped batch to finish it")
    option(
        "--match-id", action="append", type=int, help="only this match; may be repeated"
    )
    option("--match-limit", type=int, help="only so many matches")
    option(
        "--concurrency",
        type=int,
        default=WebFeed.concurrency,
        help="requests at a time",
    )
    option(
        "--timeout",
        type=float,
        default=WebFeed.timeout_seconds,
        help="seconds per request",
    )

    command(_refresh, lake, pivots)
    command(_watch, lake, every, pivots)
    command(_silver, lake)
    option = command(_matches, lake).add_argument
    option("--competition-id", type=int, help="only this competition's lists")
    option("--season-id", type=int, help="only this season's lists")
    command(_gold, lake)
    command(_graph, lake, size, pivots).add_argument(
        "--csv", help="a folder of edge lists; by default silver's copy"
    )
    option = command(_import, lake, output).add_argument
    option("csv", help="a folder of edge lists")
    option(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("OURS", "THEIRS"),
        help="the files' name for it",
    )
    command(_appearances, lake)
    command(_leaders, lake, size)
    command(_history, lake, size, every)
    command(_publish, lake, table)
    command(_export, lake, table).add_argument(
        "--jdbc-url", required=True, help="the database's address"
    )
    command(_summarise, lake).add_argument(
        "--model", nargs=2, metavar=("URL", "NAME"), help="a chat endpoint"
    )

    option = command(_live, every).add_argument
    option("table", choices=_STREAMING_TABLES)
    option("feed", help="the folder in which files arrive")
    option("output", help="the table's folder")

    def menu(
        job: argparse.ArgumentParser, choices: dict[str, Callable]
    ) -> argparse.ArgumentParser:
        job.formatter_class = argparse.RawDescriptionHelpFormatter
        job.epilog = "\n".join(
            f"{name}: {function.__doc__.splitlines()[0]}"
            for name, function in choices.items()
        )
        job.add_argument(
            "name", choices=choices, metavar="name", help="one of those below"
        )
        return job

    menu(command(_lookup, lake, output), lookups.LOOKUPS).add_argument(
        "parameters", nargs="+", help="as it asks"
    )
    option = menu(command(_query, output), all_queries()).add_argument
    option("dataset", help="a folder with one Parquet table per kind of input")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the job that ``arguments``, by default those of the process, ask for."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("passnet").setLevel(logging.INFO)
    args.job(spark or build_session(), args)
