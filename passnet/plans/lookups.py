"""Read-only lookups against a lake's tables. Parameters are strings, as passed on the command line."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passnet.operators import matches, players
from passnet.operators.frames import union_all
from passnet.plans.lake import Lake
from passnet.schemas import MATCH_COLUMNS

_RESULT_SCHEMA = """
    lookup STRING, match_id STRING, player STRING, recipient STRING,
    match_date STRING, home_team STRING, away_team STRING, place INT, weight BIGINT
"""


def by_id(lake: Lake, *match_ids: str) -> DataFrame:
    """ID... returns the matches with these ids."""
    return (
        lake.matches.read()
        .filter(F.col("match_id").isin(list(map(int, match_ids))))
        .select(*MATCH_COLUMNS)
    )


def between(lake: Lake, team: str, opponent: str) -> DataFrame:
    """TEAM OPPONENT returns the matches between the two teams, home or away."""
    return matches.matches_between(lake.matches.read(), team, opponent)


def competition(lake: Lake, name: str) -> DataFrame:
    """NAME returns the matches in a competition."""
    return matches.competition_matches(lake.matches.read(), name)


def latest(lake: Lake, count: str) -> DataFrame:
    """COUNT returns the given number of most recent matches."""
    return matches.latest_matches(lake.matches.read(), int(count))


def team_players(lake: Lake, team: str) -> DataFrame:
    """TEAM returns the players first seen with that team."""
    return players.team_players(lake.graph.players.read(), team)


def match_network(lake: Lake, match_id: str) -> DataFrame:
    """ID returns the edges of one match, with each player's team."""
    return players.match_network(
        lake.graph.edges.read(), lake.graph.players.read(), match_id
    )


def network(lake: Lake, team: str, opponent: str) -> DataFrame:
    """TEAM OPPONENT returns the edges of all matches between the two teams."""
    head_to_head = matches.select_with_string_id(between(lake, team, opponent))
    edges = lake.graph.edges.read_for(head_to_head).join(
        head_to_head, "match_id", "left_semi"
    )
    valid_edges = players.filter_edges_by_players(edges, lake.graph.players.read())
    return valid_edges.select(
        "match_id",
        F.col("src").alias("player"),
        F.col("dst").alias("recipient"),
        "weight",
    )


LOOKUPS: dict[str, Callable[..., DataFrame]] = {
    lookup.__name__: lookup
    for lookup in (
        by_id,
        between,
        competition,
        latest,
        team_players,
        match_network,
        network,
    )
}


def run_lookup(lake: Lake, name: str, *args: str) -> DataFrame:
    return LOOKUPS[name](lake, *args)


def run_lookups(lake: Lake, lookup_args: Mapping[str, Sequence[str]]) -> DataFrame:
    """Run several lookups and union the results, tagged by ``lookup``. Missing columns are filled with null."""

    def align_schema(df: DataFrame) -> DataFrame:
        columns = {name: F.col(name) for name in df.columns}
        schema = StructType.fromDDL(_RESULT_SCHEMA)
        return df.select(
            *(
                F.lit(columns.get(field.name)).cast(field.dataType).alias(field.name)
                for field in schema
            )
        )

    results = (
        run_lookup(lake, name, *args).withColumn("lookup", F.lit(name))
        for name, args in lookup_args.items()
    )
    return union_all(map(align_schema, results))
