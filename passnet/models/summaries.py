"""Tactical text summaries. Spark computes the statistics, and a caller-supplied language model writes the text."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.functions.numbers import SCORE_PLACES
from passnet.graph.betweenness import betweenness
from passnet.graph.links import MATCH_TEAM_KEY, fact_links
from passnet.graph.pagerank import pagerank
from passnet.operators.matches import select_with_string_id
from passnet.scratch import materialize

INSTRUCTION = (
    "You are a football analyst. In three sentences, describe how this team built its play "
    "and who mattered most. Use only these facts:"
)


def build_tactical_briefs(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``playmaker``, the ``bridge`` (if any) and a text ``brief`` for each team in each match."""
    group_key = list(MATCH_TEAM_KEY)
    links = materialize(fact_links(facts, group_key))

    def get_top_player(
        scores: DataFrame, score_col: str, output_col: str, *extra_aggs: Column
    ) -> DataFrame:
        sort_key = F.when(
            F.col(score_col) > 0,
            F.struct((-F.round(score_col, SCORE_PLACES)).alias("rank"), "player"),
        )
        return scores.groupBy(*group_key).agg(
            F.min(sort_key)["player"].alias(output_col), *extra_aggs
        )

    totals = links.groupBy(*group_key).agg(
        F.sum("weight").alias("passes"),
        F.min(F.struct((-F.col("weight")).alias("rank"), "src", "dst")).alias("main"),
    )
    network_stats = (
        totals.join(
            get_top_player(
                pagerank(links, group_key),
                "pagerank",
                "playmaker",
                F.count("*").alias("players"),
            ),
            group_key,
        )
        .join(
            get_top_player(betweenness(links, group_key), "betweenness", "bridge"),
            group_key,
        )
        .join(
            select_with_string_id(
                matches, "match_date", "competition", "home_team", "away_team"
            ),
            "match_id",
            "left",
        )
    )
    return network_stats.select(
        *group_key, "playmaker", "bridge", _format_brief().alias("brief")
    )


def generate_summaries(
    briefs: DataFrame, model: Callable[[str], str] | None = None, concurrency: int = 4
) -> DataFrame:
    """Add a ``summary`` and its origin, ``written_by``: 'model', or 'template' if the brief is used verbatim.

    ``model`` maps a prompt to text. It is called eagerly on the executors, by ``concurrency`` tasks at a time.
    """
    if model is None:
        return briefs.withColumns(
            {"summary": F.col("brief"), "written_by": F.lit("template")}
        )

    @F.pandas_udf("string")
    def summarise(texts: pd.Series) -> pd.Series:
        return texts.map(lambda brief: model(f"{INSTRUCTION}\n{brief}"))

    summaries = briefs.repartition(concurrency).withColumn(
        "summary", summarise("brief")
    )
    return materialize(summaries.withColumn("written_by", F.lit("model")))


def _format_brief() -> Column:
    """Build the brief text, omitting any phrase that contains a null value."""

    def concat_parts(*parts: Column | str) -> Column:
        return F.concat(
            *(F.lit(part) if isinstance(part, str) else part for part in parts)
        )

    team = F.col("team")
    home = F.col("home_team")
    away = F.col("away_team")
    return F.concat_ws(
        "",
        concat_parts(
            team,
            " completed ",
            F.format_number("passes", 0),
            " passes among ",
            F.col("players"),
            " players",
        ),
        F.when(team == home, concat_parts(" at home to ", away)).when(
            team == away, concat_parts(" away at ", home)
        ),
        concat_parts(" in the ", F.col("competition")),
        concat_parts(" on ", F.col("match_date")),
        concat_parts(". Play ran through ", F.col("playmaker"), "."),
        concat_parts(" The shortest routes most often led over ", F.col("bridge"), "."),
        concat_parts(
            " The most used link was ", F.col("main.src"), " to ", F.col("main.dst")
        ),
        concat_parts(
            ", with ", F.format_number(-F.col("main.rank"), 0), " of the passes."
        ),
    )
