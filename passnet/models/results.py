"""Home win prediction from both teams' passing statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.models.completion import pass_geometry
from passnet.models.logistic import fit_probability, indicator
from passnet.operators.keys import has_null
from passnet.operators.matches import select_with_string_id, match_metadata
from passnet.scratch import materialize


def predict_home_wins(
    events: DataFrame, documents: DataFrame, season: str
) -> DataFrame:
    """Train on all other seasons and predict the ``probability`` of a ``home_win`` for each match in ``season``.

    The features are the home-minus-away differences in pass volume, completion rate and territory. Non-pass events
    only establish that a match was recorded: a team with no passes has volume 0 whether or not it has other events.
    """
    is_pass = event.is_pass()
    geometry = pass_geometry(fill=False)
    metrics = {
        "volume": F.log1p(F.count_if(event.is_completed_pass())),
        "completion": F.avg(F.when(is_pass, indicator(event.has_no_outcome()))),
        "territory": F.avg(F.when(is_pass, geometry["end_x"])),
    }
    team_stats = events.groupBy(event.match_id(), event.team()).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )

    required_cols = ["season", "home_team", "away_team", "home_score", "away_score"]
    results = select_with_string_id(
        match_metadata(documents, "home_score", "away_score").filter(
            ~has_null(required_cols)
        ),
        *required_cols
    )

    def home_away_diff(metric: str) -> Column:
        home = F.max(F.when(F.col("team") == F.col("home_team"), F.col(metric)))
        away = F.max(F.when(F.col("team") == F.col("away_team"), F.col(metric)))
        if metric == "volume":
            home = F.zeroifnull(home)
            away = F.zeroifnull(away)
        return F.coalesce(home - away, F.lit(0.0)).alias(metric)

    home_win = (F.col("home_score") > F.col("away_score")).alias("home_win")
    matches = materialize(
        team_stats.join(results, "match_id")
        .groupBy("match_id", "season", home_win)
        .agg(*map(home_away_diff, metrics))
    )
    is_holdout = F.col("season") == season
    features = {name: F.col(name) for name in metrics}
    probability = fit_probability(
        matches.filter(~is_holdout), F.col("home_win"), features, penalty=0.02
    )
    predictions = matches.filter(is_holdout).withColumn("probability", probability)
    return predictions.select(
        F.col("match_id").cast("bigint"), "home_win", "probability"
    )
