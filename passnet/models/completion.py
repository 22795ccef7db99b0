"""Pass completion probability model."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.functions.events import PITCH_LENGTH, PITCH_WIDTH
from passnet.models.logistic import clamp, fit_probability, indicator

_DEFAULT_PASS_LENGTH = 20.0


def pass_geometry(fill: bool) -> dict[str, Column]:
    """Return pass coordinates and length, clamped to the pitch. With ``fill``, impute defaults for missing values."""

    def clamp_to_pitch(value: Column, upper_bound: int, default: float) -> Column:
        return clamp(value, 0, upper_bound, default if fill else None)

    return {
        "start_x": clamp_to_pitch(
            event.x_coordinate("start_xy"), PITCH_LENGTH, PITCH_LENGTH / 2
        ),
        "start_y": clamp_to_pitch(
            event.y_coordinate("start_xy"), PITCH_WIDTH, PITCH_WIDTH / 2
        ),
        "end_x": clamp_to_pitch(
            event.x_coordinate("pass.end_xy"), PITCH_LENGTH, PITCH_LENGTH / 2
        ),
        "end_y": clamp_to_pitch(
            event.y_coordinate("pass.end_xy"), PITCH_WIDTH, PITCH_WIDTH / 2
        ),
        "length": clamp_to_pitch(
            F.col("pass.length"), PITCH_LENGTH, _DEFAULT_PASS_LENGTH
        ),
    }


def predict_completion(events: DataFrame, train_before: datetime) -> DataFrame:
    """Train on passes before ``train_before`` and predict the completion ``probability`` of later passes.

    The features are the pass's location, length and height, and whether the passer is under pressure.
    """
    geometry = pass_geometry(fill=True)
    features = {
        "start_x": geometry["start_x"],
        "end_x": geometry["end_x"],
        "end_width": F.abs(geometry["end_y"] - PITCH_WIDTH / 2),
        "advance": F.greatest(geometry["end_x"] - geometry["start_x"], F.lit(0)),
        "length": geometry["length"],
        "pressed": indicator(F.col("under_pressure")),
        "low": indicator(F.col("pass.height.name") == "Low"),
        "high": indicator(F.col("pass.height.name") == "High"),
    }
    passes = events.filter(event.is_pass())
    is_training = F.col("event_time") < F.lit(train_before)
    probability = fit_probability(
        passes.filter(is_training), event.has_no_outcome(), features, penalty=1e-3
    )
    return passes.filter(~is_training).select(
        "event_id",
        event.has_no_outcome().alias("completed"),
        probability.alias("probability"),
    )
