"""One-minute-ahead aircraft position forecasting, used to fill gaps between reports."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.events import is_airborne
from wakeline.functions.geo import (
    distance_m,
    apply_offset,
    offset_m,
    position,
    wrap_degrees,
)
from wakeline.functions.times import MINUTE
from wakeline.models.learning import clamp, fit_least_squares, is_held_out, weighted_sum
from wakeline.plans.tracks import (
    MAX_SPEED,
    apply_track_window,
    track_points,
    nullify_invalid_motion,
)
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize

# Maximum plausible acceleration (m/s^2) and turn rate (degrees per second).
_MAX_ACCELERATION = 2
_MAX_TURN_RATE = 3

# Weights for the ``_with_motion_terms`` arrays that give straight flight at constant speed.
_DEAD_RECKONING_WEIGHTS = (1.0, 0.0, 0.0, 0.0)


def _with_targets(points: DataFrame, min_horizon: int, max_horizon: int) -> DataFrame:
    """Return airborne points with their ``previous`` point and a ``target`` point.

    The target is the first point ``min_horizon`` to ``max_horizon`` seconds later.
    """

    def with_target_and_previous(df: DataFrame, track_window: WindowSpec) -> DataFrame:
        point = F.struct("time_position", "latitude", "longitude")
        state = F.struct(
            "time_position", "latitude", "longitude", "velocity", "true_track"
        )
        return df.withColumns(
            {
                "target": F.first(point).over(
                    track_window.rangeBetween(min_horizon, max_horizon)
                ),
                "previous": F.lag(state).over(track_window),
            }
        )

    previous = F.col("previous")
    elapsed = F.col("time_position") - previous.time_position
    is_same_flight = (elapsed <= MINUTE) & (
        distance_m(previous, position()) <= MAX_SPEED * elapsed
    )
    return (
        apply_track_window(
            nullify_invalid_motion(points),
            with_target_and_previous,
            back=MINUTE,
            ahead=max_horizon,
        )
        .filter(is_airborne() & F.col("target").isNotNull())
        .withColumn("previous", F.when(is_same_flight, previous))
    )


def _with_motion_terms(points: DataFrame) -> DataFrame:
    """Add ``north`` and ``east`` arrays with the displacement in metres from each motion term.

    The terms are constant velocity, acceleration, and the along-track and cross-track corrections
    for a constant turn rate. Missing velocity is estimated from the displacement since the
    previous point.
    """
    previous = F.col("previous")
    elapsed = F.col("time_position") - previous.time_position
    delta_north, delta_east = offset_m(previous, position())
    acceleration = (F.col("velocity") - previous.velocity) / elapsed
    turn_rate = wrap_degrees(F.col("true_track") - previous.true_track) / elapsed
    motion_columns = {
        "speed": F.coalesce("velocity", F.hypot(delta_north, delta_east) / elapsed),
        "course": F.coalesce(F.radians("true_track"), F.atan2(delta_east, delta_north)),
        "acceleration": clamp(acceleration, -_MAX_ACCELERATION, _MAX_ACCELERATION),
        "turn_rate": F.radians(clamp(turn_rate, -_MAX_TURN_RATE, _MAX_TURN_RATE)),
    }

    horizon = F.col("target.time_position") - F.col("time_position")
    distance = F.col("speed") * horizon
    turn_angle = F.col("turn_rate") * horizon
    along_track_correction = distance * F.coalesce(
        F.try_divide(F.sin(turn_angle), turn_angle) - 1, F.lit(0)
    )
    cross_track_correction = distance * F.coalesce(
        F.try_divide(1 - F.cos(turn_angle), turn_angle), F.lit(0)
    )
    along_track_terms = [
        distance,
        F.col("acceleration") * horizon * horizon / 2,
        along_track_correction,
    ]

    def project_onto_axis(along_factor: Column, cross_factor: Column) -> Column:
        return F.array(
            *(term * along_factor for term in along_track_terms),
            cross_track_correction * cross_factor
        )

    cos, sin = F.cos("course"), F.sin("course")
    return (
        points.withColumns(motion_columns)
        .fillna(0, subset=list(motion_columns))
        .withColumns(
            {"north": project_onto_axis(cos, -sin), "east": project_onto_axis(sin, cos)}
        )
    )


def forecast_positions(
    points: DataFrame, min_horizon: int = 60, max_horizon: int = 90
) -> DataFrame:
    """Predict each held-out point's first position ``min_horizon`` to ``max_horizon`` seconds later.

    The model fits one weight per motion term, shared by both axes, which captures how much of that
    motion persists over the horizon.
    """
    examples = materialize(
        _with_motion_terms(_with_targets(points, min_horizon, max_horizon)).select(
            "icao24",
            "time_position",
            "latitude",
            "longitude",
            "target",
            "north",
            "east",
        )
    )
    target = F.col("target")
    axis_examples = [
        F.struct(F.col(axis).alias("terms"), displacement.alias("label"))
        for axis, displacement in zip(("north", "east"), offset_m(position(), target))
    ]
    valid_df = examples.filter(
        distance_m(position(), target) <= MAX_SPEED * max_horizon
    )
    train_df = valid_df.filter(~is_held_out()).select(F.inline(F.array(*axis_examples)))
    weights = fit_least_squares(train_df, fallback=_DEAD_RECKONING_WEIGHTS)

    predicted = apply_offset(
        position(),
        weighted_sum(F.col("north"), weights),
        weighted_sum(F.col("east"), weights),
    )
    return examples.filter(is_held_out()).select(
        "icao24",
        "time_position",
        target.time_position.alias("target_time"),
        predicted.latitude.alias("predicted_latitude"),
        predicted.longitude.alias("predicted_longitude"),
    )


def position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply a model that predicts airborne aircraft positions one minute ahead."""
    return forecast_positions(track_points(FLIGHT_EVENTS.load(spark, data_dir)))
