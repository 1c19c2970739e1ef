"""Time-to-touchdown prediction for arriving aircraft."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.events import is_airborne
from wakeline.functions.geo import distance_m, position
from wakeline.functions.times import MINUTE
from wakeline.models.learning import bucketize, fit_tree, is_held_out
from wakeline.plans.tracks import (
    MAX_ROLLING_SPEED,
    MAX_SPEED,
    apply_track_window,
    track_points,
)
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize


def _label_descents(points: DataFrame, horizon: int) -> DataFrame:
    """Label descending points with ``actual`` seconds to touchdown; null if none in ``horizon``."""

    def with_next_touchdown(df: DataFrame, track_window: WindowSpec) -> DataFrame:
        is_landed = F.col("on_ground") & (F.col("velocity") <= MAX_ROLLING_SPEED)
        ground_point = F.when(
            is_landed, F.struct("time_position", "latitude", "longitude")
        )
        reverse_window = track_window.orderBy(F.desc("time_position"))
        return df.withColumn(
            "touchdown", F.last(ground_point, ignorenulls=True).over(reverse_window)
        )

    seconds_to_touchdown = F.col("touchdown.time_position") - F.col("time_position")
    is_valid_touchdown = (seconds_to_touchdown <= horizon) & (
        distance_m(position(), F.col("touchdown")) <= MAX_SPEED * seconds_to_touchdown
    )
    return (
        apply_track_window(points, with_next_touchdown, ahead=horizon)
        .filter(is_airborne() & (F.col("vertical_rate") < 0))
        .withColumn("actual", F.when(is_valid_touchdown, seconds_to_touchdown))
        .select(
            "icao24",
            "time_position",
            "baro_altitude",
            "velocity",
            "vertical_rate",
            "actual",
        )
    )


def forecast_landings(points: DataFrame, horizon: int = 20 * MINUTE) -> DataFrame:
    """Predict the seconds until touchdown for the descending points of held-out aircraft.

    The only features are the point's altitude, speed and descent rate, so no airfield location
    data is needed. The model is trained on descents that touched down within ``horizon`` seconds.
    Aircraft still on approach also get a prediction, with a null ``actual``.
    """
    examples = materialize(_label_descents(points, horizon))
    predict = fit_tree(
        examples.filter(~is_held_out() & F.col("actual").isNotNull()),
        features=[
            bucketize(F.col("baro_altitude"), 0, 12_000, step=100),
            bucketize(F.col("velocity"), 0, 300, step=10),
            bucketize(F.col("vertical_rate"), -20, 0, step=1),
        ],
        label=F.col("actual"),
        depth=7,
    )
    return predict(examples.filter(is_held_out())).select(
        "icao24", "time_position", "actual", F.col("prediction").alias("predicted")
    )


def landing_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply a model that predicts the seconds to touchdown for descending aircraft."""
    return forecast_landings(track_points(FLIGHT_EVENTS.load(spark, data_dir)))
