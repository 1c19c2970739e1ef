"""Imputation of missing ``on_ground`` flags, as an alternative to defaulting to airborne."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.models.learning import bucketize, clamp, fit_tree, is_held_out
from wakeline.sources.feeds import FLIGHT_EVENTS


def infer_ground_flag(events: DataFrame) -> DataFrame:
    """Predict the on-ground probability for events that are held out or missing the flag.

    Ground events are the minority class, so class weights are balanced to the same total.
    """
    on_ground = F.col("on_ground")
    train_df = events.filter(on_ground.isNotNull() & ~is_held_out())
    n_ground, n_airborne = train_df.agg(
        F.count_if(on_ground), F.count_if(~on_ground)
    ).first()
    predict = fit_tree(
        train_df,
        features=[
            bucketize(F.col("baro_altitude"), -100, 5000, step=50),
            bucketize(F.col("velocity"), 0, 150, step=2.5),
            bucketize(F.abs("vertical_rate"), 0, 5, step=0.5),
        ],
        label=on_ground.cast("double"),
        depth=5,
        weight=F.when(on_ground, max(n_airborne, 1) / max(n_ground, 1)).otherwise(1.0),
    )
    return predict(events.filter(on_ground.isNull() | is_held_out())).select(
        "arrival_seq",
        on_ground.alias("actual"),
        clamp(F.col("prediction"), 0, 1).alias("probability"),
        (F.col("prediction") >= 0.5).alias("predicted"),
    )


def on_ground_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ``on_ground`` flag from altitude, speed and vertical rate."""
    return infer_ground_flag(FLIGHT_EVENTS.load(spark, data_dir))
