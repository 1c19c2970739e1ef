"""Climb and descent models based on each event and the preceding one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.climb import raises_alert
from wakeline.models.learning import bucketize, clamp, fit_tree, is_held_out
from wakeline.plans.alerts import rate_between, with_neighbours, with_rates
from wakeline.plans.tracks import MAX_CLIMB
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize


def impute_vertical_rate(events: DataFrame) -> DataFrame:
    """Predict the reported vertical rate for events that are held out or missing it.

    Reported rates are never used as features. The tree learns how reliable the computed rate is,
    given its magnitude and the time interval it was measured over.
    """
    reported_rate = F.col("vertical_rate")
    examples = materialize(
        with_rates(events)
        .filter(F.col("baro_altitude").isNotNull())
        .select(
            "arrival_seq",
            "icao24",
            reported_rate,
            "rate",
            "delta_seconds",
            "baro_altitude",
        )
    )
    predict = fit_tree(
        examples.filter(reported_rate.isNotNull() & ~is_held_out()),
        features=[
            bucketize(F.col("rate"), -MAX_CLIMB, MAX_CLIMB, step=0.5),
            bucketize(F.col("delta_seconds"), 0, 60, step=10),
            bucketize(F.col("baro_altitude"), 0, 13_000, step=1000),
        ],
        label=clamp(reported_rate, -MAX_CLIMB, MAX_CLIMB),
        depth=7,
    )
    return predict(examples.filter(reported_rate.isNull() | is_held_out())).select(
        "arrival_seq",
        reported_rate.alias("actual"),
        F.col("prediction").alias("predicted"),
    )


def forecast_alerts(events: DataFrame) -> DataFrame:
    """Predict, for held-out events, the probability that the aircraft's next event raises an alert."""
    next_raises_alert = raises_alert(rate_between("current", "next"))
    events_with_next = with_neighbours(events).filter(F.col("next").isNotNull())
    examples = materialize(
        events_with_next.select(
            "arrival_seq",
            "icao24",
            "baro_altitude",
            "vertical_rate",
            rate_between("previous", "current").alias("rate"),
            F.coalesce(next_raises_alert, F.lit(False)).alias("actual"),
        )
    )
    predict = fit_tree(
        examples.filter(~is_held_out()),
        features=[
            bucketize(F.abs("rate"), 0, MAX_CLIMB, step=1),
            bucketize(F.abs("vertical_rate"), 0, 15, step=0.5),
            bucketize(F.col("baro_altitude"), 0, 13_000, step=1000),
        ],
        label=F.col("actual").cast("double"),
        depth=7,
    )
    probability = clamp(F.col("prediction"), 0, 1).alias("probability")
    return predict(examples.filter(is_held_out())).select(
        "arrival_seq", "actual", probability
    )


def vertical_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply a model that imputes missing vertical rates from recent altitudes."""
    return impute_vertical_rate(FLIGHT_EVENTS.load(spark, data_dir))


def alert_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether an aircraft's next report will raise a climb or descent alert."""
    return forecast_alerts(FLIGHT_EVENTS.load(spark, data_dir))
