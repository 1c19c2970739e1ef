"""Forecast air traffic per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.events import country, has_address
from wakeline.functions.times import MINUTE, floor_to
from wakeline.models.learning import fit_least_squares, weighted_sum
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize


def _with_lag_features(counts: DataFrame, num_lags: int) -> DataFrame:
    """Return each minute's count as ``label`` and the preceding minutes' counts as ``terms``.

    Each count is exploded to the later minutes that use it as a lag feature, so minutes without
    events need no gap filling. A minute with an empty history does not affect the fit anyway.
    """
    lag_col = F.col("age")
    counts_by_lag = [
        F.sum(F.when(lag_col == lag, F.col("aircraft")).otherwise(0))
        for lag in range(num_lags + 1)
    ]
    return (
        counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(num_lags))))
        .groupBy(
            (F.col("window_start") + lag_col * MINUTE).alias("window_start"), "country"
        )
        .agg(
            counts_by_lag[0].alias("label"),
            F.array(*counts_by_lag[1:]).cast("array<double>").alias("terms"),
        )
    )


def forecast_traffic(
    events: DataFrame, test_minutes: int = 60, num_lags: int = 5
) -> DataFrame:
    """Forecast each country's aircraft count per minute of arrival time, one minute ahead.

    All countries share one autoregressive model. The last ``test_minutes`` complete minutes are
    held out, and the model is trained on the data before them. The result has the ``predicted``
    and ``actual`` counts for the holdout period.
    """
    minute = floor_to(F.unix_seconds("arrived_at"), MINUTE)
    counts = materialize(
        events.filter(has_address())
        .groupBy(minute.alias("window_start"), country().alias("country"))
        .agg(F.count_distinct("icao24").alias("aircraft"))
    )
    (test_end,) = counts.agg(F.coalesce(F.max("window_start"), F.lit(0))).first()
    test_start = test_end - test_minutes * MINUTE
    in_training = F.col("window_start") < test_start

    examples = _with_lag_features(counts, num_lags)
    weights = fit_least_squares(examples.filter(in_training), fallback=[1.0])

    test_windows = F.sequence(
        F.lit(test_start).cast("long"), F.lit(test_end - MINUTE), F.lit(MINUTE)
    )
    countries = counts.filter(in_training).select("country").distinct()
    return (
        countries.select(F.explode(test_windows).alias("window_start"), "country")
        .join(examples.filter(~in_training), ["window_start", "country"], "left")
        .select(
            "window_start",
            "country",
            F.coalesce("label", F.lit(0)).alias("actual"),
            F.greatest(weighted_sum(F.col("terms"), weights), F.lit(0.0)).alias(
                "predicted"
            ),
        )
    )


def country_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's aircraft count one minute ahead."""
    return forecast_traffic(FLIGHT_EVENTS.load(spark, data_dir))
