"""Event lateness and its impact on the streaming country counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.events import (
    MAX_OUT_OF_ORDER_SECONDS,
    WINDOW_SECONDS,
    country,
    event_time,
    window_start,
)
from wakeline.functions.times import HOUR, floor_to
from wakeline.operators.ranking import exact_percentiles
from wakeline.operators.timeline import SlicedWindow
from wakeline.sources.feeds import FLIGHT_EVENTS

SWEEP_DELAYS = (0, 5, 15, 30, 60, 120, 300)


def _with_max_event_time(events: DataFrame) -> DataFrame:
    """Add ``newest_time``: the maximum event time seen before each event arrived."""
    window = SlicedWindow.balanced(events, key=[], order=["arrival_seq"])
    return window.annotate(
        events, newest_time=window.max_before(event_time())
    ).withColumns({"country": country(), "window_start": window_start()})


def _is_late(delay: int) -> Column:
    return F.col("newest_time") >= F.col("window_start") + (WINDOW_SECONDS + delay)


def find_late_events(
    events: DataFrame, delay: int = MAX_OUT_OF_ORDER_SECONDS
) -> DataFrame:
    """Return the events that arrived after the watermark had closed their window."""
    seconds_behind = (F.col("newest_time") - event_time()).alias("seconds_behind")
    late_df = _with_max_event_time(events).filter(_is_late(delay))
    return late_df.select(
        "arrival_seq",
        "icao24",
        "country",
        "window_start",
        "newest_time",
        seconds_behind,
    )


def sweep_watermark_delays(
    events: DataFrame, delays: Sequence[int] = SWEEP_DELAYS
) -> DataFrame:
    """Count the dropped events and affected windows for each watermark delay in one pass."""
    window_counts = (
        _with_max_event_time(events)
        .groupBy("window_start", "country")
        .agg(
            F.count("*").alias("events"),
            F.array(*(F.count_if(_is_late(delay)) for delay in delays)).alias("late"),
        )
    )

    def summarize_delay(index: int, delay: int) -> Column:
        late_count = F.col("late")[index]
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum(late_count), F.lit(0)).alias("late_events"),
            (F.sum(late_count) / F.sum("events")).alias("late_share"),
            F.count_if(late_count > 0).alias("windows_affected"),
        )

    summaries = F.array(
        *(summarize_delay(index, delay) for index, delay in enumerate(delays))
    )
    return window_counts.agg(summaries.alias("lines")).select(F.inline("lines"))


def compute_arrival_lags(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of arrival lag, in seconds, for each arrival hour."""
    arrival_time = F.unix_seconds("arrived_at")
    lags = events.filter(F.col("last_contact").isNotNull()).select(
        floor_to(arrival_time, HOUR).alias("hour_start"),
        (arrival_time - F.col("last_contact")).alias("lag"),
    )
    delayed_count = F.when(
        F.col("lag") > MAX_OUT_OF_ORDER_SECONDS, F.col("frequency")
    ).otherwise(0)
    return exact_percentiles(
        lags,
        ["hour_start"],
        "lag",
        {"p50": 50, "p90": 90, "p99": 99, "max_lag": 100},
        F.sum("frequency").alias("events"),
        F.sum(delayed_count).alias("over_5s"),
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the late events that the streaming country counts drop."""
    return find_late_events(FLIGHT_EVENTS.load(spark, data_dir))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each candidate delay would drop, to help tune the watermark."""
    return sweep_watermark_delays(FLIGHT_EVENTS.load(spark, data_dir))


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed freshness per hour."""
    return compute_arrival_lags(FLIGHT_EVENTS.load(spark, data_dir))
