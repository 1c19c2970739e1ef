"""Health checks for the ingestion pipeline: polls, topic and feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.events import has_address
from wakeline.functions.times import DAY, HOUR, MINUTE, floor_to
from wakeline.operators.timeline import SlicedWindow
from wakeline.plans.polls import DEFAULT_CAP, get_poll_outcomes, parse_polls
from wakeline.plans.topic import decode, is_rejected
from wakeline.schema import FLIGHT_KEY
from wakeline.sources.feeds import FLIGHT_EVENTS, POLL_RESPONSES, TOPIC_MESSAGES

_POLL_ISSUE_TYPES = ("failed", "unreadable", "empty", "aborted", "capped")


def summarize_polls_by_hour(
    responses: DataFrame, cap: int | None = DEFAULT_CAP
) -> DataFrame:
    """Compute hourly poll counts by issue type and the fraction of states published."""
    hour = floor_to(F.unix_seconds("fetched_at"), HOUR)
    return (
        get_poll_outcomes(parse_polls(responses, cap))
        .groupBy(hour.alias("hour_start"))
        .agg(
            F.count("*").alias("polls"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in _POLL_ISSUE_TYPES
            ),
            F.sum("states").alias("states"),
            F.try_divide(F.sum("published"), F.sum("states")).alias("published_share"),
        )
    )


def audit_message_keys(messages: DataFrame) -> DataFrame:
    """Count each hour's events by message key status: ``ok``, ``missing`` or ``wrong``.

    The broker guarantees ordering only per key. An event not keyed by its address may therefore
    arrive out of order with the aircraft's other events and corrupt their vertical rates.
    """
    key = F.col("msg_key")
    status = (
        F.when(key.isNull(), "missing")
        .when(key == F.coalesce("icao24", F.lit("")).cast("binary"), "ok")
        .otherwise("wrong")
    )
    hour = floor_to(F.unix_seconds("appended_at"), HOUR)
    return (
        decode(messages)
        .filter(~is_rejected())
        .groupBy(hour.alias("hour_start"), status.alias("status"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("icao24").alias("aircraft"),
            F.min("msg_offset").alias("first_offset"),
        )
    )


def find_outages(
    events: DataFrame, max_gap: int = MINUTE, max_age: int = 30
) -> DataFrame:
    """Find gaps longer than ``max_gap`` seconds in which no fresh event arrived.

    Delayed events still arrive during an outage, so those older than ``max_age`` seconds are
    ignored. An outage cannot fit inside a time slot of ``max_gap`` seconds, so only the first and
    last arrival of each slot need to be sorted.
    """
    arrival_time = F.unix_seconds("arrived_at")
    fresh_events = events.filter(F.col("last_contact") >= arrival_time - max_age)
    slots = fresh_events.groupBy(floor_to(arrival_time, max_gap).alias("slot")).agg(
        F.min(arrival_time).alias("first"), F.max(arrival_time).alias("last")
    )
    window = SlicedWindow.periodic([], ["slot"], floor_to(F.col("slot"), DAY))
    gaps = window.annotate(slots, previous=window.previous("last")).select(
        F.col("previous.last").alias("silent_from"),
        F.col("first").alias("silent_until"),
        (F.col("first") - F.col("previous.last")).alias("seconds"),
    )
    return gaps.filter(F.col("seconds") > max_gap)


def find_stalled_positions(events: DataFrame, min_seconds: int = 30) -> DataFrame:
    """Find position times that an aircraft kept reporting for at least ``min_seconds``.

    These ``contacts`` all share one key in the flights table, which keeps only the latest.
    ``altitude_span`` is the range of the altitudes overwritten as a result.
    """
    return (
        events.filter(has_address())
        .dropna(subset=["time_position", "last_contact"])
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.count("*").alias("contacts"),
            (F.max("last_contact") - F.min("last_contact")).alias("seconds"),
            (F.max("baro_altitude") - F.min("baro_altitude")).alias("altitude_span"),
        )
        .filter(F.col("seconds") >= min_seconds)
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of failed or truncated polls and the fraction of states published."""
    return summarize_polls_by_hour(POLL_RESPONSES.load(spark, data_dir))


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that messages are keyed by address, which per-aircraft ordering depends on."""
    return audit_message_keys(TOPIC_MESSAGES.load(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods with no fresh events, during which alerts and counts stopped updating."""
    return find_outages(FLIGHT_EVENTS.load(spark, data_dir))


def frozen_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft whose position time stops advancing, so their events overwrite one row."""
    return find_stalled_positions(FLIGHT_EVENTS.load(spark, data_dir))
