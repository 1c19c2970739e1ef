"""Producer that converts raw poll responses to topic messages, plus queries on the poll archive.

A poll's body is ``{"time": ..., "states": [state, ...]}``. A state is an array of mixed-type
values, of which the first twelve are the event fields.
"""

import logging
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType, VariantType

from wakeline.functions import json_values
from wakeline.functions.events import country, has_address
from wakeline.operators.latest import get_latest_records
from wakeline.operators.projection import with_column_once
from wakeline.operators.timeline import SlicedWindow
from wakeline.plans.topic import decode
from wakeline.schema import EVENT_SCHEMA, EVENT_FIELDS
from wakeline.sinks.quarantine import Split, write_split
from wakeline.sources.feeds import POLL_RESPONSES, TOPIC_MESSAGES
from wakeline.storage import (
    materialize,
    materialize_with_metrics,
    new_work_folder_path,
    write_table,
)

# Default limit on the number of states published per poll, when a cap applies.
DEFAULT_CAP = 200

# Squawk codes for hijacking, radio failure and general emergency, and their index in a state.
EMERGENCY_CODES = ("7500", "7600", "7700")
_SQUAWK_INDEX = 14

POLL_LOG_SCHEMA = (
    StructType()
    .add("poll_id", "long")
    .add("fetched_at", "timestamp")
    .add("outcome", "string")
    .add("problem", "string")
    .add("states", "long")
    .add("published", "long")
    .add("first_offset", "long")
)
PUBLISHED_MESSAGES_SCHEMA = (
    StructType([*TOPIC_MESSAGES.schema])
    .add("poll_id", "long")
    .add("state_no", "integer")
)

_BODY_SCHEMA = StructType().add("time", VariantType()).add("states", VariantType())
_ENVELOPE_SCHEMA = StructType().add("parts", ArrayType(_BODY_SCHEMA))

logger = logging.getLogger(__name__)


def _is_http_success() -> Column:
    return F.col("http_status").isNotNull() & (F.col("http_status") < 400)


def _is_state_vector(values: Column) -> Column:
    return values.isNotNull() & (F.size(values) >= len(EVENT_SCHEMA))


def _with_parsed_document(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``document``, null if the poll failed or is malformed."""
    json_values.allow_duplicate_keys(responses.sparkSession)
    # The parser ignores trailing content, so wrap the body in an array between two sentinels. They
    # hold the body's hash, so it cannot forge them. Both match only if it is exactly one JSON value.
    body_hash = F.xxhash64("body")
    wrapped_json = F.format_string(
        '{"parts":[{"time":%1$d},%2$s,{"time":%1$d}]}', body_hash, "body"
    )
    envelope = json_values.parse_object(
        F.when(_is_http_success(), wrapped_json), _ENVELOPE_SCHEMA
    )
    parsed = with_column_once(responses, "envelope", envelope)

    prefix, body, suffix = (F.get("envelope.parts", index) for index in range(3))
    is_well_formed = json_values.is_parsed(F.col("envelope")) & body.isNotNull()
    for sentinel in (prefix, suffix):
        is_well_formed &= (
            json_values.variant_as_type(sentinel.time, LongType()) == body_hash
        )
    states = F.col("states")
    is_readable = is_well_formed & (
        states.isNotNull() | ~json_values.is_present(body.states)
    )
    return (
        with_column_once(parsed, "states", json_values.variant_as_array(body.states))
        .withColumn(
            "document", F.when(is_readable, F.struct(body.time.alias("time"), states))
        )
        .drop("body", "envelope", "states")
    )


def _explode_states(polls: DataFrame, states: Column) -> DataFrame:
    """Explode ``states`` into ``state_no``, ``element`` and, for array elements, ``values``."""
    elements = polls.select(
        "*", F.posexplode(states).alias("state_no", "element")
    ).drop("document")
    return with_column_once(
        elements, "values", json_values.variant_as_array(F.col("element"))
    )


def _explode_archived_states(responses: DataFrame) -> DataFrame:
    polls = _with_parsed_document(
        responses.filter(_is_http_success()).dropDuplicates(["poll_id"])
    )
    snapshot_time = json_values.variant_as_type(F.col("document.time"), LongType())
    return _explode_states(
        polls.withColumn("snapshot_time", snapshot_time), F.col("document.states")
    )


def _typed_field(name: str) -> Column:
    """Extract an event field from the current state, or null if its type does not match."""
    value = F.get("values", EVENT_FIELDS.index(name))
    return json_values.variant_as_type(value, EVENT_SCHEMA[name].dataType).alias(name)


def _raw_field(name: str) -> Column:
    """Extract an event field from the current state, preserving its original JSON type."""
    value = F.get("values", EVENT_FIELDS.index(name))
    if isinstance(EVENT_SCHEMA[name].dataType, LongType):
        # A variant serializes 5.0 as 5, which would make a mistyped timestamp look valid.
        is_decimal = F.schema_of_variant(value).startswith("DECIMAL")
        value = F.when(is_decimal, value.cast("double").cast("variant")).otherwise(
            value
        )
    return value.alias(name)


@cache
def _message_key_and_value() -> tuple[Column, Column]:
    """Build a state's message key and value. Cached, as every batch needs this large expression."""
    key = F.coalesce(_typed_field("icao24"), F.lit(""))
    value = json_values.to_json_object(map(_raw_field, EVENT_FIELDS))
    return key.cast("binary").alias("msg_key"), value.cast("binary").alias("msg_value")


def parse_polls(responses: DataFrame, cap: int | None = None) -> DataFrame:
    """Parse each response once into its ``outcome``, ``states`` count and ``to_publish`` array.

    A poll publishes its states in order, stopping at ``cap`` or at the first invalid element;
    ``published`` counts them. The outcome is the first match among ``failed``, ``unreadable``,
    ``empty``, ``aborted``, ``capped`` and ``complete``; ``problem`` holds a human-readable error
    message.
    """
    states = F.col("document.states")
    capped_states = states if cap is None else F.slice(states, 1, cap)
    valid_flags = F.transform(
        capped_states,
        lambda element: _is_state_vector(json_values.variant_as_array(element)),
    )
    polls = _with_parsed_document(responses).withColumns(
        {
            "readable": F.col("document").isNotNull(),
            "states": F.coalesce(F.array_size(states), F.lit(0)).cast("long"),
            "first_unusable": F.array_position(valid_flags, False) - 1,
        }
    )

    is_aborted = F.col("first_unusable") >= 0
    published_count = F.least(
        "states", F.lit(cap), F.when(is_aborted, F.col("first_unusable"))
    )
    outcome = (
        F.when(~_is_http_success(), "failed")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("states") == 0, "empty")
        .when(is_aborted, "aborted")
        .when(published_count < F.col("states"), "capped")
        .otherwise("complete")
    )
    error_message = (
        F.when(F.col("http_status").isNull(), "no response")
        .when(~_is_http_success(), F.format_string("HTTP status %d", "http_status"))
        .when(~F.col("readable"), "the body is not a JSON object with a list of states")
        .when(
            is_aborted,
            F.format_string("element %d is not a complete state", "first_unusable"),
        )
    )
    return polls.select(
        "poll_id",
        "fetched_at",
        outcome.alias("outcome"),
        error_message.alias("problem"),
        "states",
        published_count.alias("published"),
        F.slice(states, 1, published_count.cast("int")).alias("to_publish"),
    )


def get_poll_outcomes(polls: DataFrame) -> DataFrame:
    """Drop the state payload from the output of ``parse_polls`` and deduplicate repeated polls."""
    return polls.drop("to_publish").distinct()


def build_poll_log(outcomes: DataFrame, next_offset: int = 0) -> DataFrame:
    """Add the ``first_offset`` of each poll's messages, assigned in ``poll_id`` order.

    ``outcomes`` is scanned several times, so pass a materialized or cached DataFrame.
    """
    window = SlicedWindow.balanced(outcomes, key=[], order=["poll_id"])
    with_offsets = window.annotate(
        outcomes, first_offset=window.sum_before(F.col("published"))
    )
    return with_offsets.withColumn("first_offset", F.col("first_offset") + next_offset)


def build_poll_messages(polls: DataFrame, poll_log: DataFrame) -> DataFrame:
    """Build the topic messages for the ``polls`` that are listed in ``poll_log``.

    Values are passed through unchanged, without validation.
    """
    latest_polls = get_latest_records(
        polls.filter(F.col("published") > 0), ["poll_id"], ["fetched_at"]
    )
    logged_polls = latest_polls.join(
        poll_log.select("poll_id", "first_offset"), "poll_id"
    )
    return _explode_states(logged_polls, F.col("to_publish")).select(
        (F.col("first_offset") + F.col("state_no")).alias("msg_offset"),
        F.col("fetched_at").alias("appended_at"),
        *_message_key_and_value(),
        "poll_id",
        "state_no",
    )


def poll_issue_aggregates() -> list[Column]:
    """Return aggregates over poll outcomes: polls with errors, and states dropped by the cap."""
    dropped_count = F.when(
        F.col("outcome") == "capped", F.col("states") - F.col("published")
    )
    return [F.count("problem"), F.sum(dropped_count)]


def log_poll_issues(error_count: int, dropped_count: int | None, log_dir: str) -> None:
    """Log a warning for each nonzero metric from ``poll_issue_aggregates``."""
    if error_count:
        logger.warning(
            "%d polls failed, were unreadable or cut short; see %s",
            error_count,
            log_dir,
        )
    if dropped_count:
        logger.warning("The cap dropped %d states; see %s", dropped_count, log_dir)


def publish_polls(
    spark: SparkSession,
    input_dir: str,
    topic_dir: str,
    log_dir: str,
    cap: int | None = DEFAULT_CAP,
) -> DataFrame:
    """Publish the responses in ``input_dir`` to a new topic folder, and return its messages.

    A bad poll never fails the job; its error is recorded in the table in ``log_dir``.
    """
    polls = materialize(parse_polls(POLL_RESPONSES.read(spark, input_dir), cap))
    outcomes, *issue_counts = materialize_with_metrics(
        get_poll_outcomes(polls), *poll_issue_aggregates()
    )
    poll_log = write_table(build_poll_log(outcomes), log_dir)
    log_poll_issues(*issue_counts, log_dir)
    return write_table(build_poll_messages(polls, poll_log), topic_dir)


def backfill_events(responses: DataFrame, output_dir: str) -> Split:
    """Write a typed event for every archived state, and quarantine invalid elements as JSON text.

    Unlike the producer, a backfill has no cap and does not abort a poll at an invalid element.
    """
    reason = F.when(F.col("values").isNull(), "not_a_list").when(
        ~_is_state_vector(F.col("values")), "too_short"
    )
    rows = _explode_archived_states(responses).select(
        "poll_id",
        "state_no",
        "snapshot_time",
        *map(_typed_field, EVENT_FIELDS),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.to_json("element")).alias("element"),
    )
    accepted, quarantined = write_split(rows, F.col("reason").isNotNull(), output_dir)
    return Split(accepted.drop("reason", "element"), quarantined.drop(*EVENT_FIELDS))


def compute_cap_loss(responses: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Count, per country, the states within the cap and the aircraft that it always drops."""
    states = _explode_archived_states(responses).filter(
        _is_state_vector(F.col("values"))
    )
    aircraft_counts = (
        states.select(
            "state_no", _typed_field("icao24"), _typed_field("origin_country")
        )
        .groupBy(country().alias("country"), "icao24")
        .agg(
            F.count("*").alias("states"),
            F.count_if(F.col("state_no") < cap).alias("kept"),
        )
    )
    return aircraft_counts.groupBy("country").agg(
        F.sum("states").alias("states"),
        F.sum("kept").alias("states_kept"),
        F.count("icao24").alias("aircraft"),
        F.count_if(has_address() & (F.col("kept") == 0)).alias("aircraft_never_kept"),
    )


def find_emergencies(responses: DataFrame) -> DataFrame:
    """Return the poll count, time range and latest callsign per aircraft and emergency code."""
    # Prefilter to skip parsing most bodies: a match needs a literal code or a Unicode-escaped digit.
    may_match = F.col("body").rlike(rf'"(?:{"|".join(EMERGENCY_CODES)})"|\\u003[0-9]')
    squawk = json_values.variant_as_type(F.get("values", _SQUAWK_INDEX), StringType())
    matches = (
        _explode_archived_states(responses.filter(may_match))
        .withColumn("squawk", squawk)
        .filter(F.col("squawk").isin(*EMERGENCY_CODES))
        .select(
            "poll_id",
            "state_no",
            "fetched_at",
            "squawk",
            _typed_field("icao24"),
            _typed_field("callsign"),
        )
        .filter(has_address())
    )
    return matches.groupBy("icao24", "squawk").agg(
        F.count_distinct("poll_id").alias("polls"),
        F.unix_seconds(F.min("fetched_at")).alias("first_seen"),
        F.unix_seconds(F.max("fetched_at")).alias("last_seen"),
        F.max_by("callsign", F.struct("poll_id", "state_no")).alias("callsign"),
    )


def poll_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over the raw poll responses, and read its messages back from the topic."""
    work_dir = new_work_folder_path(spark, "producer")
    messages = publish_polls(
        spark, POLL_RESPONSES.path(data_dir), f"{work_dir}/topic", f"{work_dir}/polls"
    )
    key = F.col("msg_key").cast("string")
    return decode(messages).select("poll_id", "state_no", key, *EVENT_FIELDS)


def flatten_poll_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill typed events from the archived polls, without the cap."""
    responses = POLL_RESPONSES.load(spark, data_dir)
    return backfill_events(responses, new_work_folder_path(spark, "backfill")).accepted


def cap_loss_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many states and aircraft the producer's cap drops, by country."""
    return compute_cap_loss(POLL_RESPONSES.load(spark, data_dir))


def emergency_squawks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the archived polls for emergency codes, which are not part of the event schema."""
    return find_emergencies(POLL_RESPONSES.load(spark, data_dir))
