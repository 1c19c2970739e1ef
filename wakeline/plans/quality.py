"""Data quality: event profiling, validation, and reconciliation with the flights table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wakeline.functions.events import country, event_time, has_address
from wakeline.functions.times import HOUR, floor_to
from wakeline.operators.timeline import SlicedWindow
from wakeline.plans.flights import merge_events, merge_stored_flights
from wakeline.schema import EVENT_SCHEMA, EVENT_FIELDS, FLIGHT_KEY
from wakeline.sinks.quarantine import Split, write_split
from wakeline.sources.feeds import FLIGHT_EVENTS, STORED_FLIGHTS
from wakeline.storage import new_work_folder_path

_VALUE_TYPES = ("string", "bigint", "double", "boolean")


def profile_fields(events: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and min/max per event field, in one scan.

    Events are unpivoted to one row per value, with one column per data type. Equal values are
    pre-aggregated before the shuffle.
    """

    def to_value_struct(field: StructField) -> Column:
        field_type = field.dataType.simpleString()
        value_columns = [
            (
                F.col(field.name)
                if value_type == field_type
                else F.lit(None).cast(value_type)
            ).alias(value_type)
            for value_type in _VALUE_TYPES
        ]
        return F.struct(F.lit(field.name).alias("field_name"), *value_columns)

    value_counts = (
        events.select(F.inline(F.array(*map(to_value_struct, EVENT_SCHEMA))))
        .groupBy("field_name", *_VALUE_TYPES)
        .agg(F.count("*").alias("rows"))
    )
    # Ensure that every field appears in the output, even when the input is empty.
    placeholder_rows = events.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(EVENT_FIELDS))).alias("field_name"), F.lit(0).alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    numeric_value = F.coalesce("double", F.col("bigint").cast("double"))
    has_value = (
        numeric_value.isNotNull()
        | F.col("string").isNotNull()
        | F.col("boolean").isNotNull()
    )
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            count_rows_where(~has_value).alias("null_rows"),
            count_rows_where(has_value).alias("filled_rows"),
            count_rows_where(F.trim("string") == "").alias("blank_rows"),
            F.count_if(has_value).alias("distinct_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def broken_rules() -> Column:
    """Return the names of the validation rules an event fails. Nulls fail only the first two."""
    violations = {
        "address": ~has_address() | ~F.col("icao24").rlike(r"\A[0-9a-f]{6}\z"),
        "no_contact_time": F.col("last_contact").isNull(),
        "position_after_contact": F.col("time_position") > F.col("last_contact"),
        "latitude": F.abs("latitude") > 90,
        "longitude": F.abs("longitude") > 180,
        "true_track": ~F.col("true_track").between(0, 360),
        "velocity": F.col("velocity") < 0,
    }
    rule_names = [
        F.when(is_violated, rule).otherwise("")
        for rule, is_violated in violations.items()
    ]
    return F.array_remove(F.array(*rule_names), "")


def split_by_validity(events: DataFrame, output_dir: str) -> Split:
    """Write valid events to one folder, and quarantine the rest with their ``broken_rules``."""
    validated = events.withColumn("broken_rules", broken_rules())
    accepted, quarantined = write_split(
        validated, F.size("broken_rules") > 0, output_dir
    )
    return Split(accepted.drop("broken_rules"), quarantined)


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare the flight rows ``expected`` from the stream with the ``actual`` table, by hour."""

    def pack_non_key_columns(flights: DataFrame, struct_name: str) -> DataFrame:
        non_key_columns = [name for name in EVENT_FIELDS if name not in FLIGHT_KEY]
        return flights.select(
            *FLIGHT_KEY, F.struct(*non_key_columns).alias(struct_name)
        )

    stream_row = F.col("sent")
    table_row = F.col("held")
    status = (
        F.when(table_row.isNull(), "stream_only")
        .when(stream_row.isNull(), "table_only")
        .when(table_row.last_contact < stream_row.last_contact, "table_behind")
        .when(table_row.last_contact > stream_row.last_contact, "table_ahead")
        .when(table_row.eqNullSafe(stream_row), "equal")
        .otherwise("different")
    )
    hour = floor_to(F.col("time_position"), HOUR)
    return (
        pack_non_key_columns(expected, "sent")
        .join(pack_non_key_columns(actual, "held"), list(FLIGHT_KEY), "full")
        .groupBy(hour.alias("hour_start"), status.alias("status"))
        .agg(
            F.count("*").alias("row_keys"), F.count_distinct("icao24").alias("aircraft")
        )
    )


def count_upsert_outcomes(events: DataFrame) -> DataFrame:
    """Count each country's events by the outcome of their upsert into the flights table.

    The outcomes are ``repeat`` (exact duplicate), ``new_key`` (insert), ``replaces`` (update) and
    ``outdated`` (stale). Events are deduplicated first, which cannot change the latest version.
    """
    position_time = F.coalesce("time_position", F.lit(0))
    events_with_address = events.filter(has_address())
    key_window = SlicedWindow.balanced(
        events_with_address.withColumn("key_time", position_time),
        ["icao24", "key_time"],
        ["arrival_seq"],
    )
    deduplicated = (
        events_with_address.groupBy(*EVENT_FIELDS)
        .agg(
            F.min("arrival_seq").alias("arrival_seq"),
            (F.count("*") - 1).alias("repeats"),
        )
        .withColumn("key_time", position_time)
    )
    stored_version = F.col("held_version")
    outcome = (
        F.when(stored_version.isNull(), "new_key")
        .when(event_time() >= stored_version, "replaces")
        .otherwise("outdated")
    )
    outcome_counts = F.create_map(outcome, F.lit(1), F.lit("repeat"), F.col("repeats"))
    return (
        key_window.annotate(
            deduplicated, held_version=key_window.max_before(event_time())
        )
        .select(
            country().alias("country"),
            F.explode(outcome_counts).alias("kind", "events"),
        )
        .filter(F.col("events") > 0)
        .groupBy("country", "kind")
        .agg(F.sum("events").alias("events"))
    )


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event fields before the table's defaults mask missing values."""
    return profile_fields(FLIGHT_EVENTS.load(spark, data_dir))


def event_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid events, and return one row per event and failed rule."""
    split = split_by_validity(
        FLIGHT_EVENTS.load(spark, data_dir), new_work_folder_path(spark, "validated")
    )
    return split.quarantined.select(
        "arrival_seq", F.explode("broken_rules").alias("rule")
    )


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flights table against the event stream."""
    return reconcile(
        merge_events(FLIGHT_EVENTS.load(spark, data_dir)),
        merge_stored_flights(STORED_FLIGHTS.load(spark, data_dir)),
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of inserts, updates, duplicates and stale events per country."""
    return count_upsert_outcomes(FLIGHT_EVENTS.load(spark, data_dir))
