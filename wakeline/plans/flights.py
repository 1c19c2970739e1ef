"""The flights table: one row per aircraft and position time, deduplicated by latest contact."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.events import has_address
from wakeline.functions.times import HOUR, MINUTE, floor_to, hour_number
from wakeline.operators.latest import get_latest_records
from wakeline.plans.topic import decode_addressed, split_decoded
from wakeline.schema import EVENT_FIELDS, FLIGHT_DEFAULTS, FLIGHT_KEY
from wakeline.sinks.retry import with_retries
from wakeline.sinks.tables import PartitionedTable
from wakeline.sources.feeds import FLIGHT_EVENTS, STORED_FLIGHTS, TOPIC_MESSAGES
from wakeline.storage import Location, materialize, new_work_folder_path, write_table


def to_flight_rows(events: DataFrame) -> DataFrame:
    """Drop events without an address and fill nulls from ``FLIGHT_DEFAULTS``."""
    return events.filter(has_address()).fillna(FLIGHT_DEFAULTS)


def to_stored_flights(events: DataFrame) -> DataFrame:
    """Apply ``to_flight_rows`` and the ``STORED_FLIGHTS`` schema, inserting in arrival order."""
    rows = to_flight_rows(events).withColumnRenamed("arrival_seq", "insert_seq")
    return rows.select(*STORED_FLIGHTS.schema.names)


def get_current_rows(rows: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return the latest row per key by ``last_contact``, then by the highest ``tiebreakers``."""
    return get_latest_records(rows, FLIGHT_KEY, ["last_contact", *tiebreakers]).select(
        *EVENT_FIELDS
    )


def merge_stored_flights(stored_df: DataFrame) -> DataFrame:
    """Build the flights table by deduplicating the row versions appended by its sink."""
    return get_current_rows(stored_df, "insert_seq")


def merge_events(events: DataFrame) -> DataFrame:
    """Build the flights table from the event history."""
    return get_current_rows(to_flight_rows(events), "arrival_seq")


def position_hour() -> Column:
    """Return the partition column for flight rows. All versions of a key share a partition."""
    return hour_number(F.col("time_position"))


class FlightsTable(PartitionedTable):
    """A flights table that supports upserts, with one row per key in ``STORED_FLIGHTS`` schema.

    It is partitioned by the hour of the position time, and an upsert rewrites only the affected
    partitions. Fresh events therefore touch the last hour or two, however long the history is.
    """

    def __init__(self, home: Location, read_only: bool = False):
        super().__init__(home, STORED_FLIGHTS.schema, position_hour(), read_only)

    def start_from(self, stored_df: DataFrame) -> None:
        """Initialize the table from deduplicated ``stored_df`` as step 0, unless already in use."""
        if not self.steps():
            deduplicated_df = get_latest_records(
                stored_df, FLIGHT_KEY, ["last_contact", "insert_seq"]
            )
            self.rewrite(self.clustered(deduplicated_df), step=0)

    def upsert(
        self, events: DataFrame, step: int, hours: Collection[int] | None = None
    ) -> None:
        """Upsert events. On a version tie, the last incoming event replaces the existing row.

        If known, pass all affected partitions as ``hours`` to avoid reading the events twice.
        """
        self.absorb(to_stored_flights(events), step, hours)

    def absorb(
        self, stored_df: DataFrame, step: int, hours: Collection[int] | None = None
    ) -> None:
        """Like ``upsert``, but for rows already in the ``STORED_FLIGHTS`` schema."""

        def deduplicate(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            flagged_df = incoming.withColumn("is_new", F.lit(True))
            versions = flagged_df.unionByName(existing, allowMissingColumns=True)
            return get_latest_records(
                versions, FLIGHT_KEY, ["last_contact", "is_new", "insert_seq"]
            )

        self.merge(stored_df, step, deduplicate, hours)


def validate_flights_schema(location: Location) -> None:
    """Raise if non-empty data lacks ``STORED_FLIGHTS`` columns. Ties need ``insert_seq``."""
    if not STORED_FLIGHTS.read(location.spark, location.path).isEmpty():
        actual_columns = location.spark.read.parquet(
            location.path, recursiveFileLookup=True
        ).columns
        if missing := [
            name for name in STORED_FLIGHTS.schema.names if name not in actual_columns
        ]:
            raise ValueError(f"{location.path} lacks the columns {', '.join(missing)}")


def read_flights(location: Location) -> DataFrame:
    """Read a flights table, a service's log, a compacted table or a file of stored rows."""

    def read_snapshot() -> DataFrame:
        table = FlightsTable(location, read_only=True)
        with table.at_rest():
            return table.read()

    validate_flights_schema(location)
    if location.numbers("part"):
        return with_retries(read_snapshot)
    return STORED_FLIGHTS.read(location.spark, location.path)


def replay_topic(
    spark: SparkSession,
    topic_dir: str,
    table_dir: str,
    audit_dir: str,
    start: int | None = None,
) -> DataFrame:
    """Merge a topic into a flights table, from offset ``start`` or from the earliest offset.

    Returns the post-merge row for each incoming key, with the ``action`` taken: ``inserted``,
    ``updated``, ``rewritten`` (same version) or ``ignored`` (older version). This report and the
    rejected messages are written to the new directory ``audit_dir``. The merge is idempotent:
    replaying the same messages changes no rows.
    """
    messages = TOPIC_MESSAGES.read(spark, topic_dir)
    if start is not None:
        messages = messages.filter(F.col("msg_offset") >= start)
    events = split_decoded(decode_addressed(messages), f"{audit_dir}/messages").accepted
    incoming = to_stored_flights(events).withColumn("is_incoming", F.lit(True))

    table = FlightsTable(Location(spark, table_dir))
    existing = table.read(table.partitions_of(incoming)).withColumn(
        "is_incoming", F.lit(False)
    )
    is_incoming = F.col("is_incoming")
    version = F.col("last_contact")
    precedence = F.struct(version, is_incoming, "insert_seq")
    new_version = F.col("new_last_contact")
    old_version = F.col("old_last_contact")
    action = (
        F.when(old_version.isNull(), "inserted")
        .when(new_version > old_version, "updated")
        .when(new_version == old_version, "rewritten")
        .when(new_version < old_version, "ignored")
    )
    merged_df = materialize(
        existing.unionByName(incoming)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.max_by(F.struct(*table.schema.names), precedence).alias("winner"),
            F.max(F.when(is_incoming, version)).alias("new_last_contact"),
            F.max(F.when(~is_incoming, version)).alias("old_last_contact"),
        )
        .select("winner.*", action.alias("action"), old_version)
    )
    table.rewrite(table.clustered(merged_df), table.next_step())
    report = merged_df.filter(F.col("action").isNotNull()).drop("insert_seq")
    return write_table(report, f"{audit_dir}/report")


def compact(stored_df: DataFrame, target_dir: str) -> DataFrame:
    """Write the latest row and ``versions`` count per key to a new directory, sorted by key.

    Files hold non-overlapping key ranges, so a lookup by address skips all but a few of them.
    Each row keeps its ``insert_seq``, so the result can be compacted again with later appends.
    """
    value_columns = [name for name in stored_df.columns if name not in FLIGHT_KEY]
    merged_df = stored_df.groupBy(*FLIGHT_KEY).agg(
        F.max_by(
            F.struct(*value_columns), F.struct("last_contact", "insert_seq")
        ).alias("winner"),
        F.count("*").alias("versions"),
    )
    rows = merged_df.select(*FLIGHT_KEY, "winner.*", "versions")
    sorted_df = rows.repartitionByRange(*FLIGHT_KEY).sortWithinPartitions(*FLIGHT_KEY)
    return write_table(sorted_df, target_dir)


def downsample(stored_df: DataFrame, target_dir: str) -> DataFrame:
    """Write a copy with older rows downsampled to the latest one per aircraft and minute.

    The hour of the latest position time and the hour before it keep full resolution.
    ``stands_for`` is the number of deduplicated rows that a row represents. Deduplication and
    downsampling share one shuffle, because the distinct seconds of a minute fit into a bitmask.
    """
    (latest_hour,) = stored_df.agg(floor_to(F.max("time_position"), HOUR)).first()
    time = F.col("time_position")
    bucket = F.when(time >= (latest_hour or 0) - HOUR, time).otherwise(
        floor_to(time, MINUTE)
    )
    second_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(time, MINUTE).cast("int")
    )
    recency = F.struct(time, "last_contact", "insert_seq")
    downsampled_df = stored_df.groupBy("icao24", bucket).agg(
        F.max_by(F.struct(*EVENT_FIELDS), recency).alias("row"),
        F.bit_count(F.bit_or(second_bit)).cast("long").alias("stands_for"),
    )
    return write_table(downsampled_df.select("row.*", "stands_for"), target_dir)


def flights_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flights table from the event history."""
    return merge_events(FLIGHT_EVENTS.load(spark, data_dir))


def flights_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored versions to one row per key and write them sorted by key."""
    compacted_df = compact(
        STORED_FLIGHTS.load(spark, data_dir), new_work_folder_path(spark, "compacted")
    )
    return compacted_df.select(*EVENT_FIELDS, "versions")


def flights_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink the flights table by downsampling its older rows."""
    return downsample(
        STORED_FLIGHTS.load(spark, data_dir), new_work_folder_path(spark, "downsampled")
    )


def topic_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into a copy of the stored flights and report the merge action per key."""
    work_dir = Location(spark, new_work_folder_path(spark, "topic-replay"))
    table = FlightsTable(work_dir / "flights")
    table.start_from(STORED_FLIGHTS.load(spark, data_dir))
    return replay_topic(
        spark, TOPIC_MESSAGES.path(data_dir), table.home.path, f"{work_dir.path}/audit"
    )
