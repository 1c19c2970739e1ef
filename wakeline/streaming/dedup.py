"""Streaming deduplication of flight events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.schema import EVENT_SCHEMA, EVENT_FIELDS
from wakeline.sinks.tables import AppendLog
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import Location
from wakeline.streaming.service import Branch, Service


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch. Requires ``update`` output mode.

    A streaming ``dropDuplicates`` shuffles every duplicate of a row to the same task, whereas an
    aggregation combines them before the shuffle. The state holds each row's first and last batch
    timestamp, and a row is new while the two are equal. A retried batch keeps its timestamp, so
    this also holds after a crash.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class EventDeduplicator(Service):
    """Writes each event to ``events`` once, dropping redelivered messages and unchanged repeats.

    Duplicates are detected however late they arrive, so the state store grows with the number of
    distinct events. Set ``memory_seconds`` to bound the state with a watermark; duplicates that
    arrive later than that may be emitted again.
    """

    feed = FLIGHT_EVENTS

    def __init__(self, home: Location, memory_seconds: int | None = None):
        super().__init__(home)
        self.memory_seconds = memory_seconds
        self.events = AppendLog(home / "events", EVENT_SCHEMA)

    def branches(self, stream_df: DataFrame) -> list[Branch]:
        if self.memory_seconds is None:
            deduplicated_df = deduplicate_stream(stream_df.select(*EVENT_FIELDS))
        else:
            watermarked_df = stream_df.withWatermark(
                "arrived_at", f"{self.memory_seconds} seconds"
            )
            deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(
                list(EVENT_FIELDS)
            )
        return [Branch("events", deduplicated_df, self.events.append, "update")]


def dedup_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return them deduplicated."""
    return EventDeduplicator.in_work_folder(spark).replay(data_dir).events.read()
