"""The four telemetry feeds and their schemas."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wakeline.schema import EVENT_SCHEMA

MAX_FILE_AGE_SETTING = "spark.wakeline.maxFileAge"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age, overriding Spark's one-week limit.

    The stream must track the name of every file within the age limit. If files never arrive late,
    bound this memory usage by setting ``spark.wakeline.maxFileAge``, e.g. to ``2d``.
    """
    return spark.readStream.option(
        "maxFileAge", spark.conf.get(MAX_FILE_AGE_SETTING, "36500d")
    )


@dataclass(frozen=True)
class Feed:
    """A Parquet table with an arrival sequence column ``order`` and arrival time column ``clock``."""

    name: str
    order: str
    schema: StructType
    clock: str | None = None

    def only(self, *columns: str) -> Self:
        """Return this feed with its schema pruned to the sequence column and ``columns``."""
        fields = [self.schema[name] for name in (self.order, *columns)]
        return replace(self, schema=StructType(fields))

    def with_clock(self) -> Self:
        """Return this feed with the arrival time column, restoring it if ``only`` pruned it."""
        if self.clock in self.schema.names:
            return self
        return replace(
            self, schema=StructType([*self.schema]).add(self.clock, "timestamp")
        )

    def path(self, data_dir: str) -> str:
        """Return the path of this feed under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this feed from ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a single file, or a directory recursively."""
        return spark.read.schema(self.schema).parquet(path, recursiveFileLookup=True)

    def follow(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream existing and new files under ``path``, oldest first."""
        reader = create_file_stream_reader(spark).schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path, recursiveFileLookup=True)


# Raw responses from the aircraft-state service. May contain duplicates of a poll.
POLL_RESPONSES = Feed(
    "poll_responses",
    "poll_id",
    StructType()
    .add("poll_id", "long")
    .add("fetched_at", "timestamp")
    .add("http_status", "integer")
    .add("body", "string"),
    clock="fetched_at",
)

# The event topic: JSON events as bytes, keyed by aircraft address.
TOPIC_MESSAGES = Feed(
    "topic_messages",
    "msg_offset",
    StructType()
    .add("msg_offset", "long")
    .add("appended_at", "timestamp")
    .add("msg_key", "binary")
    .add("msg_value", "binary"),
    clock="appended_at",
)

# Decoded events as they arrived, before any defaults or deduplication.
FLIGHT_EVENTS = Feed(
    "flight_events",
    "arrival_seq",
    StructType(
        [
            *StructType().add("arrival_seq", "long").add("arrived_at", "timestamp"),
            *EVENT_SCHEMA,
        ]
    ),
    clock="arrived_at",
)

# The unmerged flights table: all versions of each key, including duplicates from retried writes.
STORED_FLIGHTS = Feed(
    "stored_flights",
    "insert_seq",
    StructType([*StructType().add("insert_seq", "long"), *EVENT_SCHEMA]),
)

FEEDS = (POLL_RESPONSES, TOPIC_MESSAGES, FLIGHT_EVENTS, STORED_FLIGHTS)
