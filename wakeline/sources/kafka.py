"""Kafka source for the event topic. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.feeds import TOPIC_MESSAGES

_OFFSET_BITS = 48


def as_topic_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``TOPIC_MESSAGES`` schema.

    Kafka offsets are only unique within a partition, so ``msg_offset`` packs the offset into the
    lower 48 bits and the partition into the upper bits.
    """
    msg_offset = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(msg_offset, "timestamp", "key", "value").toDF(
        *TOPIC_MESSAGES.schema.names
    )


def follow_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    messages_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic from its earliest offset, or resume from the job's checkpoint.

    ``options``, such as ``kafka.group.id``, are passed to the connector and override the defaults.
    """
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if messages_per_batch:
        defaults["maxOffsetsPerTrigger"] = messages_per_batch
    reader = spark.readStream.format("kafka").options(**defaults | dict(options or {}))
    return as_topic_messages(reader.load())
