"""Streaming producer that publishes incoming poll responses to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import hour_number
from wakeline.plans.polls import (
    DEFAULT_CAP,
    POLL_LOG_SCHEMA,
    PUBLISHED_MESSAGES_SCHEMA,
    build_poll_log,
    build_poll_messages,
    get_poll_outcomes,
    parse_polls,
    log_poll_issues,
    poll_issue_aggregates,
)
from wakeline.sinks.external import Forward
from wakeline.sinks.tables import AppendLog, PartitionedTable, SnapshotTable
from wakeline.sources.feeds import POLL_RESPONSES
from wakeline.storage import Location
from wakeline.streaming.drill import replay_with_crash
from wakeline.streaming.service import Branch, Service, cached


class Producer(Service):
    """Publishes each poll's states to the file-based ``topic`` and logs its outcome to ``polls``.

    The outcome log is also used for deduplication, so a redelivered poll is never published twice,
    however late it arrives. A duplicate has the same fetch time as the original, so each
    micro-batch reads only the hourly log partitions that its own polls belong to.

    All states are published unless ``cap`` limits the number per poll.
    """

    feed = POLL_RESPONSES

    def __init__(
        self, home: Location, cap: int | None = None, forward: Forward | None = None
    ):
        super().__init__(home)
        self.cap = cap
        self.forward = forward
        self.topic = AppendLog(home / "topic", PUBLISHED_MESSAGES_SCHEMA)
        fetch_hour = hour_number(F.unix_seconds("fetched_at"))
        self.polls = PartitionedTable(home / "polls", POLL_LOG_SCHEMA, fetch_hour)
        self.next_offset = SnapshotTable(home / "next_offset", "msg_offset long")

    def branches(self, stream_df: DataFrame) -> list[Branch]:
        return [Branch("publish", parse_polls(stream_df, self.cap), self._publish)]

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        (start_offset,) = self.next_offset.read().first() or (0,)
        with cached(batch_df) as polls_df:
            processed_df = self.polls.read(self.polls.partitions_of(polls_df))
            with cached(
                get_poll_outcomes(polls_df).join(processed_df, "poll_id", "anti")
            ) as new_df:
                log_poll_issues(
                    *new_df.agg(*poll_issue_aggregates()).first(), self.polls.home.path
                )
                poll_log_df = build_poll_log(new_df, start_offset)
                self.topic.append(build_poll_messages(polls_df, poll_log_df), batch_id)
                self.polls.append(self.polls.clustered(poll_log_df), batch_id)

        messages_df = self.topic.read_step(batch_id)
        next_offset = F.coalesce(F.max("msg_offset") + 1, F.lit(start_offset)).alias(
            "msg_offset"
        )
        self.next_offset.replace(messages_df.agg(next_offset), batch_id)
        if self.forward:
            self.forward(messages_df)


def poll_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer with a simulated crash and return each poll's outcome and message count."""
    producer = replay_with_crash(Producer, spark, data_dir, cap=DEFAULT_CAP)
    counts_df = (
        producer.topic.read().groupBy("poll_id").agg(F.count("*").alias("published"))
    )
    outcomes_df = producer.polls.read().select("poll_id", "outcome", "states")
    return outcomes_df.join(counts_df, "poll_id", "left").fillna({"published": 0})
