"""Base class and helpers for starting, resuming and replaying streaming services."""

from __future__ import annotations

import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import ClassVar, NamedTuple, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.session import get_parallelism
from wakeline.sources.feeds import Feed
from wakeline.sources.replay import BATCH_SPAN, Replay
from wakeline.storage import Location, new_work_folder_path

# Called with the query name and batch ID after a micro-batch's output is written.
AfterBatchCallback = Callable[[str, int], None]
# Writes one output of a micro-batch.
Write = Callable[[], None]

_POLL_INTERVAL_SECONDS = 1
# Starting a query temporarily modifies the session config, so starts are serialized across threads.
_QUERY_START_LOCK = threading.Lock()

_STREAM_DEFAULTS = {
    # Keep state off-heap and checkpoint only its changelog after each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge each aircraft's events into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Drop late events as soon as the watermark has passed their window, not one batch later.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
_MOUNTED_STORAGE_DEFAULTS = {
    # On mounted storage, the default checkpoint file manager spawns several processes per rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

logger = logging.getLogger(__name__)


class Branch(NamedTuple):
    """A streaming query definition: its DataFrame and the ``foreachBatch`` function to write it."""

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, int], None]
    output_mode: str = "append"


class Service(ABC):
    """A streaming job over one feed, with all its tables and checkpoints under ``home``.

    Restarting with the same ``home`` resumes from the checkpoints. Table writes are idempotent, so
    each micro-batch is applied exactly once even if Spark reprocesses it after a crash.
    """

    feed: ClassVar[Feed]

    def __init__(self, home: Location):
        self.home = home
        self._checkpoints = home / "checkpoints"

    @abstractmethod
    def branches(self, stream_df: DataFrame) -> list[Branch]:
        """Return the streaming queries to run on the input stream."""

    @contextmanager
    def running(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        after_batch: AfterBatchCallback | None = None,
    ) -> Iterator[list[StreamingQuery]]:
        """Start all queries and stop them when the context exits.

        Queries trigger every ``interval``. Without one, they process the available input and stop.
        """
        self._claim_home()
        queries: list[StreamingQuery] = []
        try:
            with _use_stream_defaults(self.home):
                for spec in self.branches(stream_df.select(*self.feed.schema.names)):
                    queries.append(self._start(spec, interval, after_batch))
            yield queries
        finally:
            for query in queries:
                query.stop()

    def run(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        stop_event: threading.Event | None = None,
    ) -> Self:
        """Run until all queries finish or ``stop_event`` is set. A failed query stops the rest."""
        with self.running(stream_df, interval) as active:
            while active and not (stop_event and stop_event.is_set()):
                active = [
                    query
                    for query in active
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
        return self

    @classmethod
    def in_work_folder(cls, spark: SparkSession, **kwargs) -> Self:
        """Create an instance whose ``home`` is a new work folder on shared cluster storage."""
        return cls(Location(spark, new_work_folder_path(spark, cls.__name__)), **kwargs)

    def run_replay(
        self, replay: Replay, after_batch: AfterBatchCallback | None = None
    ) -> Self:
        """Process the remaining batches of a replay."""

        def await_processing() -> None:
            # Wait twice: a source poll that began before the new input can end the first wait.
            for query in 2 * queries:
                query.processAllAvailable()

        with self.running(replay.stream, "0 seconds", after_batch) as queries:
            replay.deliver(await_processing)
        replay.finish()
        return self

    def catch_up(self, archive_path: str, span_seconds: int = BATCH_SPAN) -> Self:
        """Backfill from a feed archive in batches covering ``span_seconds`` of arrival time."""
        spark = self.home.spark
        return self.run_replay(
            Replay(self.feed, Location(spark, archive_path), self.home, span_seconds)
        )

    def replay(self, data_dir: str) -> Self:
        """Replay the feed's archive under ``data_dir``."""
        return self.catch_up(self.feed.path(data_dir))

    def write_together(self, *writes: Write) -> None:
        """Run independent writes concurrently, since write latency dominates small batches."""
        # Threads inherit the query's job group, so stopping the query cancels their jobs.
        inherit_properties = inheritable_thread_target(self.home.spark)
        with ThreadPoolExecutor(len(writes)) as pool:
            for future in [pool.submit(inherit_properties(write)) for write in writes]:
                future.result()

    def _claim_home(self) -> None:
        """Mark ``home`` as owned by this service, rejecting unsafe reuse.

        If batch IDs restarted at 0 in a used directory, new batches would be mistaken for retries.
        """
        marker = f"_home-of-{type(self).__name__}"
        existing_markers = self.home.names("_home-of-*")
        if existing_markers and existing_markers != [marker]:
            raise ValueError(
                f"{self.home.path} belongs to another service: see {existing_markers[0]}"
            )
        if existing_markers and not self._checkpoints.exists():
            raise ValueError(
                f"{self.home.path} has lost its checkpoints; start in a new home"
            )
        self._checkpoints.create()
        (self.home / marker).create()

    def _start(
        self, spec: Branch, interval: str | None, after_batch: AfterBatchCallback | None
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            spec.write(batch_df, batch_id)
            elapsed_seconds = time.monotonic() - start_time
            logger.info(
                "%s: wrote batch %d in %.1f s", spec.name, batch_id, elapsed_seconds
            )
            if after_batch:
                after_batch(spec.name, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            spec.rows.writeStream.foreachBatch(process_batch)
            .outputMode(spec.output_mode)
            .option("checkpointLocation", (self._checkpoints / spec.name).path)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across several outputs, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_split(
    rows: DataFrame, is_bad: Column, columns: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split a micro-batch in one scan into valid rows (``columns`` only) and full invalid rows.

    Nothing else is cached, because caching a column can cost more than rereading it.
    """
    invalid_row = F.when(is_bad, F.struct(*rows.columns)).alias("_bad")
    with cached(rows.select(*columns, invalid_row)) as cached_df:
        is_valid = F.col("_bad").isNull()
        yield cached_df.filter(is_valid).select(*columns), cached_df.filter(
            ~is_valid
        ).select("_bad.*")


@contextmanager
def _use_stream_defaults(home: Location) -> Iterator[None]:
    """Temporarily apply streaming config defaults, which queries copy when they start.

    Values already set on the session take precedence.
    """
    conf = home.spark.conf
    # Each state partition has its own state store, and they cannot be coalesced later.
    shuffle_conf = {"spark.sql.shuffle.partitions": str(get_parallelism(home.spark))}
    defaults = (
        _STREAM_DEFAULTS
        | shuffle_conf
        | (_MOUNTED_STORAGE_DEFAULTS if home.is_mounted() else {})
    )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                conf.unset(key)
