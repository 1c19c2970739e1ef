"""Test idempotent table writes, write retries and connector options."""

from unittest.mock import Mock, patch

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tests.builders import make_df, make_event, message, values
from wakeline.session import get_parallelism
from wakeline.sinks.retry import with_retries
from wakeline.sinks.tables import AppendLog, PartitionedTable, SnapshotTable
from wakeline.sources.feeds import TOPIC_MESSAGES
from wakeline.sources.kafka import follow_topic
from wakeline.storage import (
    SHARED_FOLDER_SETTING,
    Location,
    materialize,
    new_work_folder_path,
    write_table,
)


@pytest.fixture(autouse=True)
def no_pauses():
    with patch("wakeline.sinks.retry.time"):
        yield


def spy_on_options(io_class):
    """Patch a Spark reader or writer class to record calls to its ``options`` method."""
    return patch.object(
        io_class, "options", autospec=True, side_effect=io_class.options
    )


def get_recorded_options(spy):
    return spy.call_args.kwargs


def test_append_is_idempotent_per_step(spark, home):
    for step, df in (
        (0, spark.range(2)),
        (1, spark.range(2, 3)),
        (1, spark.range(2, 3)),
    ):
        AppendLog(home, "id long").append(df, step)
    assert values(AppendLog(home, "id long").read(), "id") == [0, 1, 2]
    assert values(spark.read.parquet(home.path), "step", "id") == [
        (0, 0),
        (0, 1),
        (1, 2),
    ]


def test_failed_append_leaves_no_partial_output(spark, home):
    failing_df = spark.range(4).select((1 / (F.col("id") - 3)).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        AppendLog(home, "id long").append(failing_df, 0)
    assert home.names("*") == []


def test_snapshot_table_removes_only_its_own_old_snapshots(spark, home):
    SnapshotTable(home, "id long").replace(spark.range(1), 0)
    table = SnapshotTable(home, "id long")
    for step in (1, 2, 3, 2):
        table.replace(spark.range(step, step + 1), step)
    assert (
        values(spark.read.parquet(home.path), "id") == values(table.read(), "id") == [3]
    )
    assert values(spark.read.parquet(f"{home.path}/_superseded/step=0"), "id") == [0]
    assert home.names("_superseded/*") == ["_superseded/step=0"]


def make_partitioned_table(home, **options) -> PartitionedTable:
    return PartitionedTable(home, "id long", F.floor(F.col("id") / 10), **options)


def test_merge_rewrites_only_affected_partitions(spark, home):
    table = make_partitioned_table(home)
    table.rewrite(spark.range(0, 30, 10), step=0)
    for step in (1, 2, 3, 3):
        table.merge(
            spark.range(10 + step, 11 + step),
            step,
            lambda existing_df, new_df: existing_df.union(new_df),
        )
    assert home.names("part=*/*") == ["part=0/step=0", "part=1/step=3", "part=2/step=0"]

    table.rewrite(spark.range(0), step=4, parts=[0])
    for _ in range(2):
        table.append(spark.range(29, 31), step=5)
    assert table.partitions() == {0: 4, 1: 3, 2: 5, 3: 5}
    assert values(spark.read.parquet(home.path), "id") == [10, 11, 12, 13, 20, 29, 30]
    assert not (home / "_superseded").exists()


@pytest.mark.parametrize("moves", [1, 2, 3, 4])
def test_next_writer_completes_commit_interrupted_by_crash(spark, home, moves):
    make_partitioned_table(home).rewrite(spark.range(0, 30, 10), step=0)
    remaining_moves = iter(range(moves))
    original_move = Location.move_to

    def move_until_crash(source, target):
        if next(remaining_moves, None) is None:
            raise SystemExit
        return original_move(source, target)

    with patch.object(Location, "move_to", move_until_crash), pytest.raises(SystemExit):
        make_partitioned_table(home).rewrite(spark.range(1, 20, 10), step=1)
    reader = make_partitioned_table(home, read_only=True)
    with pytest.raises(OSError, match="middle of a change"), reader.at_rest():
        pass
    assert values(make_partitioned_table(home).read(), "id") == [1, 11, 20]


def test_write_is_retried_three_times():
    flaky_write = Mock(side_effect=[OSError] * 3 + [None])
    failing_write = Mock(side_effect=OSError)
    with_retries(flaky_write)
    with pytest.raises(OSError):
        with_retries(failing_write)
    assert flaky_write.call_count == failing_write.call_count == 4


@pytest.mark.parametrize(
    "failure", [OSError("java.lang.InterruptedException"), TypeError()]
)
def test_interrupts_and_programming_errors_are_not_retried(failure):
    write = Mock(side_effect=failure)
    with pytest.raises(type(failure)):
        with_retries(write)
    assert write.call_count == 1


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        new_work_folder_path(session, "step")


def test_parallelism_uses_shuffle_partitions_while_cluster_is_starting():
    conf = {"spark.sql.shuffle.partitions": "4000"}
    session = Mock(conf=conf, sparkContext=Mock(master="yarn", defaultParallelism=2))
    assert get_parallelism(session) == 4000


def test_write_table_does_not_overwrite_existing_path(spark, home):
    original_df = write_table(spark.range(1), home.path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(5), home.path)
    assert values(original_df, "id") == [0]


def test_kafka_source_reads_topic_messages_from_earliest_offset(spark):
    messages_df = make_df(spark, TOPIC_MESSAGES, [message(make_event("a", 1))])
    kafka_df = messages_df.toDF("offset", "timestamp", "key", "value").withColumn(
        "partition", F.lit(0)
    )
    load_patch = patch.object(DataStreamReader, "load", return_value=kafka_df)
    with spy_on_options(DataStreamReader) as options_spy, load_patch:
        topic_df = follow_topic(
            spark, "broker:1", "events", 500, {"kafka.group.id": "alerts"}
        )
    assert topic_df.toArrow() == messages_df.toArrow()
    assert get_recorded_options(options_spy) == {
        "kafka.bootstrap.servers": "broker:1",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 500,
        "kafka.group.id": "alerts",
    }
