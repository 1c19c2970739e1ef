"""Shared file system utilities: paths, and intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wakeline.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or directory on any Hadoop-compatible file system available to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def uri(self) -> str:
        """Return the normalized, fully qualified URI of this location."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def is_mounted(self) -> bool:
        """Return whether this is a ``file:`` path, such as a local disk or an NFS mount."""
        return self.uri().startswith("file:")

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        fs, path = (self / pattern)._resolve()
        if not (statuses := fs.globStatus(path)):
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.uri()}/")[1:])

    def numbers(self, key: str) -> list[int]:
        """Return the numbers of this directory's ``<key>=<number>`` entries in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self.names(f"{key}=*"))

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        """Create this directory if it does not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subdirectory without creating it."""
        return ManagedFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    def move_to(self, target: Location) -> Self:
        """Atomically rename this directory to ``target``, which must not exist."""
        (fs, path), (_, target_path) = self._resolve(), target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        return type(self)(self.spark, target.path)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Location):
    """A directory owned by the running job, from ``new_folder``. Only these can be deleted."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Delete this directory when the Spark application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def _get_shared_folder(spark: SparkSession) -> Location:
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return Location(spark, shared_dir) / "wakeline"


def new_work_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode: on a cluster, a local temporary directory would
    not be shared between executors.
    """
    return _get_shared_folder(spark).new_folder(prefix).path


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a scratch directory under the shared directory, deleted on application exit."""
    folder = _get_shared_folder(spark).new_folder(prefix)
    folder.create()
    folder.remove_on_exit()
    return folder


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory, truncating its lineage.

    The result survives executor loss. Unlike an RDD checkpoint, it also supports column pruning
    and gives the planner accurate size statistics. The files are deleted on application exit.
    """
    folder = _get_shared_folder(df.sparkSession).new_folder("step")
    materialized_df = write_table(df, folder.path)
    folder.remove_on_exit()
    return materialized_df


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized ``df``, followed by the ``metrics`` computed in the same pass."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    materialized_df = materialize(
        df.observe(
            observation, *(named_metrics[name].alias(name) for name in named_metrics)
        )
    )
    return materialized_df, *(observation.get[name] for name in named_metrics)


def collect_metrics(df: DataFrame, **metrics: Column) -> dict:
    """Collect small named aggregates over ``df``. Unlike ``agg``, this adds no shuffle or stage.

    If ``df`` reads directly from a cache that is not yet populated, the same tasks populate it.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_df.write.format("noop").mode("append").save()
    return observation.get
