"""Intermediate tables for corpus jobs, written to shared storage to survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wakeline.storage import ManagedFolder, create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace:
    """A per-job scratch folder under ``spark.checkpoint.dir``, deleted when the application ends.

    Storing a table truncates its lineage and frees the shuffle files used to compute it. A job
    therefore needs disk space only for its stored tables plus one step, not for all steps at once.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = create_scratch_folder(spark, purpose)
        self._tables: dict[DataFrame, ManagedFolder] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        folder = self.folder.new_folder("table")
        with _enable_shuffle_cleanup(self.spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
        table = self.spark.read.schema(df.schema).parquet(folder.path)
        self._tables[table] = folder
        return table

    def store_measuring(self, df: DataFrame, *metrics: Column) -> tuple:
        """Store ``df`` and return it, followed by the aggregate ``metrics`` (0 if it is empty)."""
        observation = Observation()
        aliased = [metric.alias(f"measure_{i}") for i, metric in enumerate(metrics)]
        table = self.store(df.observe(observation, *aliased))
        return table, *(
            observation.get[f"measure_{i}"] or 0 for i in range(len(aliased))
        )

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables stored in this workspace. They must not be read afterwards."""
        for table in tables:
            self._tables.pop(table).remove()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
