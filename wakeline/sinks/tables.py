"""Versioned Parquet tables with exactly-once commits, called steps.

A table directory is a plain Parquet table containing only the current rows. Each step is written to
a hidden staging directory and committed by renaming it to ``step=<number>``. Commits are idempotent,
so a micro-batch can be replayed after a crash. A batch with multiple outputs must therefore write
the table that the others are derived from last.

Like Spark's streaming checkpoints, this requires a single writer per table and atomic renames.

A table instance deletes only data that it wrote itself. Replaced data from an earlier run is moved
to the hidden ``_superseded`` directory, which is never read.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.sinks.retry import with_retries
from wakeline.storage import Location, ManagedFolder, collect_metrics


class _VersionedTable:
    def __init__(self, home: Location, schema: StructType | str):
        self.home = self._steps_home = home
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own: dict[str, ManagedFolder] = {}
        home.create()

    def steps(self) -> list[int]:
        """Return the retained step numbers in ascending order."""
        return self._steps_home.numbers("step")

    def last_step(self) -> int | None:
        """Return the latest committed step number, or None if there are no steps."""
        return max(self.steps(), default=None)

    def next_step(self) -> int:
        """Return the next step number, for writes outside a streaming query."""
        return max(self.steps(), default=-1) + 1

    def _folder(self, step: int) -> Location:
        return self._steps_home / f"step={step}"

    def _read(self, folders: Iterable[Location]) -> DataFrame:
        reader = self.home.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _publish(
        self, step: int, is_repeat: bool, write_fn: Callable[[Location], None]
    ) -> None:
        # A replayed step is computed and discarded rather than skipped, because a stateful
        # streaming query only commits its state if its output is consumed.
        def stage_and_commit() -> None:
            staging_dir = self.home.new_folder("_draft")
            target_dir = self._folder(step)
            try:
                write_fn(staging_dir)
                if not is_repeat:
                    self._own[target_dir.path] = staging_dir.move_to(target_dir)
            finally:
                staging_dir.remove()

        with_retries(stage_and_commit)

    def _publish_rows(self, df: DataFrame, step: int, is_repeat: bool) -> None:
        writer = df.select(*self.schema.names).write
        self._publish(
            step, is_repeat, lambda staging_dir: writer.parquet(staging_dir.path)
        )

    def _retire_steps(self, parent: Location, before: int) -> None:
        for folder in (
            parent / f"step={step}" for step in parent.numbers("step") if step < before
        ):
            if folder.path in self._own:
                self._own.pop(folder.path).remove()
            else:
                folder.move_to(
                    self.home / f"_superseded{folder.path.removeprefix(self.home.path)}"
                )


class AppendLog(_VersionedTable):
    """An append-only table."""

    def append(self, df: DataFrame, step: int) -> None:
        self._publish_rows(df, step, is_repeat=self._folder(step).exists())

    def read(self, after: int | None = None) -> DataFrame:
        """Read all rows, or only those from steps later than ``after``."""
        return self.read_steps(
            step for step in self.steps() if after is None or step > after
        )

    def read_step(self, step: int) -> DataFrame:
        return self.read_steps([step])

    def read_steps(self, steps: Iterable[int]) -> DataFrame:
        return self._read(map(self._folder, steps))

    def forget(self, before: int) -> None:
        """Delete earlier steps written by this instance. Persist their rows elsewhere first."""
        for path in [
            path for path in self._own if int(path.rpartition("=")[2]) < before
        ]:
            self._own.pop(path).remove()


class SnapshotTable(_VersionedTable):
    """A table that is fully overwritten by each step."""

    def replace(self, df: DataFrame, step: int) -> None:
        self._publish_rows(df, step, is_repeat=step < self.next_step())
        self._retire_steps(self.home, before=step)

    def read(self) -> DataFrame:
        return self._read(map(self._folder, self.steps()[-1:]))


class PartitionedTable(_VersionedTable):
    """A large table in which each step updates only a subset of the partitions.

    ``partition_expr`` maps a row to an integer, such as its hour. A step is committed atomically
    in ``_commits``, then its partitions are moved to ``part=<integer>/step=<number>``. Unless
    ``read_only`` is set, opening the table completes any moves interrupted by a crash.
    """

    def __init__(
        self,
        home: Location,
        schema: StructType | str,
        partition_expr: Column,
        read_only: bool = False,
    ):
        super().__init__(home, schema)
        self.partition = partition_expr
        self._steps_home = home / "_commits"
        if not read_only and (step := self.last_step()) is not None:
            self._install(step)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        partition_values = df.select(self.partition.alias("part"))
        return set(
            collect_metrics(partition_values, found=F.collect_set("part"))["found"]
        )

    def partitions(self) -> dict[int, int]:
        """Return a mapping from each partition to the last step that modified it."""
        split_paths = (path.split("/") for path in self.home.names("part=*/step=*"))
        return dict(
            sorted(
                [int(segment.partition("=")[2]) for segment in segments]
                for segments in split_paths
            )
        )

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read all partitions, or only those in ``parts``."""
        folders = (
            [self.home]
            if parts is None
            else [self.home / f"part={part}" for part in parts]
        )
        return self._read(folder for folder in folders if folder.exists())

    @contextmanager
    def at_rest(self) -> Iterator[int | None]:
        """Yield the last step to a concurrent reader; raise if a commit overlapped the block."""
        step = self.last_step()
        pending_partitions = self._folder(step).numbers("part")
        yield step
        if pending_partitions or step != self.last_step():
            raise OSError(f"{self.home.path} is in the middle of a change")

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by table partition into evenly sized tasks to avoid many small files."""
        return df.withColumn("part", self.partition).hint("rebalance", "part")

    def append(self, df: DataFrame, step: int) -> None:
        """Append the rows of ``df`` to their partitions."""
        self._commit(df, step, marks=["_append"])

    def rewrite(self, df: DataFrame, step: int, parts: Collection[int] = ()) -> None:
        """Overwrite the partitions present in ``df``, plus ``parts`` even if they get no rows."""
        self._commit(df, step, marks=[f"part={part}" for part in parts])

    def merge(
        self,
        updates: DataFrame,
        step: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        parts: Collection[int] | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``.

        ``updates`` is evaluated twice unless ``parts`` is given, in which case ``parts`` must
        include all of ``partitions_of(updates)``.
        """
        affected_partitions = self.partitions_of(updates) if parts is None else parts
        self.rewrite(merge_fn(self.read(affected_partitions), updates), step)

    def _commit(self, df: DataFrame, step: int, marks: list[str]) -> None:
        def write_partitions(staging_dir: Location) -> None:
            output_df = df.select(*self.schema.names, self.partition.alias("part"))
            output_df.write.partitionBy("part").parquet(staging_dir.path)
            for marker in marks:
                (staging_dir / marker).create()

        self._publish(step, step < self.next_step(), write_partitions)
        self._install(step)

    def _install(self, step: int) -> None:
        commit_dir = self._own.get(self._folder(step).path, self._folder(step))
        is_overwrite = not (commit_dir / "_append").exists()
        for partition_name in commit_dir.names("part=*"):
            if is_overwrite:
                self._retire_steps(self.home / partition_name, before=step)
            moved_dir = (commit_dir / partition_name).move_to(
                self.home / partition_name / f"step={step}"
            )
            if isinstance(moved_dir, ManagedFolder):
                self._own[moved_dir.path] = moved_dir
        self._retire_steps(self._steps_home, before=step)
