"""Helpers for running this package's functions and accessing shared storage inside Spark tasks."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.arrays import CHUNK_BYTES
from wakeline.session import is_local_mode

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark closes a batch only after it exceeds the limit, so leave headroom for it to fit in one chunk.
_BATCH_BYTES = CHUNK_BYTES * 15 // 16


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's functions in its Python workers.

    Sets a byte limit on Arrow batches unless one is already configured. With the default, both the
    JVM and the worker would buffer many times more text than a task processes at once.

    In local mode, workers import the library from the same path as the driver. On a cluster, it
    must be installed or passed with ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    if is_local_mode(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            Path(__file__).parents[2],
        ]
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(map(str, filter(None, paths)))
        )


def map_batches(
    rows: DataFrame, function: Callable[..., Batches], schema: str, **settings
) -> DataFrame:
    """Apply ``function(batches, **settings)`` to the Arrow batches of every partition."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(partial(function, **settings), schema)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def write_part_atomically(folder_uri: str, suffix: str, chunks: Iterable[bytes]) -> str:
    """Atomically write the current task's part file and return its name.

    The name includes the partition id and a content hash, so retries are idempotent: they overwrite
    the file with identical bytes and can never change a file that another attempt has reported.
    """
    fs, folder = resolve_filesystem(folder_uri)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    hasher = xxhash.xxh3_64()
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
            hasher.update(chunk)
    filename = (
        f"part-{TaskContext.get().partitionId():08d}-{hasher.hexdigest()}{suffix}"
    )
    fs.move(temp_path, f"{folder}/{filename}")
    return filename
