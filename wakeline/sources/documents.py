"""Readers for raw poll responses written by an HTTP client, one JSON document per file.

Each file is named after its request time in epoch microseconds, e.g. ``1743282000000000.json``.
Files must be created atomically: write to a temporary name, then rename.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.feeds import POLL_RESPONSES, create_file_stream_reader

_READ_OPTIONS = {
    "wholetext": True,
    "pathGlobFilter": "[0-9]" * 16 + ".json",
    "recursiveFileLookup": True,
}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents under ``path`` into the ``POLL_RESPONSES`` schema."""
    return _as_responses(spark.read.text(path, **_READ_OPTIONS))


def stream_documents(spark: SparkSession, path: str) -> DataFrame:
    """Stream existing and new documents under ``path`` into the ``POLL_RESPONSES`` schema."""
    return _as_responses(create_file_stream_reader(spark).text(path, **_READ_OPTIONS))


def _as_responses(documents: DataFrame) -> DataFrame:
    fetched_at_micros = F.substring_index("_metadata.file_name", ".", 1).cast("long")
    responses = documents.select(
        fetched_at_micros, F.timestamp_micros(fetched_at_micros), F.lit(200), "value"
    )
    return responses.toDF(*POLL_RESPONSES.schema.names)
