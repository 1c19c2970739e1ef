"""Loaders for the corpus tables, and document column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY_SCHEMA = "struct<doc_id: bigint, text_hash: bigint>"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items (``item_id``, ``text``) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels as one row per rated ``doc_id``, with boolean ``good`` and ``toxic`` columns.

    If a document has several ratings, the worst is used. Ratings with a null ``doc_id`` or
    ``quality`` are dropped.
    """
    return (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(
            (F.min("quality") == 1).alias("good"),
            F.max("toxic").eqNullSafe(1).alias("toxic"),
        )
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def row_key() -> Column:
    """Return the key for joining results back to input rows.

    Unlike ``doc_id``, it distinguishes rows with different texts and is never null.
    """
    # Cast to the exact type of a stored key so that joins can reuse the existing partitioning.
    return (
        F.struct(doc_id(), F.xxhash64(text_or_empty()))
        .cast(ROW_KEY_SCHEMA)
        .alias("key")
    )


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")
