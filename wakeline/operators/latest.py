"""Deduplicate records by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, key: Sequence[Column | str], version: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``version`` for each ``key``, treating nulls as lowest.

    Spark plans the rank filter as a window group limit that also runs before the shuffle, so each
    map task emits one row per key regardless of how many versions it has. Unlike aggregating a
    struct of the whole row, this lets Spark prune columns that are unused downstream.
    """
    newest_first = Window.partitionBy(*key).orderBy(*map(F.desc, version))
    ranked = df.withColumn("_age", F.row_number().over(newest_first))
    return ranked.filter(F.col("_age") == 1).drop("_age")
