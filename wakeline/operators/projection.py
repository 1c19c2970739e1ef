"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` exactly once per row.

    Predicate pushdown inlines a projected expression everywhere the filter references it, which
    could parse the same document many times. Spark does not push down a filter on a generator's
    output, so the explode acts as an optimization barrier.
    """
    return df.withColumn(name, value).withColumn(name, F.explode_outer(F.array(name)))
