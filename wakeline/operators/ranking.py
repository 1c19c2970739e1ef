"""Top-N ranking and exact percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_top_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with their 1-based rank in the column ``place``.

    Each task keeps only its local top N, and the global window runs only on the final rows.
    """
    top_n = df.orderBy(*order).limit(n)
    return top_n.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def exact_percentiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *extra_aggs: Column
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` for each ``key``.

    Rows are pre-aggregated into counts per distinct value, so a group's cost depends on its
    cardinality rather than its row count. This suits discrete values such as whole seconds, not
    continuous measurements. ``extra_aggs`` are additional aggregates over those counts, which are
    in the column ``frequency``.
    """
    window = Window.partitionBy(*key)
    counts = df.groupBy(*key, value_col).agg(F.count("*").alias("frequency"))
    cumulative = counts.withColumns(
        {
            "_up_to": F.sum("frequency").over(window.orderBy(value_col)),
            "_all": F.sum("frequency").over(window),
        }
    )
    percentiles = [
        F.min(
            F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return cumulative.groupBy(*key).agg(*extra_aggs, *percentiles)
