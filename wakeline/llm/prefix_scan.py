"""Compute running aggregates over a whole table without moving it into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.workspace import Workspace


def with_prefix_aggregates(
    df: DataFrame,
    workspace: Workspace,
    order: Sequence[str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates over all preceding rows, ordered by ``order`` and partitioned by ``within``.

    ``sums`` and ``maxima`` map output columns to the input columns they aggregate. The first row
    gets a sum of 0 and a null maximum. Ties in ``order`` are broken arbitrarily.

    The table is range partitioned and each partition is scanned independently. A second scan over
    one summary row per partition gives the aggregates of the preceding partitions. ``df`` is read
    twice, so pass a materialized table.
    """
    maxima = maxima or {}
    aggregates = {name: (F.sum, column) for name, column in sums.items()}
    aggregates |= {name: (F.max, column) for name, column in maxima.items()}
    partitioned = workspace.store(
        df.repartitionByRange(*within, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    frame = (Window.unboundedPreceding, -1)
    preceding_ranges = Window.partitionBy(*within).orderBy("_range").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy("_range", *within).orderBy(*order).rowsBetween(*frame)
    )
    range_prefixes = (
        partitioned.groupBy("_range", *within)
        .agg(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_fn(name).over(preceding_ranges)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )

    local_prefixes = {
        name: agg_fn(column).over(preceding_rows)
        for name, (agg_fn, column) in aggregates.items()
    }
    totals = {
        name: F.zeroifnull(name) + F.zeroifnull(local_prefixes[name]) for name in sums
    }
    totals |= {name: F.greatest(name, local_prefixes[name]) for name in maxima}
    return (
        partitioned.join(range_prefixes, ["_range", *within])
        .withColumns(totals)
        .drop("_range")
    )
