"""Skew-resistant window functions that spread a key's ordered rows across tasks.

A plain window partitioned by key stalls when one hot key holds a large share of the rows, as a
factory-default transponder address does. ``SlicedWindow`` splits such a key into consecutive
*slices* and evaluates the window per slice. State is carried between slices through one
pre-aggregated summary row per slice. Results are exact regardless of the slice boundaries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Smaller slices do not justify the summary overhead, so small micro-batches skip sampling entirely.
MIN_SLICE_SETTING = "spark.wakeline.minSliceRows"
_MIN_SLICE_ROWS = "1000"

_SLICE = "_slice"
# Slices are hash-partitioned, so the load is balanced only if each task gets many of them.
_SLICES_PER_TASK = 16
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed for per-slice evaluation.

    ``within`` evaluates it over the row's own slice. ``summary`` aggregates a slice, ``across``
    computes each slice's carry-over value from the summaries, and ``combine`` merges the local
    and carry-over values.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``key``, sorted ascending by ``order`` and split into slices.

    Key and order columns must be non-null and together uniquely identify a row. Use ``periodic``
    when a fixed range of the order holds few rows for any key, and ``balanced`` otherwise.
    """

    key: Sequence[str]
    order: Sequence[str]
    slice_no: Column
    # Flags keys with multiple slices. Set only when their summaries are small enough to broadcast.
    _is_hot: Column | None = None

    @classmethod
    def periodic(
        cls, key: Sequence[str], order: Sequence[str], period: Column
    ) -> SlicedWindow:
        """Slice every key by ``period``, which must be non-decreasing along ``order``."""
        return cls(key, order, period)

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> SlicedWindow:
        """Slice only the hot keys, which exceed a fraction of one task's workload.

        Boundaries come from a sample whose size depends on the cluster, not on the data. They only
        affect load balancing, so ``df`` may be any cheap approximation of the actual input. Order
        columns must be integers; with no key columns, the window is global. Pass the ``row_count``
        of ``df`` if it is known, to avoid a count.
        """
        key_hash = F.xxhash64(F.lit(0), *key)
        sort_key = F.array(key_hash, *order)
        boundaries = _compute_hot_key_boundaries(
            df.select(sort_key), df.count() if row_count is None else row_count
        )
        is_hot = key_hash.isin(sorted({boundary[0] for boundary in boundaries}))
        return cls(
            key,
            order,
            F.when(is_hot, _find_slice_index(boundaries, sort_key)).otherwise(0),
            is_hot,
        )

    def previous(self, *columns: str) -> SlicedWindowFunction:
        """Return the previous row's ``columns`` as a struct (lag); null for a key's first row."""
        return self._neighbour(columns, F.lag, F.max_by)

    def following(self, *columns: str) -> SlicedWindowFunction:
        """Return the next row's ``columns`` as a struct (lead); null for a key's last row."""
        return self._neighbour(columns, F.lead, F.min_by)

    @staticmethod
    def sum_before(value: Column) -> SlicedWindowFunction:
        """Return the sum of ``value`` over the key's preceding rows; 0 for its first row."""
        zero = F.lit(0)
        return _aggregate_preceding(
            F.sum, value, lambda a, b: F.coalesce(a, zero) + F.coalesce(b, zero)
        )

    @staticmethod
    def max_before(value: Column) -> SlicedWindowFunction:
        """Return the maximum ``value`` over the key's preceding rows; null if there is none."""
        return _aggregate_preceding(F.max, value, F.greatest)

    def annotate(self, df: DataFrame, **window_fns: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function. The input is scanned twice and shuffled once."""
        sliced = df.withColumn(_SLICE, self.slice_no)
        slice_window = self._within_slice()
        local_df = sliced.withColumns(
            {name: fn.within(slice_window) for name, fn in window_fns.items()}
        )
        combined_cols = {
            name: fn.combine(F.col(name), F.col("_inherited")[name])
            for name, fn in window_fns.items()
        }
        return (
            local_df.join(
                self._inherited(sliced, window_fns), [*self.key, _SLICE], "left"
            )
            .withColumns(combined_cols)
            .select(*df.columns, *window_fns)
        )

    def runs(
        self,
        df: DataFrame,
        columns: Sequence[str],
        breaks: Callable[[Column, Column], Column],
        **measures: tuple[Callable[[Column], Column], Column],
    ) -> DataFrame:
        """Sessionize each key, aggregating each maximal run of consecutive rows into one row.

        ``breaks`` takes two adjacent rows, as structs of the order columns and ``columns``, and
        returns whether a run ends between them. The result has the key, those structs for the run's
        ``first`` and ``last`` row, and the measures. Each measure pairs an aggregate function that
        can be reapplied to its partial results (sum, min, max) with the value to aggregate.
        """
        slice_window = self._within_slice()
        partial_runs = (
            df.withColumn(_SLICE, self.slice_no)
            .withColumn("_row", F.struct(*self.order, *columns))
            .withColumns(
                {
                    "_before": F.lag("_row").over(slice_window),
                    "_ends_slice": F.lead(self.order[0]).over(slice_window).isNull(),
                }
            )
            .withColumn(
                "_piece", _running_boundary_count(breaks, F.col("_row"), slice_window)
            )
            .groupBy(*self.key, _SLICE, "_piece")
            .agg(
                F.min("_row").alias("first"),
                F.max("_row").alias("last"),
                F.max("_ends_slice").alias("_ends_slice"),
                *[
                    agg_fn(value).alias(name)
                    for name, (agg_fn, value) in measures.items()
                ],
            )
        )

        # Only a slice's first and last partial runs can cross its boundaries. Those are merged in
        # one partition per key; all others are complete and stay partitioned by slice.
        follows_break = F.col("_piece") > 0
        merge_partition = F.when(follows_break & ~F.col("_ends_slice"), F.col(_SLICE))
        merge_window = Window.partitionBy(*self.key, "_lane").orderBy(_SLICE, "_piece")
        run_id = _running_boundary_count(
            lambda a, b: follows_break | breaks(a, b), F.col("first"), merge_window
        )
        return (
            partial_runs.withColumn("_lane", merge_partition)
            .withColumn("_before", F.lag("last").over(merge_window))
            .withColumn("_run", run_id)
            .groupBy(*self.key, "_lane", "_run")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                *[
                    agg_fn(F.col(name)).alias(name)
                    for name, (agg_fn, _) in measures.items()
                ],
            )
            .drop("_lane", "_run")
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, _SLICE).orderBy(*self.order)

    def _neighbour(
        self, columns: Sequence[str], offset_fn: Callable, boundary_agg: Callable
    ) -> SlicedWindowFunction:
        row = F.struct(*columns)
        if len(self.order) == 1:
            # Numeric columns allow hash aggregation, whereas structs force sort-based aggregation.
            boundary_row = F.struct(
                *(boundary_agg(name, *self.order).alias(name) for name in columns)
            )
        else:
            boundary_row = boundary_agg(row, F.struct(*self.order))
        return SlicedWindowFunction(
            within=lambda window: offset_fn(row).over(window),
            summary=boundary_row,
            across=lambda summary, window: offset_fn(summary).over(window),
            combine=F.coalesce,
        )

    def _inherited(
        self, sliced: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Return one row per slice with the values carried over from the key's other slices."""
        split_key_rows = sliced if self._is_hot is None else sliced.filter(self._is_hot)
        summaries = split_key_rows.groupBy(*self.key, _SLICE).agg(
            *[fn.summary.alias(name) for name, fn in window_fns.items()]
        )
        key_window = Window.partitionBy(*self.key).orderBy(_SLICE)
        values = [
            fn.across(F.col(name), key_window).alias(name)
            for name, fn in window_fns.items()
        ]
        carry_over = summaries.select(
            *self.key, _SLICE, F.struct(*values).alias("_inherited")
        )
        return carry_over if self._is_hot is None else F.broadcast(carry_over)


def _aggregate_preceding(
    agg_fn: Callable, value: Column, combine: Callable
) -> SlicedWindowFunction:
    def over_preceding(values: Column, window: WindowSpec) -> Column:
        return agg_fn(values).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return SlicedWindowFunction(
        lambda window: over_preceding(value, window),
        agg_fn(value),
        over_preceding,
        combine,
    )


def _running_boundary_count(
    breaks: Callable, current: Column, window: WindowSpec
) -> Column:
    previous = F.col("_before")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.count(F.when(previous.isNotNull() & breaks(previous, current), 1)).over(
        running_window
    )


def _compute_hot_key_boundaries(
    sort_keys: DataFrame, row_count: int
) -> list[list[int]]:
    """Sample ``[key hash, *order]`` quantiles, keeping those of keys that contain more than one.

    There are at most ``_MAX_SLICES`` boundaries, so the hot keys have at most twice as many slices.
    """
    spark = sort_keys.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    min_slice_rows = int(spark.conf.get(MIN_SLICE_SETTING, _MIN_SLICE_ROWS))
    num_slices = min(
        num_tasks * _SLICES_PER_TASK, _MAX_SLICES, row_count // min_slice_rows
    )
    if num_slices < 2:
        return []
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
    sample = sorted(
        sort_key for (sort_key,) in sort_keys.sample(fraction, seed=0).collect()
    )
    boundaries = sample[:: len(sample) // num_slices + 1]
    boundaries_per_key = Counter(boundary[0] for boundary in boundaries)
    return [boundary for boundary in boundaries if boundaries_per_key[boundary[0]] > 1]


def _find_slice_index(boundaries: list[list[int]], sort_key: Column) -> Column:
    """Count the sorted ``boundaries`` at or before ``sort_key`` using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    strides = F.lit(
        [2**power for power in range(len(boundaries).bit_length() - 1, 0, -1)] + [1]
    )

    def search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return F.when(
                F.get(boundary_array, next_index - 1) <= target, next_index
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    # Wrap the sort key in an array so that it is evaluated once rather than at every stride.
    return F.transform(F.array(sort_key), search)[0]
