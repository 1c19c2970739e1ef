"""Test that SlicedWindow matches a sequential scan over each key's rows."""

import random
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import values
from wakeline.operators.timeline import SlicedWindow

# Skewed (key, time, number, value) rows: a third have the key "hot", and half of those share time 0.
_rng = random.Random(3)
ROWS = sorted(
    (
        "hot" if number % 3 == 0 else f"key{_rng.randrange(300)}",
        0 if number % 2 == 0 else _rng.randrange(-500, 500),
        number,
        _rng.choices([1, 2, None], [20, 2, 1])[0],
    )
    for number in range(3000)
)
ROWS_BY_KEY = [list(rows) for _, rows in groupby(ROWS, key=lambda row: row[0])]


@pytest.fixture(scope="module")
def rows(spark):
    columns = zip(*sorted(ROWS, key=lambda row: row[2]))
    return spark.createDataFrame(
        pa.table(list(columns), ["key", "time", "number", "value"])
    )


@pytest.fixture(scope="module", params=["balanced", "periodic", "uncut"])
def timeline(request, rows):
    if request.param == "periodic":
        return SlicedWindow.periodic(
            ["key"], ["time", "number"], F.floor(F.col("time") / 7)
        )
    sample_df = rows if request.param == "balanced" else rows.limit(0)
    return SlicedWindow.balanced(sample_df, ["key"], ["time", "number"])


def test_window_functions_span_slice_boundaries(rows, timeline):
    annotated_df = timeline.annotate(
        rows,
        previous=timeline.previous("number"),
        following=timeline.following("number"),
        total=timeline.sum_before(F.col("value")),
        highest=timeline.max_before(F.col("value")),
    )
    expected = []
    for key_rows in ROWS_BY_KEY:
        numbers = [None, *(row[2] for row in key_rows), None]
        for i in range(len(key_rows)):
            prior_values = [row[3] for row in key_rows[:i] if row[3] is not None]
            neighbours = numbers[i], numbers[i + 2]
            expected.append(
                (
                    key_rows[i][2],
                    *neighbours,
                    sum(prior_values),
                    max(prior_values, default=None),
                )
            )
    columns = "number", "previous.number", "following.number", "total", "highest"
    assert values(annotated_df, *columns) == sorted(expected)


def test_runs_are_merged_across_slices(rows, timeline):
    runs_df = timeline.runs(
        rows,
        ["value"],
        breaks=lambda previous, current: ~previous.value.eqNullSafe(current.value),
        length=(F.sum, F.lit(1)),
    )
    expected_runs = [
        list(run)
        for key_rows in ROWS_BY_KEY
        for _, run in groupby(key_rows, key=lambda row: row[3])
    ]
    expected = sorted((run[0][2], run[-1][2], len(run)) for run in expected_runs)
    assert values(runs_df, "first.number", "last.number", "length") == expected


def test_window_without_partition_keys_spans_all_rows(rows):
    global_window = SlicedWindow.balanced(rows, [], ["number"])
    counted_df = global_window.annotate(
        rows, earlier=global_window.sum_before(F.lit(1))
    )
    assert values(counted_df, "number", "earlier") == [(n, n) for n in range(len(ROWS))]


def test_only_hot_key_is_split_even_when_half_its_rows_share_a_timestamp(rows):
    window = SlicedWindow.balanced(rows, ["key"], ["time", "number"])
    slice_sizes = values(rows.groupBy("key", window.slice_no).count(), "count", "key")
    assert max(slice_sizes)[0] < len(ROWS) / 30
    assert len([key for _, key in slice_sizes if key != "hot"]) == len(ROWS_BY_KEY) - 1
