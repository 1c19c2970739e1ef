"""Test the physical plan properties that determine query cost on large tables."""

import re

import pytest

from tests.builders import archive, message, make_position_event
from wakeline.catalog import discover_queries
from wakeline.schema import FLIGHT_DEFAULTS
from wakeline.sources.feeds import FLIGHT_EVENTS, STORED_FLIGHTS, TOPIC_MESSAGES


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a skewed dataset big enough to get large-table plans. A third of the rows share one hot key."""
    dataset_dir = tmp_path_factory.mktemp("crowded")
    keys = [(f"{n % 500:06x}", n) if n % 3 else ("hot", 0) for n in range(30_000)]
    rows = [
        FLIGHT_DEFAULTS | make_position_event(*key, 0, 0, altitude=100, callsign="WKL1")
        for key in keys
    ]
    archive(dataset_dir, FLIGHT_EVENTS, rows)
    archive(dataset_dir, STORED_FLIGHTS, rows)
    archive(dataset_dir, TOPIC_MESSAGES, map(message, rows))
    return str(dataset_dir)


@pytest.fixture
def plan_of(spark, crowded_dir, capsys):
    def explain(name: str) -> str:
        discover_queries()[name](spark, crowded_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operators(plan: str) -> list[str]:
    """Return the operator names of a formatted plan, bottom-up from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "in_air_now",
            {"icao24", "time_position", "last_contact", "insert_seq", "on_ground"},
        ),
        ("country_window_counts", {"icao24", "origin_country", "last_contact"}),
    ],
)
def test_plan_prunes_columns_and_has_no_python_udfs(plan_of, name, columns):
    plan = plan_of(name)
    assert get_scanned_columns(plan) == columns
    assert not any("Python" in operator for operator in get_operators(plan))


def test_flights_latest_deduplicates_before_single_shuffle(plan_of):
    operators = get_operators(plan_of("flights_latest"))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("live_feed", "GreaterThanOrEqual(last_contact"),
        ("live_feed_tracks", "In(icao24"),
    ],
)
def test_filters_are_pushed_down_to_parquet_scan(plan_of, name, condition):
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan_of(name))
    assert pushed_filters and all(condition in filters for filters in pushed_filters)


@pytest.mark.parametrize("name", ["late_events", "duplicate_report", "track_resample"])
def test_event_windows_are_partitioned_by_slice_or_day(plan_of, name):
    window_pattern = (
        r"windowspecdefinition\(([^(]*)(?:arrival_seq|time_position)#\w+ ASC"
    )
    partition_specs = re.findall(window_pattern, plan_of(name))
    assert partition_specs and all(
        re.search("(_slice|day)#", keys) for keys in partition_specs
    )


def test_sampling_is_applied_before_shuffle(plan_of):
    plan = plan_of("altitude_sample")
    assert re.search(r"Condition : .*xxhash64", plan).start() < plan.index(
        "hashpartitioning"
    )


def test_close_encounters_uses_equi_join(plan_of):
    operators = get_operators(plan_of("close_encounters"))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


def test_reconciliation_join_reuses_partitioning_from_merge(plan_of):
    operators = get_operators(plan_of("sink_reconciliation"))
    assert operators[: operators.index("SortMergeJoin")].count("Exchange") == 2
