"""Test report boundary conditions on small inputs with hand-computed expected results."""

import pytest

from tests.builders import (
    MIDNIGHT,
    archive,
    make_event,
    message,
    make_poll,
    make_position_event,
    state,
    values,
)
from wakeline.catalog import discover_queries
from wakeline.schema import FLIGHT_DEFAULTS
from wakeline.sources.feeds import FEEDS


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given rows and returns sorted tuples."""

    def run_query(name, *events, polls=(), messages=(), stored=()):
        tables = polls, messages, events, [FLIGHT_DEFAULTS | row for row in stored]
        for feed, rows in zip(FEEDS, tables):
            archive(tmp_path, feed, rows)
        result_df = discover_queries()[name](spark, str(tmp_path))
        return values(result_df, *result_df.columns)

    return run_query


def test_window_is_end_exclusive_and_counts_null_timestamps(report):
    rows = [make_event("a", None), make_event("a", 59, origin_country="Unknown")]
    rows += [make_event(None, 60), make_event("", -1)]
    assert report("country_window_counts", *rows) == [
        (-60, 0, "Unknown", 1, 1, "country=Unknown count=1"),
        (0, 60, "Unknown", 2, 1, "country=Unknown count=2"),
        (60, 120, "Unknown", 1, 0, "country=Unknown count=1"),
    ]


def test_surge_requires_ten_events_and_twice_the_15_minute_baseline(report):
    cases = {
        "twice": (75, 900, 10),
        "less": (76, 900, 10),
        "few": (1, 900, 9),
        "far": (1, 960, 10),
    }
    rows = [
        make_event(None, time, origin_country=name)
        for name, (n_baseline, window_start, n_current) in cases.items()
        for time in [0] * n_baseline + [window_start] * n_current
    ]
    assert report("country_traffic_surges", *rows) == [(900, "twice", 10, 5, 2)]


def test_rollup_sums_flights_and_counts_distinct_aircraft_across_days(report):
    rows = make_event("a", MIDNIGHT - 1, 100), make_event(
        "a", MIDNIGHT, 900, on_ground=True
    )
    before_midnight = (1, 1, 1, 100)
    after_midnight = (1, 0, 1, None)
    periods = {
        "2025-03-29": before_midnight,
        "2025-03-29T23": before_midnight,
        "2025-03-30": after_midnight,
    }
    periods |= {"2025-03-30T00": after_midnight, "all": (2, 1, 1, 100)}
    assert report("country_traffic_rollup", *rows) == [
        (period, scope, "", *metrics)
        for period, metrics in periods.items()
        for scope in ("country", "world")
    ]


def test_aircraft_expires_from_snapshots_at_five_minutes(report):
    landed_snapshots = [(time, "Unknown", 1, 0, None) for time in range(120, 361, 60)]
    rows = make_event("a", 120, 5, on_ground=True), make_event("a", 60, 300)
    assert report("airspace_snapshots", *rows) == [
        (60, "Unknown", 1, 1, 300),
        *landed_snapshots,
    ]


def test_grid_cell_includes_lower_bounds_and_does_not_wrap(report):
    rows = (
        make_position_event("a", 0, -0.25, 180, altitude=10),
        make_position_event("a", 1, -0.26, 180),
        make_position_event("b", 0, 90.1, 0),
    )
    assert report(
        "traffic_density_grid", *rows, make_position_event("c", 0, 0, 0, on_ground=True)
    ) == [
        (1, -1, 180, 2, 1, 10),
        (4, -2, 720, 1, 1, None),
        (4, -1, 720, 1, 1, 10),
        (16, -5, 2880, 1, 1, None),
        (16, -4, 2880, 1, 1, 10),
    ]


def test_peak_minute_tie_resolves_to_earliest(report):
    times = {"a": (59, 60, 119), "b": (119, 120), "c": (179, 3600)}
    rows = (
        make_position_event(address, time, 0.5, 0.5)
        for address in times
        for time in times[address]
    )
    assert report("sector_load", *rows) == [
        (0, 0, 0, 3, 5, 2, 60),
        (0, 0, 3600, 1, 1, 1, 3600),
    ]


def test_level_flight_is_under_one_metre_per_second_and_due_south_is_westbound(report):
    points = [
        (0, 3048, 360),
        (10, 3057.5, 180),
        (70, 3057.5, 90),
        (80, 3067.5, 90),
        (141, 3067.5, 90),
    ]
    rows = (
        make_position_event("a", time, 0, 0, altitude=altitude, true_track=course)
        for time, altitude, course in points
    )
    assert report("cruise_levels", *rows) == [
        (100, "east", 10, 1),
        (100, "west", 60, 1),
    ]


def test_profile_treats_only_spaces_as_blank_and_signed_zeros_as_equal(report):
    fields = zip(["", "  ", "\t", None], [0.0, -0.0, -2.5, None])
    rows = (
        {"callsign": callsign, "velocity": speed, "on_ground": True}
        for callsign, speed in fields
    )
    profile = {
        name: tuple(stats) for name, *stats in report("event_field_profile", *rows)
    }
    assert profile.pop("callsign") == (1, 3, 2, 3, None, None)
    assert profile.pop("velocity") == (1, 3, 0, 2, -2.5, 0)
    assert profile.pop("on_ground") == (0, 4, 0, 1, None, None)
    assert list(profile.values()) == [(4, 0, 0, 0, None, None)] * 9


def test_reconciliation_applies_null_defaults_before_comparing(report):
    rows = [
        make_event(name, None)
        for name in ("equal", "different", "behind", "ahead", "stream")
    ]
    stored = [
        make_event("equal", 0),
        make_event("different", 0, callsign=""),
        make_event("table", 3600),
    ]
    stored += [
        make_event("behind", 0, last_contact=-1),
        make_event("ahead", 0, last_contact=1),
    ]
    statuses = "different", "equal", "stream_only", "table_ahead", "table_behind"
    expected = [*((0, status, 1, 1) for status in statuses), (3600, "table_only", 1, 1)]
    assert report("sink_reconciliation", *rows, stored=stored) == expected


def test_null_and_zero_timestamps_share_key_but_are_not_exact_duplicates(report):
    rows = (
        make_event("a", None),
        make_event("a", 0),
        make_event("a", 0, last_contact=-1),
        make_event("a", None),
    )
    kinds = "new_key", "outdated", "repeat", "replaces"
    assert report("duplicate_report", *rows, make_event(None, 0)) == [
        ("Unknown", kind, 1) for kind in kinds
    ]


def test_event_is_late_once_watermark_reaches_window_end(report):
    rows = (
        make_event("a", 65),
        make_event("a", 59),
        make_event("a", 89),
        make_event(None, None),
    )
    expected_on_time = [(delay, 0, 0, 0) for delay in (30, 60, 120, 300)]
    expected_late = [(0, 2, 0.5, 1), (5, 2, 0.5, 1), (15, 1, 0.25, 1)]
    assert report("watermark_delay_sweep", *rows) == expected_late + expected_on_time


def test_invalid_elements_count_toward_cap(report):
    elements = [None] * 199 + [
        state({"icao24": address}) for address in ("a", "a", "b", None)
    ]
    assert report("cap_loss_by_country", polls=[make_poll(elements)]) == [
        ("Unknown", 4, 1, 2, 1)
    ]


def test_poll_health_deduplicates_polls_and_groups_by_fetch_hour(report):
    polls = [make_poll([state({})] * n, poll_id=n, at=3599.9) for n in (200, 300, 300)]
    polls += [make_poll([], at=3600, http_status=status) for status in (399, 400)]
    assert report("poll_health", polls=polls) == [
        (0, 2, 0, 0, 0, 0, 1, 500, 0.8),
        (3600, 2, 1, 0, 1, 0, 0, 0, None),
    ]


def test_empty_message_key_is_valid_only_for_null_address(report):
    keys = [("a", b"a"), (None, b""), ("a", b"A"), ("a", b""), (None, None)]
    messages = [
        message({"icao24": address}) | {"msg_key": key} for address, key in keys
    ]
    assert report("topic_key_audit", messages=messages) == [
        (MIDNIGHT, "missing", 1, 0, 4),
        (MIDNIGHT, "ok", 2, 1, 0),
        (MIDNIGHT, "wrong", 2, 1, 2),
    ]


def test_takeoff_or_landing_requires_events_1_to_60_seconds_apart(report):
    rows = (
        make_event("a", time, on_ground=n % 2 == 1)
        for n, time in enumerate((0, 60, 61, 61, 122))
    )
    assert report("takeoffs_landings", *rows) == [
        (1, "a", None, "landing", 60, None, None, None),
        (2, "a", None, "takeoff", 61, None, None, 1),
    ]


def test_coverage_gap_is_over_one_minute_and_at_most_30_minutes(report):
    rows = (
        make_position_event("a", time, -0.5, 0) for time in (0, 60, 121, 1921, 3722)
    )
    assert report("coverage_gaps", *rows) == [(-1, 0, 2, 1861, 1800, 5)]


def test_route_counts_require_five_minute_trips_and_use_lower_median(report):
    times = 0, 300, 599, 1599
    rows = (
        make_position_event("a", time, 0, 0.49 + n % 2 / 100, on_ground=True)
        for n, time in enumerate(times)
    )
    assert report("route_counts", *rows) == [(0, 0, 0, 1, 2, 1, 300)]


def test_reused_callsign_creates_new_version(report):
    callsigns = [(1, "X "), (2, " "), (3, " X"), (5, "x"), (5, "X")]
    rows = (make_event("a", time, callsign=callsign) for time, callsign in callsigns)
    assert report("callsign_history", *rows) == [
        ("a", 1, "X", 1, 5, 2),
        ("a", 2, "x", 5, 5, 1),
        ("a", 3, "X", 5, None, 1),
    ]


def test_shared_address_requires_distinct_callsigns_in_same_minute(report):
    callsigns = [(0, "x1 "), (59, "X1"), (60, "Y"), (61, " "), (120, "é"), (179, "É")]
    rows = (make_event("", time, callsign=callsign) for time, callsign in callsigns)
    assert report("shared_addresses", *rows) == [("", 3, 1, 2, 120)]


def test_merge_can_change_top_country(report):
    stored = [make_event("a", 1, altitude, origin_country="B") for altitude in (10, 2)]
    stored.append(make_event("b", 1, 3, origin_country="A"))
    assert report("panels_before_and_after_merge", stored=stored) == [
        ("merged", 2, 2, 2, 2, "A", 1),
        ("raw", 3, 3, 2, 5, "B", 2),
    ]
