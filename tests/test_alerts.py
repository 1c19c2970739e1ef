"""Test the alert backfill and lateness reports on handcrafted events."""

from tests.builders import MIDNIGHT, events, make_event, values
from wakeline.plans.health import find_outages
from wakeline.plans.lateness import find_late_events


def make_flight_events(spark, *readings):
    """Build events for one aircraft from (time, altitude) pairs in arrival order."""
    return events(
        spark, *(make_event("a", time, altitude) for time, altitude in readings)
    )


def test_window_closes_five_seconds_after_window_end(spark):
    rows = [make_event(None, time) for time in (64, 30, 65, 59, 60, None)]
    late_df = find_late_events(events(spark, *rows))
    assert values(late_df, "arrival_seq", "seconds_behind") == [(3, 6), (5, 65)]


def test_outage_exceeds_one_minute_and_ignores_late_events(spark):
    rows = [
        make_event("a", MIDNIGHT + offset, at=MIDNIGHT + offset)
        for offset in (-200, -140, -79, 90_000)
    ]
    late_event = make_event("b", MIDNIGHT - 141, at=MIDNIGHT - 110)
    assert values(find_outages(events(spark, *rows, late_event)), "seconds") == [
        61,
        90_079,
    ]
