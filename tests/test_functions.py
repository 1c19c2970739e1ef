"""Test column expressions for the alert rule, null handling, timestamps and geometry."""

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import MIDNIGHT, events
from wakeline.functions import geo, times
from wakeline.functions.events import (
    format_count_line,
    country,
    event_time,
    normalized_callsign,
    is_airborne,
)


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression on a single event."""
    return (
        lambda expression, **event: events(spark, event).select(expression).first()[0]
    )


def at(latitude, longitude):
    return F.struct(
        F.lit(latitude).alias("latitude"), F.lit(longitude).alias("longitude")
    )


def test_only_null_country_defaults_to_unknown(evaluate):
    line = format_count_line(country(), F.lit(1234))
    assert evaluate(line) == "country=Unknown count=1234"
    assert evaluate(line, origin_country="") == "country= count=1234"


def test_event_time_is_last_contact_or_zero(evaluate):
    assert evaluate(event_time(), time_position=5, last_contact=9) == 9
    assert evaluate(event_time(), time_position=5) == 0


def test_null_on_ground_is_treated_as_airborne(evaluate):
    actual = [evaluate(is_airborne(), on_ground=flag) for flag in (True, False, None)]
    assert actual == [False, True, True]


@pytest.mark.parametrize(
    ("callsign", "name"),
    [(" wkl1  ", "WKL1"), ("   ", None), ("\té ß", "\té ß"), (None, None)],
)
def test_normalized_callsign_trims_spaces_and_uppercases_ascii_only(
    evaluate, callsign, name
):
    assert evaluate(normalized_callsign(), callsign=callsign) == name


@pytest.mark.parametrize(
    ("time", "down", "up"), [(59, 0, 60), (60, 60, 60), (-1, -60, 0)]
)
def test_floor_and_ceil_handle_positive_and_negative_timestamps(
    evaluate, time, down, up
):
    rounded = F.array(times.floor_to(F.lit(time), 60), times.ceil_to(F.lit(time), 60))
    assert evaluate(rounded) == [down, up]


def test_hours_are_formatted_in_utc(evaluate):
    assert evaluate(times.utc_hour(F.lit(MIDNIGHT - 1))) == "2025-03-29T23"
    assert evaluate(times.utc_hour(F.lit(MIDNIGHT + 7200))) == "2025-03-30T02"
    assert evaluate(times.utc_hour(F.lit(10**17))) == "9999-12-31T23"


@pytest.mark.parametrize(
    ("start", "end", "degrees"),
    [
        ((5.0, 5.0), (5.0, 5.0), 0),
        ((0.0, 179.5), (0.0, -179.5), 1),
        ((89.0, 0.0), (89.0, 180.0), 2),
        ((-2.5, -180.0), (2.5, 0.0), 180),
    ],
)
def test_distance_matches_great_circle_distance(evaluate, start, end, degrees):
    metres = evaluate(geo.distance_m(at(*start), at(*end)))
    assert metres == pytest.approx(math.radians(degrees) * 6_371_000)


def test_offset_round_trips_across_antimeridian(evaluate):
    start, end = at(60.0, 179.9), at(60.1, -179.8)
    assert tuple(
        evaluate(geo.apply_offset(start, *geo.offset_m(start, end)))
    ) == pytest.approx((60.1, -179.8))


def test_ecef_velocity_matches_one_second_displacement(evaluate):
    start = at(-35.0, 140.0)
    course = F.degrees(F.atan2(F.lit(-4.0), F.lit(3.0)))
    end = geo.apply_offset(start, north=F.lit(3.0), east=F.lit(-4.0))
    displacement = F.array(
        *(
            end_coord - start_coord
            for start_coord, end_coord in zip(geo.to_ecef(start), geo.to_ecef(end))
        )
    )
    velocity = F.array(*geo.to_ecef_velocity(start, F.lit(5.0), course))
    assert evaluate(velocity) == pytest.approx(evaluate(displacement), abs=1e-4)


def test_cross_track_distance_is_positive_to_the_right(evaluate):
    south_of_eastward_line = geo.cross_track_m(
        at(0.0, 0.0), at(0.0, 10.0), at(-1.0, 4.0)
    )
    assert evaluate(south_of_eastward_line) == pytest.approx(geo.METRES_PER_DEGREE)
