"""Tests for track analytics: hand-built cases, and brute-force references where SQL cannot be used."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import MIDNIGHT, events, make_position_event, values
from tests.comparison import run_sql
from wakeline.catalog import load_equivalent_sql
from wakeline.functions.geo import METRES_PER_DEGREE
from wakeline.plans.encounters import predict_conflicts, find_encounters
from wakeline.plans.network import find_airfields, compute_runway_usage
from wakeline.plans.tracks import (
    find_holding_patterns,
    find_position_jumps,
    split_into_legs,
    resample_tracks,
    track_points,
)
from wakeline.plans.untangling import disambiguate_tracks
from wakeline.sources.feeds import FLIGHT_EVENTS


def points(spark, *rows):
    return track_points(events(spark, *rows))


def reference_simplify(track):
    """Simplify (icao24, time, latitude, longitude) tuples with recursive, time-aware Douglas-Peucker."""
    first, last = track[0], track[-1]

    def deviation(point):
        fraction = (point[1] - first[1]) / (last[1] - first[1])
        return math.dist(
            point[2:], [a + (b - a) * fraction for a, b in zip(first[2:], last[2:])]
        )

    deviations = [deviation(point) for point in track[1:-1]]
    max_deviation = max(deviations, default=0)
    if max_deviation - 0.005 < 1e-9:
        return {first, last}
    split_index = next(
        i for i, value in enumerate(deviations, start=1) if max_deviation - value < 1e-9
    )
    return reference_simplify(track[: split_index + 1]) | reference_simplify(
        track[split_index:]
    )


@pytest.mark.parametrize("query", ["track_simplification"])
def test_simplification_matches_recursive_reference(result, data_dir):
    table = run_sql(load_equivalent_sql("track_points"), data_dir).select(
        result.schema.names
    )
    sorted_points = sorted(tuple(row.values()) for row in table.to_pylist())
    hourly_tracks = groupby(
        sorted_points, key=lambda point: (point[0], point[1] // 3600)
    )
    expected = [
        point for _, track in hourly_tracks for point in reference_simplify(list(track))
    ]
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == sorted(expected)


@pytest.mark.parametrize("query", ["hub_rank"])
def test_hub_rank_matches_reference_pagerank(result, data_dir):
    routes = (
        run_sql(load_equivalent_sql("route_counts"), data_dir).to_pandas().itertuples()
    )
    trips = [
        ((r.from_y, r.from_x), (r.to_y, r.to_x)) for r in routes for _ in range(r.trips)
    ]
    departures = Counter(trip[0] for trip in trips)
    arrivals = Counter(trip[1] for trip in trips)
    nodes = {*departures, *arrivals}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        contributions = defaultdict(float)
        for node in nodes:
            targets = [end for start, end in trips if start == node] or nodes
            for target in targets:
                contributions[target] += scores[node] / len(targets)
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    assert sorted(tuple(row.values()) for row in result.to_pylist()) == [
        (*node, departures[node], arrivals[node], pytest.approx(scores[node], rel=1e-9))
        for node in sorted(nodes)
    ]


@pytest.mark.parametrize("query", ["shared_address_split"])
def test_disambiguation_preserves_all_events_of_split_address(result, data_dir):
    statement = """
        SELECT arrival_seq
        FROM (FROM flight_events SEMI JOIN result USING (icao24)) AS sent
        FULL JOIN result USING (arrival_seq)
        WHERE sent.icao24 IS DISTINCT FROM result.icao24 OR (track_id IS NOT NULL) <> coalesce(
            sent.time_position NOTNULL AND abs(sent.latitude) <= 90 AND abs(sent.longitude) <= 180,
            false
        )
    """
    assert run_sql(statement, data_dir, result=result).to_pylist() == []
    result_pdf = result.to_pandas()
    assert result_pdf.arrival_seq.is_unique
    assert (result_pdf.groupby("track_id").icao24.nunique() == 1).all()


@pytest.mark.parametrize("hidden", [[], ["callsign", "origin_country"]])
def test_disambiguation_recovers_sample_aircraft_sharing_one_address(
    spark, sample_dir, hidden
):
    ground_truth_df = FLIGHT_EVENTS.load(spark, sample_dir).where(
        F.col("icao24").rlike("^[1-5][0-9a-f]{5}$")
    )
    masked_df = ground_truth_df.withColumns(
        {name: F.lit("") for name in ("icao24", *hidden)}
    )
    tracks_df = (
        disambiguate_tracks(masked_df).select("arrival_seq", "track_id").dropna()
    )
    labelled_pdf = (
        tracks_df.join(ground_truth_df, "arrival_seq")
        .toArrow()
        .to_pandas()
        .sort_values("time_position")
    )

    majority_count = (
        labelled_pdf.groupby(["track_id", "icao24"])
        .size()
        .groupby("track_id")
        .max()
        .sum()
    )
    assert majority_count >= 0.95 * len(labelled_pdf)
    deltas = labelled_pdf.groupby("icao24")[["time_position", "track_id"]].diff()
    assert (deltas[deltas.time_position.between(1, 30)].track_id == 0).mean() >= 0.98


def test_leg_spans_midnight_and_ends_on_ground_or_after_time_gap(spark):
    offsets = [-1000, -10, 1790, 3591, 3600, 3610, 3620]
    rows = [
        make_position_event("a", MIDNIGHT + offset, 0, n, on_ground=offset == 3610)
        for n, offset in enumerate(offsets)
    ]
    assert values(
        split_into_legs(points(spark, *rows)), "start_time", "points", "distance_km"
    ) == [
        (MIDNIGHT - 1000, 3, pytest.approx(222.39, abs=0.01)),
        (MIDNIGHT + 3591, 2, pytest.approx(111.19, abs=0.01)),
    ]


def test_position_jump_uses_previous_point_regardless_of_age(spark):
    rows = [
        make_position_event("a", MIDNIGHT - 7200, 0, 179.99),
        make_position_event("a", MIDNIGHT - 7190, 0, -179.99),
    ]
    jumps_df = find_position_jumps(
        points(spark, *rows, make_position_event("a", MIDNIGHT + 7200, 0, 0))
    )
    assert values(jumps_df, "time_position", "previous_time") == [
        (MIDNIGHT + 7200, MIDNIGHT - 7190)
    ]


def test_resampling_interpolates_across_antimeridian_and_never_extrapolates(spark):
    rows = [
        make_position_event("a", 0, 0, 179, altitude=100),
        make_position_event("a", 120, 4, -177),
        make_position_event("a", 241, 9, 9),
    ]
    assert values(
        resample_tracks(points(spark, *rows)), "at_time", "longitude", "baro_altitude"
    ) == [
        (0, 179, 100),
        (30, -180, None),
        (60, -179, None),
        (90, -178, None),
        (120, -177, None),
    ]


def test_holding_patterns_span_midnight_and_exclude_alternating_turns(spark):
    def make_track(address, courses):
        start = MIDNIGHT - 60
        return [
            make_position_event(address, start + 30 * n, 0, 0, true_track=c)
            for n, c in enumerate(courses)
        ]

    rows = make_track("left", [0, 270, 180, 90, 360, 270]) + make_track(
        "slalom", [0, 120] * 5
    )
    actual = values(
        find_holding_patterns(points(spark, *rows)), "icao24", "start_time", "points"
    )
    assert actual == [("left", MIDNIGHT + 60, 2)]


def test_detects_encounters_across_pole_and_antimeridian(spark):
    rows = [
        make_position_event("pole1", 0, 89.97, 0, altitude=1000),
        make_position_event("pole2", 9, 89.97, 180, altitude=1299),
        make_position_event("next slot", 10, 89.97, 0, altitude=1000),
        make_position_event("line1", 0, 0, 179.96, altitude=1000),
        make_position_event("line2", 0, 0, -179.96, altitude=1000),
        make_position_event("above", 0, 0, 179.96, altitude=1300),
        make_position_event("beside", 0, 0, 179.876, altitude=1000),
    ]
    actual = values(find_encounters(points(spark, *rows)), "icao24_a", "icao24_b")
    assert actual == [("line1", "line2"), ("pole1", "pole2")]


def test_predicts_conflicts_only_for_converging_aircraft(spark):
    def make_airborne_event(
        address, longitude, course, altitude=3000, vertical_rate=None
    ):
        motion = {
            "velocity": 250.0,
            "true_track": course,
            "vertical_rate": vertical_rate,
        }
        return make_position_event(
            address, 60, 0, longitude, altitude=altitude, **motion
        )

    rows = [
        make_airborne_event("eastbound", 179.9, 90),
        make_airborne_event("head on", -179.9, 270),
    ]
    rows += [
        make_airborne_event("leaving", 179.7, 270),
        make_airborne_event("sinking", 179.9, 90, 3500, vertical_rate=-5.0),
    ]
    actual = values(
        predict_conflicts(points(spark, *rows)), "icao24_a", "icao24_b", "seconds_ahead"
    )
    assert actual == [
        ("eastbound", "head on", pytest.approx(25.96, abs=0.01)),
        ("eastbound", "sinking", pytest.approx(40)),
        ("head on", "sinking", pytest.approx(40)),
    ]


def test_detects_two_second_conflict(spark):
    # Aircraft a and b pass 9,246 m apart after 32.5 s; c passes a 20 m further away.
    def make_airborne_event(address, north, east, course):
        coordinates = (metres / METRES_PER_DEGREE for metres in (north, east))
        return make_position_event(
            address, 60, *coordinates, altitude=3000, velocity=250.0, true_track=course
        )

    rows = (
        make_airborne_event("a", 0, 0, 90),
        make_airborne_event("b", 9246, 16_250, 270),
        make_airborne_event("c", -9266, 16_250, 270),
    )
    actual = values(
        predict_conflicts(points(spark, *rows)), "icao24_a", "icao24_b", "seconds_ahead"
    )
    assert actual == [("a", "b", pytest.approx(31.5, abs=0.1))]


def test_airfields_are_connected_components_of_dense_cells(spark):
    def make_ground_events(y, x, count):
        return [
            make_position_event(f"a{n}", 0, y / 128, x / 128, on_ground=True)
            for n in range(count)
        ]

    diagonal_rows = [row for n in range(12) for row in make_ground_events(n, -n, 3)]
    airfields_df = find_airfields(
        events(
            spark,
            *diagonal_rows,
            *make_ground_events(12, -12, 2),
            *make_ground_events(13, -13, 4),
        )
    )
    columns = "cell_y", "cell_x", "cells", "events", "aircraft"
    assert values(airfields_df, *columns) == [(0, 0, 12, 36, 3), (13, -13, 1, 4, 4)]


def test_runway_number_is_derived_from_airborne_course(spark):
    def make_transition(address, course_before, course_after, latitude_delta=0.0):
        return [
            make_position_event(
                address,
                time,
                latitude,
                0.1,
                on_ground=course is None,
                true_track=course,
            )
            for time, latitude, course in (
                (0, 0.1, course_before),
                (10, 0.1 + latitude_delta, course_after),
            )
        ]

    rows = (
        make_transition("a", None, 2)
        + make_transition("b", 356, None)
        + make_transition("c", None, 85)
    )
    usage_df = compute_runway_usage(
        points(spark, *rows, *make_transition("shared", None, 200, latitude_delta=0.3))
    )
    assert values(usage_df, "runway", "takeoffs", "landings") == [(9, 1, 0), (36, 1, 1)]


def test_runway_usage_ignores_spurious_ground_flag_at_cruise_speed(spark):
    rows = [
        make_position_event(
            f"{speed}",
            10 * n,
            0.02 * n,
            0,
            on_ground=n == 1,
            true_track=0.0,
            velocity=speed,
        )
        for speed in (230.0, None)
        for n in range(3)
    ]
    assert compute_runway_usage(points(spark, *rows)).isEmpty()


@pytest.mark.parametrize("query", ["shared_address_split"])
def test_every_shared_address_is_split(result, data_dir):
    shared_addresses = run_sql(load_equivalent_sql("shared_addresses"), data_dir)[
        "icao24"
    ].to_pylist()
    assert set(shared_addresses) <= set(result["icao24"].to_pylist())
