"""Test that models return the expected rows for any input and are accurate on the sample holdout set."""

import math

import numpy as np
import pytest

from tests.builders import MIDNIGHT, events, make_event, make_position_event, values
from tests.comparison import assert_same_table, run_sql
from wakeline.catalog import load_equivalent_sql
from wakeline.models.climb import impute_vertical_rate
from wakeline.models.landing import forecast_landings
from wakeline.models.phases import FEATURE_RANGES, cluster_flight_regimes
from wakeline.models.routes import score_flights

HOLDOUT_PREDICATE = "icao24[-1] IN ('c', 'd', 'e', 'f')"


@pytest.fixture
def is_realistic(data_dir, sample_dir) -> bool:
    """Return whether the dataset has a learnable signal. The edge-case dataset is random, so it has none."""
    return data_dir == sample_dir


def assert_matches_sql(result, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_table(result.select(expected.schema.names), expected)


def mean_absolute_error(predictions):
    return (predictions.actual - predictions.predicted).abs().mean()


def angular_distance(lat_a, lon_a, lat_b, lon_b):
    phi_a, phi_b, delta_lon = map(np.radians, (lat_a, lat_b, lon_b - lon_a))
    haversine = (
        np.sin((phi_b - phi_a) / 2) ** 2
        + np.cos(phi_a) * np.cos(phi_b) * np.sin(delta_lon / 2) ** 2
    )
    return 2 * np.arcsin(np.sqrt(haversine))


@pytest.mark.parametrize("query", ["on_ground_model"])
def test_on_ground_model_predicts_ground_flag(result, data_dir, is_realistic):
    sql = f"""
        SELECT arrival_seq, on_ground AS actual
        FROM flight_events WHERE {HOLDOUT_PREDICATE} OR on_ground IS NULL
    """
    assert_matches_sql(result, sql, data_dir)
    pdf = result.to_pandas()
    assert pdf.probability.between(0, 1).all()
    assert (pdf.predicted == (pdf.probability >= 0.5)).all()
    if is_realistic:
        assert (pdf.predicted == pdf.actual).groupby(pdf.actual).mean().mean() >= 0.9


@pytest.mark.parametrize("query", ["vertical_rate_model"])
def test_vertical_rate_model_beats_zero_baseline(result, data_dir, is_realistic):
    sql = f"""
        SELECT arrival_seq, vertical_rate AS actual FROM flight_events
        WHERE icao24 IS NOT NULL AND baro_altitude IS NOT NULL AND ({HOLDOUT_PREDICATE} OR actual IS NULL)
    """
    assert_matches_sql(result, sql, data_dir)
    pdf = result.to_pandas()
    assert np.isfinite(pdf.predicted).all()
    if is_realistic:
        assert mean_absolute_error(pdf) <= 0.5 * pdf.actual.abs().mean()


@pytest.mark.parametrize("query", ["alert_forecast"])
def test_alert_forecast_meets_roc_auc_threshold(result, data_dir, is_realistic):
    sql = f"""
        SELECT previous_seq AS arrival_seq, coalesce(abs(rate) >= 6, false) AS actual
        FROM ({load_equivalent_sql("rated_events")}) WHERE {HOLDOUT_PREDICATE} AND previous_seq IS NOT NULL
    """
    assert_matches_sql(result, sql, data_dir)
    pdf = result.to_pandas()
    assert pdf.probability.between(0, 1).all()
    if is_realistic:
        positives = pdf.actual.sum()
        negatives = (~pdf.actual).sum()
        roc_auc = (
            pdf.probability.rank()[pdf.actual].mean() - (positives + 1) / 2
        ) / negatives
        assert roc_auc >= 0.85


@pytest.mark.parametrize("query", ["position_forecast"])
def test_position_forecast_beats_last_position_baseline(result, data_dir, is_realistic):
    sql = f"""
        WITH points AS ({load_equivalent_sql("track_points")})
        SELECT icao24, here.time_position, there.time_position AS target_time,
            here.latitude, here.longitude, there.latitude AS north, there.longitude AS east
        FROM points AS here JOIN points AS there USING (icao24)
        WHERE {HOLDOUT_PREDICATE} AND here.airborne AND target_time - here.time_position BETWEEN 60 AND 90
        QUALIFY target_time = min(target_time) OVER (PARTITION BY icao24, here.time_position)
    """
    targets = run_sql(sql, data_dir)
    join_keys = ["icao24", "time_position", "target_time"]
    assert_same_table(result.select(join_keys), targets.select(join_keys))
    pdf = result.to_pandas().merge(targets.to_pandas(), on=join_keys)
    assert pdf.predicted_latitude.between(-90, 90).all()
    assert pdf.predicted_longitude.between(-180, 180).all()
    if is_realistic:
        model_error = angular_distance(
            pdf.predicted_latitude, pdf.predicted_longitude, pdf.north, pdf.east
        )
        baseline_error = angular_distance(
            pdf.latitude, pdf.longitude, pdf.north, pdf.east
        )
        assert model_error.median() <= baseline_error.median() / 5


@pytest.mark.parametrize("query", ["landing_time_forecast"])
def test_landing_time_forecast_beats_median_baseline(result, data_dir, is_realistic):
    sql = f"""
        WITH points AS (FROM ({load_equivalent_sql("track_points")}) WHERE {HOLDOUT_PREDICATE})
        SELECT here.*, down.time_position - here.time_position AS actual,
            down.latitude AS north, down.longitude AS east
        FROM points AS here
        ASOF LEFT JOIN (FROM points WHERE on_ground AND velocity <= 100) AS down
            ON here.icao24 = down.icao24 AND here.time_position < down.time_position
        WHERE here.airborne AND here.vertical_rate < 0
    """
    descents = run_sql(sql, data_dir).to_pandas()
    distance_m = (
        angular_distance(
            descents.latitude, descents.longitude, descents.north, descents.east
        )
        * 6_371_000
    )
    pdf = result.to_pandas()
    columns = ["icao24", "time_position", "actual"]
    has_valid_landing = (descents.actual <= 1200) & (
        distance_m <= 400 * descents.actual
    )
    expected = descents.assign(actual=descents.actual.where(has_valid_landing, -1))
    assert sorted(pdf[columns].fillna(-1).values.tolist()) == sorted(
        expected[columns].values.tolist()
    )
    assert pdf.predicted.between(0, 1200).all()
    if is_realistic:
        assert (
            mean_absolute_error(pdf)
            <= 0.6 * (pdf.actual - pdf.actual.median()).abs().mean()
        )


@pytest.mark.parametrize("query", ["country_traffic_forecast"])
def test_traffic_forecast_beats_mean_baseline(result, data_dir, is_realistic):
    sql = """
        WITH counts AS (
            SELECT epoch_us(arrived_at) // 60000000 * 60 AS window_start,
                coalesce(origin_country, 'Unknown') AS country, count(DISTINCT icao24) AS aircraft
            FROM flight_events WHERE icao24 IS NOT NULL GROUP BY ALL
        ), span AS (
            SELECT min(window_start) AS start, max(window_start) - 3600 AS split FROM counts
        ), trained AS (
            SELECT country, sum(aircraft) * 60 / (split - start) AS usual,
                unnest(range(split, split + 3600, 60)) AS window_start
            FROM counts, span WHERE counts.window_start < split GROUP BY country, start, split
        )
        SELECT window_start, country, coalesce(aircraft, 0) AS actual, usual AS predicted
        FROM trained LEFT JOIN counts USING (window_start, country)
    """
    baseline = run_sql(sql, data_dir)
    columns = ["window_start", "country", "actual"]
    assert_same_table(result.select(columns), baseline.select(columns))
    pdf = result.to_pandas()
    assert np.isfinite(pdf.predicted).all() and (pdf.predicted >= 0).all()
    if is_realistic:
        assert mean_absolute_error(pdf) <= 0.7 * mean_absolute_error(
            baseline.to_pandas()
        )


@pytest.mark.parametrize("query", ["flight_phase_clusters"])
def test_clusters_are_compact_and_ordered_by_altitude(result, data_dir, is_realistic):
    sql = """
        SELECT arrival_seq, baro_altitude, velocity, vertical_rate FROM flight_events
        WHERE on_ground IS NOT TRUE AND baro_altitude BETWEEN -500 AND 15000
            AND velocity BETWEEN 0 AND 400 AND vertical_rate BETWEEN -40 AND 40
    """
    valid_events = run_sql(sql, data_dir)
    assert_same_table(
        result.select(["arrival_seq"]), valid_events.select(["arrival_seq"])
    )
    pdf = result.to_pandas().merge(valid_events.to_pandas())
    features = pdf[list(FEATURE_RANGES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.cluster_no).mean()
    assert list(centroids.index) == list(range(min(5, len(features.drop_duplicates()))))
    assert centroids.baro_altitude.is_monotonic_increasing
    if is_realistic:
        sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.cluster_no]
        assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
        assert assigned_sq_distances.sum() <= 0.35 * (scaled.to_numpy() ** 2).sum()


@pytest.mark.parametrize("query", ["unusual_tracks"])
def test_unusual_tracks_returns_all_trips_and_scores_plausible_ones(
    result, data_dir, is_realistic
):
    sql = f"""
        SELECT *, reached - seconds AS start_time
        FROM ({load_equivalent_sql("trips")}) JOIN ({load_equivalent_sql("track_points")}) USING (icao24)
        WHERE airborne AND time_position > start_time AND time_position < reached
    """
    points = run_sql(sql, data_dir).to_pandas()
    distance_via_point = sum(
        angular_distance(
            points.latitude, points.longitude, cell_y / 2 + 0.25, cell_x / 2 + 0.25
        )
        for cell_y, cell_x in (
            (points.from_y, points.from_x),
            (points.to_y, points.to_x),
        )
    )
    plausible_points = points[
        distance_via_point <= 400 * points.seconds / 6_371_000 + math.radians(2)
    ]

    all_trips_sql = f"SELECT icao24, reached - seconds AS start_time FROM ({load_equivalent_sql('trips')})"
    assert_matches_sql(result, all_trips_sql, data_dir)
    scored_pdf = result.to_pandas().dropna(subset="score")
    expected_flights = set(zip(plausible_points.icao24, plausible_points.start_time))
    assert sorted(zip(scored_pdf.icao24, scored_pdf.start_time)) == sorted(
        expected_flights
    )
    assert (
        np.isfinite(scored_pdf.score).all()
        and (scored_pdf.unusual == (scored_pdf.score >= 3)).all()
    )
    if is_realistic:
        assert scored_pdf.unusual.mean() < 0.25


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark):
    level_flight = {"velocity": 200.0, "vertical_rate": 0.0}
    rows = [
        make_event("a", 1, altitude, **level_flight)
        for altitude in (9000, 100, 9000, 100.5, None, 2e4)
    ]
    actual = values(
        cluster_flight_regimes(events(spark, *rows)), "arrival_seq", "cluster_no"
    )
    assert actual == [(0, 2), (1, 0), (2, 2), (3, 1)]


def test_holdout_aircraft_do_not_leak_into_training(spark):
    def make_climb(icao24, reported_rate):
        return [
            make_event(icao24, 10 * n, 50.0 * n, vertical_rate=reported_rate)
            for n in range(1, 9)
        ]

    imputed_df = impute_vertical_rate(
        events(spark, *make_climb("000001", 5.0), *make_climb("00000f", -25.0))
    )
    assert values(imputed_df, "predicted") == pytest.approx([5.0] * 8)


def test_detour_and_low_altitude_flights_are_flagged_as_unusual(spark):
    def make_flight(icao24, detour_deg, peak_altitude):
        for minute in range(41):
            arc_factor = math.sin(math.pi * minute / 40)
            yield make_position_event(
                icao24,
                MIDNIGHT - 900 + 60 * minute,
                10.25 + detour_deg * arc_factor,
                (178.25 + minute / 10 + 180) % 360 - 180,
                altitude=peak_altitude * arc_factor,
                on_ground=minute in (0, 40),
            )

    rows = [
        row
        for n in range(8)
        for row in make_flight(f"usual{n}", n / 500, 9000 + 20 * n)
    ]
    rows += [*make_flight("detour", 0.8, 9000), *make_flight("low", 0, 3000)]
    scores_df = score_flights(events(spark, *rows))
    actual = dict(values(scores_df, "icao24", "unusual"))
    assert actual == {
        "detour": True,
        "low": True,
        **{f"usual{n}": False for n in range(8)},
    }


def test_route_baseline_excludes_the_scored_flight(spark):
    def make_flight(icao24, latitude, altitude):
        return [
            make_position_event(
                icao24,
                300 * n,
                latitude,
                0.25 + n / 2,
                altitude=altitude,
                on_ground=n != 1,
            )
            for n in range(3)
        ]

    rows = [row for n in range(9) for row in make_flight(f"alone{n}", n + 0.25, 1000)]
    rows += [
        row
        for altitude in (3000, 5000, 9000)
        for row in make_flight(f"{altitude}", 12.25, altitude)
    ]
    ground_only_rows = make_flight("unseen", 14.25, 0)[::2]
    scores_df = score_flights(events(spark, *rows, *ground_only_rows), stages=1)
    scores_df = scores_df.where("icao24 NOT LIKE 'alone%'")
    assert values(
        scores_df, "icao24", "stages", "route_weight", "max_altitude_deviation_m"
    ) == [
        ("3000", 1, 0.5, 1000),
        ("5000", 1, 0.5, 1500),
        ("9000", 1, 0.5, 6500),
        ("unseen", 0, None, None),
    ]


def test_landing_forecast_includes_aircraft_still_on_approach(spark):
    descent = {"altitude": 300, "velocity": 70.0, "vertical_rate": -4.0}
    landed_rows = [
        make_position_event("000001", 0, 0, 0, **descent),
        make_position_event("000001", 75, 0, 0, on_ground=True, velocity=9),
    ]
    forecast_df = forecast_landings(
        events(spark, *landed_rows, make_position_event("00000f", 70, 1, 1, **descent))
    )
    assert values(forecast_df, "icao24", "actual", "predicted") == [
        ("00000f", None, 75)
    ]
