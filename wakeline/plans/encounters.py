"""Detect and predict losses of standard separation between aircraft."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.events import is_airborne
from wakeline.functions.geo import (
    distance_m,
    to_ecef,
    to_ecef_velocity,
    length,
    position,
)
from wakeline.functions.times import MINUTE, ceil_to, floor_to
from wakeline.operators.latest import get_latest_records
from wakeline.operators.projection import with_column_once
from wakeline.operators.proximity import DistanceBound, find_candidate_pairs
from wakeline.plans.tracks import (
    MAX_CLIMB,
    MAX_SPEED,
    track_points,
    nullify_invalid_motion,
)
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize

# Standard separation in metres: five nautical miles laterally, or about 1,000 feet vertically.
LATERAL_SEPARATION = 9260
VERTICAL_SEPARATION = 300

_AXES = ("x", "y", "z", "altitude")
_SPEEDS = tuple(f"{axis}_speed" for axis in _AXES)
# Tolerance in metres for floating-point error in an extrapolated altitude.
_ROUNDING_TOLERANCE = 1e-6
# Relative speeds up to this value, in metres per second, are treated as zero.
_ZERO_SPEED_EPSILON = 1e-9
_LEG_SECONDS = 15


def requires_separation() -> Column:
    """Return whether a position report is airborne and has a known altitude."""
    return is_airborne() & F.col("baro_altitude").isNotNull()


def find_separation_violations(
    positions: DataFrame, same: Sequence[str] = (), near: Sequence[DistanceBound] = ()
) -> DataFrame:
    """Return ordered position pairs ``a`` and ``b`` that violate separation, with ``distance_m``.

    ``same`` (equi-join keys) and ``near`` (extra distance bounds) restrict the search in time.
    See ``find_candidate_pairs``.
    """
    # A chord is shorter than its arc, so no ECEF axis differs by more than the separation.
    bounds = [(axis, LATERAL_SEPARATION) for axis in to_ecef(position())]
    bounds += [(F.col("baro_altitude"), VERTICAL_SEPARATION), *near]
    a, b = F.col("a"), F.col("b")
    return (
        find_candidate_pairs(positions, positions, bounds, same)
        .filter(F.abs(a.baro_altitude - b.baro_altitude) < VERTICAL_SEPARATION)
        .withColumn("distance_m", distance_m(a, b))
        .filter(F.col("distance_m") < LATERAL_SEPARATION)
    )


def find_encounters(points: DataFrame, slot_seconds: int = 10) -> DataFrame:
    """Find aircraft pairs that lost separation, using their latest positions in each time slot."""
    slot = floor_to(F.col("time_position"), slot_seconds)
    slotted_df = points.filter(requires_separation()).withColumn("slot", slot)
    positions = get_latest_records(
        slotted_df, ["icao24", "slot"], ["time_position"]
    ).select("icao24", "slot", "latitude", "longitude", "baro_altitude")
    return (
        find_separation_violations(positions, same=["slot"])
        .filter(F.col("a.icao24") < F.col("b.icao24"))
        .groupBy(
            F.col("a.icao24").alias("icao24_a"), F.col("b.icao24").alias("icao24_b")
        )
        .agg(
            F.count("*").alias("slots"),
            F.min("a.slot").alias("first_slot"),
            F.max("a.slot").alias("last_slot"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )


def _extrapolate_positions(points: DataFrame) -> DataFrame:
    """Extrapolate each aircraft's latest report per minute to the minute's end, ``at_time``."""
    valid_df = nullify_invalid_motion(points.filter(requires_separation())).dropna(
        subset=["velocity", "true_track"]
    )
    bucketed_df = valid_df.withColumn(
        "at_time", ceil_to(F.col("time_position"), MINUTE)
    )
    climb_rate = F.when(
        F.abs("vertical_rate") <= MAX_CLIMB, F.col("vertical_rate")
    ).otherwise(0.0)
    speeds = [
        *to_ecef_velocity(position(), F.col("velocity"), F.col("true_track")),
        climb_rate,
    ]
    coords = [*to_ecef(position()), F.col("baro_altitude")]
    age = F.col("at_time") - F.col("time_position")
    extrapolated_coords = [
        coord + F.col(speed) * age for coord, speed in zip(coords, _SPEEDS)
    ]
    return (
        get_latest_records(bucketed_df, ["icao24", "at_time"], ["time_position"])
        .withColumns(dict(zip(_SPEEDS, speeds)))
        .withColumns(dict(zip(_AXES, extrapolated_coords)))
        .select("icao24", "at_time", *_AXES, *_SPEEDS)
    )


def _interval_within_distance(axes: Sequence[str], limit: float) -> Column:
    """Return the time interval in which ``a`` and ``b`` are within ``limit`` of each other.

    The result is a struct of ``since`` and ``until`` in seconds, or null if they never are.
    """
    a, b = F.col("a"), F.col("b")
    rel_pos = [b[axis] - a[axis] for axis in axes]
    rel_vel = [b[f"{axis}_speed"] - a[f"{axis}_speed"] for axis in axes]
    speed_sq = sum(dv * dv for dv in rel_vel)
    neg_dot = -sum(dp * dv for dp, dv in zip(rel_pos, rel_vel))
    closest_time = F.when(
        speed_sq > _ZERO_SPEED_EPSILON**2, neg_dot / speed_sq
    ).otherwise(0.0)
    half_chord_sq = limit**2 - sum(
        (dp + dv * closest_time) ** 2 for dp, dv in zip(rel_pos, rel_vel)
    )
    half_duration = F.sqrt(
        half_chord_sq / F.greatest(speed_sq, F.lit(_ZERO_SPEED_EPSILON**2))
    )
    since = (closest_time - half_duration).alias("since")
    until = (closest_time + half_duration).alias("until")
    return F.when(half_chord_sq > 0, F.struct(since, until))


def predict_conflicts(points: DataFrame, look_ahead: int = MINUTE) -> DataFrame:
    """Predict, at each minute, which separated pairs will lose separation at constant velocity.

    ``seconds_ahead`` is the exact time, up to ``look_ahead``, until separation would be lost,
    however briefly. ``distance_m`` is the current distance between the two aircraft.

    Each trajectory is split into short legs, and only aircraft whose concurrent legs are near each
    other are compared. A pair is emitted only for the leg in which its conflict starts.
    """
    leg = F.col("leg")
    legs = materialize(_extrapolate_positions(points)).withColumn(
        "leg", F.explode(F.lit(list(range(0, look_ahead, _LEG_SECONDS))))
    )
    lateral_bound = LATERAL_SEPARATION + MAX_SPEED * _LEG_SECONDS
    vertical_bound = VERTICAL_SEPARATION + MAX_CLIMB * _LEG_SECONDS
    # Compare midpoints: every point on a leg is within half the leg's length of its midpoint.
    midpoint_time = leg + _LEG_SECONDS / 2
    midpoint = [
        F.col(axis) + F.col(speed) * midpoint_time
        for axis, speed in zip(_AXES, _SPEEDS)
    ]
    bounds = list(
        zip(midpoint, (lateral_bound, lateral_bound, lateral_bound, vertical_bound))
    )
    a, b = F.col("a"), F.col("b")
    pairs = find_candidate_pairs(legs, legs, bounds, ["at_time", "leg"], cell_edge=2)

    intervals = F.struct(
        _interval_within_distance(_AXES[:3], LATERAL_SEPARATION).alias("beside"),
        _interval_within_distance(
            _AXES[3:], VERTICAL_SEPARATION - _ROUNDING_TOLERANCE
        ).alias("level"),
    )
    lateral = F.col("spans.beside")
    vertical = F.col("spans.level")
    start = F.greatest(lateral.since, vertical.since)
    return (
        with_column_once(pairs.filter(a.icao24 < b.icao24), "spans", intervals)
        .filter(
            (start < lateral.until) & (start < vertical.until) & (start <= look_ahead)
        )
        .filter((start > a.leg) & (start <= a.leg + _LEG_SECONDS))
        .select(
            a.at_time, a.icao24, b.icao24, start, length(b[x] - a[x] for x in _AXES[:3])
        )
        .toDF("at_time", "icao24_a", "icao24_b", "seconds_ahead", "distance_m")
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airborne aircraft that came within five nautical miles and 300 metres."""
    return find_encounters(track_points(FLIGHT_EVENTS.load(spark, data_dir)))


def predicted_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the aircraft that were on course to lose separation within a minute."""
    return predict_conflicts(track_points(FLIGHT_EVENTS.load(spark, data_dir)))
