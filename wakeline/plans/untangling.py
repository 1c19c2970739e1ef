"""Track disambiguation: split the reports of a shared address into one track per aircraft.

Each *fix* (a deduplicated position report) is linked to its most plausible predecessor: the
previous fix with the same callsign if the distance is feasible, otherwise the fix whose speed and
course give the smallest prediction error. Each connected component of these links is a track.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.climb import direction, raises_alert
from wakeline.functions.events import normalized_callsign
from wakeline.functions.geo import to_ecef, to_ecef_velocity, length, position
from wakeline.functions.times import MINUTE, floor_to
from wakeline.operators.graph import connected_components
from wakeline.operators.proximity import find_candidate_pairs
from wakeline.operators.timeline import SlicedWindow
from wakeline.plans.alerts import timed_events, with_rates
from wakeline.plans.identity import find_conflicting_addresses
from wakeline.plans.tracks import (
    MAX_CLIMB,
    MAX_SILENCE_SECONDS,
    MAX_SPEED,
    is_position_report,
    nullify_invalid_motion,
)
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize

# Maximum time gap, in seconds, for linking two fixes based on motion alone.
_MAX_LINK_SECONDS = MINUTE
# Tolerance between a fix and its prediction: measurement error in metres, plus an allowance for
# manoeuvring between fixes, expressed as an acceleration in m/s^2.
_POSITION_ERROR, _ALTITUDE_ERROR = 500, 100
_MAX_ACCELERATION = 6

_FIX_KEY = ["icao24", "time_position", "latitude", "longitude"]
# Position and velocity are stored as ECEF vectors, so comparing fixes needs no trigonometry.
_AXES = ("x", "y", "z")
_SPEEDS = ("x_speed", "y_speed", "z_speed")
_MOTION_COLUMNS = ["time_position", "baro_altitude", *_AXES, *_SPEEDS]


def find_suspect_addresses(events: DataFrame) -> DataFrame:
    """Find addresses with multiple callsigns or implausibly distant positions within one minute."""
    extent = F.greatest(*(F.max(axis) - F.min(axis) for axis in to_ecef(position())))
    in_conflict = (extent > MAX_SPEED * MINUTE) | (
        F.min(normalized_callsign()) != F.max(normalized_callsign())
    )
    position_conflicts = (
        events.filter(is_position_report())
        .groupBy("icao24", floor_to(F.col("time_position"), MINUTE))
        .agg(in_conflict.alias("in_conflict"))
        .filter("in_conflict")
    )
    identity_conflicts = find_conflicting_addresses(events).select("icao24")
    return position_conflicts.select("icao24").union(identity_conflicts).distinct()


def _elapsed_seconds(prev_fix: Column, fix: Column) -> Column:
    return fix.time_position - prev_fix.time_position


def _displacement(prev_fix: Column, fix: Column) -> list[Column]:
    return [fix[axis] - prev_fix[axis] for axis in _AXES]


def _is_reachable(prev_fix: Column, fix: Column) -> Column:
    return length(
        _displacement(prev_fix, fix)
    ) <= _POSITION_ERROR + MAX_SPEED * _elapsed_seconds(prev_fix, fix)


def _prediction_error(prev_fix: Column, fix: Column) -> Column:
    """Return the dead-reckoning error from ``prev_fix`` to ``fix`` in metres; null if infeasible."""
    seconds = _elapsed_seconds(prev_fix, fix)
    expected_displacement = [
        F.coalesce(prev_fix[speed], F.lit(0.0)) * seconds for speed in _SPEEDS
    ]
    error = length(
        actual - expected
        for actual, expected in zip(_displacement(prev_fix, fix), expected_displacement)
    )
    has_velocity = prev_fix.x_speed.isNotNull()
    tolerance = (
        F.when(has_velocity, _MAX_ACCELERATION * seconds / 2).otherwise(MAX_SPEED)
        * seconds
    )
    altitude_change = F.coalesce(
        F.abs(fix.baro_altitude - prev_fix.baro_altitude), F.lit(0)
    )
    is_feasible = (
        seconds.between(1, _MAX_LINK_SECONDS)
        & (altitude_change <= _ALTITUDE_ERROR + MAX_CLIMB * seconds)
        & (error <= _POSITION_ERROR + tolerance)
    )
    return F.when(is_feasible, error)


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports into fixes. A null ``name`` or ``country`` becomes an empty string."""
    velocity = to_ecef_velocity(position(), F.col("velocity"), F.col("true_track"))
    return (
        nullify_invalid_motion(reports)
        .groupBy(*_FIX_KEY)
        .agg(
            F.min("arrival_seq").alias("fix_id"),
            F.max(normalized_callsign()).alias("name"),
            F.max("origin_country").alias("country"),
            *(
                F.max(name).alias(name)
                for name in ("baro_altitude", "velocity", "true_track")
            ),
        )
        .fillna("", subset=["name", "country"])
        .withColumns(dict(zip(_AXES + _SPEEDS, to_ecef(position()) + velocity)))
        .drop("velocity", "true_track")
    )


def _with_segments(fixes: DataFrame) -> DataFrame:
    """Group consecutive fixes with the same callsign and country and feasible motion into segments.

    Adds the segment ID ``piece`` (the ID of its first fix) and the boundary flags ``starts_piece``
    and ``ends_piece``.
    """

    def is_continuation(prev_fix: Column, fix: Column) -> Column:
        is_in_range = (
            _elapsed_seconds(prev_fix, fix) <= MAX_SILENCE_SECONDS
        ) & _is_reachable(prev_fix, fix)
        is_linked = F.when(F.col("name") != "", is_in_range).otherwise(
            _prediction_error(prev_fix, fix).isNotNull()
        )
        return F.coalesce(is_linked, F.lit(False))

    window = SlicedWindow.balanced(
        fixes, ["icao24", "name", "country"], ["time_position", "fix_id"]
    )
    current_fix = F.struct(*_MOTION_COLUMNS)
    flagged_fixes = materialize(
        window.annotate(fixes, previous=window.previous(*_MOTION_COLUMNS))
        .withColumn("starts_piece", ~is_continuation(F.col("previous"), current_fix))
        .drop("previous")
    )
    segment_start = F.when(F.col("starts_piece"), F.struct("time_position", "fix_id"))
    return window.annotate(
        flagged_fixes,
        start=window.max_before(segment_start),
        next=window.following("starts_piece"),
    ).select(
        *flagged_fixes.columns,
        F.coalesce(segment_start, "start").fix_id.alias("piece"),
        F.coalesce("next.starts_piece", F.lit(True)).alias("ends_piece"),
    )


def _link_segments(fixes: DataFrame) -> DataFrame:
    """Link each segment to the segment containing the best predecessor of its first fix."""
    max_distances = [
        (axis, MAX_SPEED * _MAX_LINK_SECONDS) for axis in map(F.col, _AXES)
    ]
    max_distances.append((F.col("time_position"), _MAX_LINK_SECONDS))
    first_fix, prev_fix = F.col("a"), F.col("b")

    def matches_or_empty(field: str) -> Column:
        return (
            (first_fix[field] == prev_fix[field])
            | (first_fix[field] == "")
            | (prev_fix[field] == "")
        )

    # Callsign and country may change between segments, but only if the predecessor ends its segment.
    is_compatible = (
        matches_or_empty("name") & matches_or_empty("country")
    ) | prev_fix.ends_piece
    has_same_callsign = (first_fix["name"] == prev_fix["name"]) & (
        first_fix["name"] != ""
    )
    return (
        find_candidate_pairs(
            fixes.filter("starts_piece"), fixes, max_distances, same=["icao24"]
        )
        .filter(is_compatible | has_same_callsign)
        .select(first_fix.piece, prev_fix.piece, _prediction_error(prev_fix, first_fix))
        .toDF("src", "dst", "miss")
        .dropna()
        .groupBy("src")
        .agg(F.min_by("dst", F.struct("miss", "dst")).alias("dst"))
    )


def assign_track_ids(reports: DataFrame) -> DataFrame:
    """Add a ``track_id`` to position reports: the ``arrival_seq`` of an early report in the track."""
    fixes = materialize(_with_segments(materialize(_deduplicate_reports(reports))))
    components = connected_components(_link_segments(fixes)).withColumnRenamed(
        "node", "piece"
    )
    track_id = F.coalesce("component", "piece").alias("track_id")
    track_lookup = materialize(
        fixes.join(components, "piece", "left").select(*_FIX_KEY, track_id)
    )
    return reports.join(track_lookup, _FIX_KEY)


def disambiguate_tracks(events: DataFrame) -> DataFrame:
    """Return the events of suspect addresses with a track ID and per-track climb rate and alert.

    Events without a position cannot be assigned to a track and have a null ``track_id``.
    """
    suspect_events = materialize(
        events.join(materialize(find_suspect_addresses(events)), "icao24", "semi")
    )
    assigned_events = materialize(
        assign_track_ids(suspect_events.filter(is_position_report()))
    )
    track_window = SlicedWindow.balanced(
        timed_events(assigned_events), ["track_id"], ["event_time", "arrival_seq"]
    )
    unassigned_events = suspect_events.filter(~is_position_report().eqNullSafe(True))
    rate = F.col("rate")
    return (
        with_rates(assigned_events, track_window)
        .unionByName(unassigned_events, allowMissingColumns=True)
        .select(
            "arrival_seq",
            "icao24",
            "track_id",
            "callsign",
            "time_position",
            "latitude",
            "longitude",
            "baro_altitude",
            rate,
            F.when(raises_alert(rate), direction(rate)).alias("alert"),
        )
    )


def shared_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split shared addresses into one track per aircraft, so alerts are computed per aircraft."""
    return disambiguate_tracks(FLIGHT_EVENTS.load(spark, data_dir))
