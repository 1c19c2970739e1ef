"""Build and analyze tracks: each aircraft's positions in time order.

A track has at most one point per second, so one day of data is small even for an address that
many aircraft share. Track processing is therefore partitioned by aircraft and day.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.events import event_time, has_address, has_position, is_airborne
from wakeline.functions.geo import distance_m, grid_cell, position, wrap_degrees
from wakeline.functions.times import DAY, MINUTE, floor_to
from wakeline.operators.latest import get_latest_records
from wakeline.operators.timeline import SlicedWindow
from wakeline.schema import FLIGHT_KEY
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize

# Maximum plausible speed and climb or descent rate for aircraft in the feed, in metres per second.
MAX_SPEED, MAX_CLIMB = 400, 30
# An aircraft that reports being on the ground at a higher speed has a faulty flag.
MAX_ROLLING_SPEED = 100
# A longer gap between reports is treated as the start of a new flight.
MAX_SILENCE_SECONDS = 30 * MINUTE


def is_position_report() -> Column:
    """Check whether an event has an aircraft address, a position time and a position."""
    return has_address() & F.col("time_position").isNotNull() & has_position()


def track_points(events: DataFrame) -> DataFrame:
    """Return the latest position report for each aircraft and position time."""
    return get_latest_records(
        events.filter(is_position_report()), FLIGHT_KEY, [event_time(), "arrival_seq"]
    )


def nullify_invalid_motion(reports: DataFrame) -> DataFrame:
    """Replace out-of-range ``velocity`` and ``true_track`` values with null."""
    speed = F.col("velocity")
    course = F.col("true_track")
    return reports.withColumns(
        {
            "velocity": F.when(speed.between(0, MAX_SPEED), speed),
            "true_track": F.when(course.between(0, 360), course),
        }
    )


def _floor_to_day(time: Column) -> Column:
    return floor_to(time, DAY)


def _daily_track_window() -> SlicedWindow:
    return SlicedWindow.periodic(["icao24"], ["time_position"], F.col("day"))


def apply_track_window(
    points: DataFrame,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Apply window functions with a lookback of ``back`` and a lookahead of ``ahead`` seconds.

    ``transform`` receives the points and a window partitioned by aircraft and ``day``. Points near
    midnight are replicated into the adjacent day's partition, so only one shuffle is needed.
    """
    time = F.col("time_position")
    days = F.sequence(
        _floor_to_day(time - ahead), _floor_to_day(time + back), F.lit(DAY)
    )
    window = Window.partitionBy("icao24", "day").orderBy(time)
    transformed = transform(points.withColumn("day", F.explode(days)), window)
    return transformed.filter(F.col("day") == _floor_to_day(time))


def with_next_point(points: DataFrame, max_step: int, *columns: str) -> DataFrame:
    """Add the ``next`` point and the ``step`` to it in seconds, both null beyond ``max_step``."""

    def add_next_point(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "next", F.lead(F.struct("time_position", *columns)).over(window)
        )

    step = F.col("next.time_position") - F.col("time_position")
    return apply_track_window(points, add_next_point, ahead=max_step).withColumns(
        {
            "step": F.when(step <= max_step, step),
            "next": F.when(step <= max_step, F.col("next")),
        }
    )


def get_plausible_steps(points: DataFrame, *columns: str) -> DataFrame:
    """Return the points whose ``next`` point follows within a minute and at a plausible speed.

    This excludes position jumps between aircraft that share an address.
    """
    steps = with_next_point(points, MINUTE, "latitude", "longitude", *columns)
    max_distance = MAX_SPEED * F.col("step")
    return steps.filter(distance_m(position(), F.col("next")) <= max_distance)


def split_into_legs(
    points: DataFrame, max_step: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Sessionize airborne points into flight legs, split at ground reports and reporting gaps."""
    steps = with_next_point(
        points.withColumn("airborne", is_airborne()),
        max_step,
        "latitude",
        "longitude",
        "baro_altitude",
        "airborne",
    )
    airborne_steps = steps.filter(F.col("airborne") & F.col("next.airborne"))
    legs = _daily_track_window().runs(
        airborne_steps.withColumn("until", F.col("next.time_position")),
        ["until"],
        breaks=lambda previous, current: previous.until != current.time_position,
        steps=(F.sum, F.lit(1)),
        distance_km=(F.sum, distance_m(position(), F.col("next")) / 1000),
        max_altitude=(F.max, F.greatest("baro_altitude", "next.baro_altitude")),
    )
    return legs.select(
        "icao24",
        F.col("first.time_position").alias("start_time"),
        F.col("last.until").alias("end_time"),
        (F.col("steps") + 1).alias("points"),
        "distance_km",
        "max_altitude",
    )


def find_position_jumps(points: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Return the points whose implied speed from the previous point exceeds ``max_speed``."""
    window = _daily_track_window()
    with_previous = window.annotate(
        points.withColumn("day", _floor_to_day(F.col("time_position"))),
        previous=window.previous("time_position", "latitude", "longitude"),
    )
    steps = with_previous.select(
        *FLIGHT_KEY,
        F.col("previous.time_position").alias("previous_time"),
        distance_m(F.col("previous"), position()).alias("distance_m"),
    ).filter(F.col("previous_time").isNotNull())
    speed = F.col("distance_m") / (F.col("time_position") - F.col("previous_time"))
    return steps.withColumn("speed", speed).filter(F.col("speed") > max_speed)


def resample_tracks(
    points: DataFrame, period: int = 30, max_step: int = 2 * MINUTE
) -> DataFrame:
    """Resample positions at multiples of ``period``, interpolating gaps up to ``max_step``."""
    steps = with_next_point(points, max_step, "latitude", "longitude", "baro_altitude")
    time = F.col("time_position")
    sample_times = F.sequence(
        floor_to(time, period),
        F.coalesce(F.col("next.time_position") - 1, time),
        F.lit(period),
    )
    samples = steps.withColumn("at_time", F.explode(sample_times)).filter(
        F.col("at_time") >= time
    )

    is_interpolated = F.col("at_time") > time
    fraction = (F.col("at_time") - time) / F.col("step")

    def interpolate(
        name: str, wrap: Callable[[Column], Column] = lambda value: value
    ) -> Column:
        start, end = F.col(name), F.col("next")[name]
        interpolated_value = wrap(start + wrap(end - start) * fraction)
        return F.when(is_interpolated, interpolated_value).otherwise(start).alias(name)

    return samples.select(
        "icao24",
        "at_time",
        interpolate("latitude"),
        interpolate("longitude", wrap_degrees),
        interpolate("baro_altitude"),
        is_interpolated.alias("interpolated"),
    )


def find_holding_patterns(
    points: DataFrame, lookback: int = 5 * MINUTE, max_step: int = MINUTE
) -> DataFrame:
    """Find periods in which an aircraft turned a full circle in the last ``lookback`` seconds."""

    def add_rolling_turn(df: DataFrame, window: WindowSpec) -> DataFrame:
        course = F.floor("true_track")
        is_continuous = F.col("time_position") - F.col("previous_time") <= max_step
        turn = F.when(is_continuous, wrap_degrees(course - F.lag(course).over(window)))
        return (
            df.withColumn("previous_time", F.lag("time_position").over(window))
            .withColumn("turn", turn)
            .withColumn(
                "turned", F.sum("turn").over(window.rangeBetween(1 - lookback, 0))
            )
        )

    valid_points = points.filter(is_airborne() & F.col("true_track").between(0, 360))
    with_turns = apply_track_window(
        valid_points, add_rolling_turn, back=lookback + max_step
    )
    periods = _daily_track_window().runs(
        with_turns.filter(F.abs("turned") >= 360),
        ["previous_time"],
        breaks=lambda previous, current: previous.time_position
        != current.previous_time,
        points=(F.sum, F.lit(1)),
    )
    return periods.select(
        "icao24",
        F.col("first.time_position").alias("start_time"),
        F.col("last.time_position").alias("end_time"),
        "points",
    )


def find_reception_gaps(points: DataFrame, min_gap: int = MINUTE) -> DataFrame:
    """Aggregate airborne gaps over ``min_gap`` seconds by the one-degree cell where they began."""
    gap = F.when(F.col("step") > min_gap, F.col("step"))
    return (
        with_next_point(points, MAX_SILENCE_SECONDS)
        .filter(is_airborne())
        .groupBy(grid_cell(1).alias("cell"))
        .agg(
            F.count(gap).alias("gaps"),
            F.sum(gap).alias("gap_seconds"),
            F.max(gap).alias("longest_gap"),
            F.count("*").alias("points"),
        )
        .filter(F.col("gaps") > 0)
        .select("cell.*", "gaps", "gap_seconds", "longest_gap", "points")
    )


def find_takeoffs_and_landings(events: DataFrame, max_step: int = MINUTE) -> DataFrame:
    """Find take-offs and landings as ``on_ground`` transitions within ``max_step`` seconds.

    A take-off that follows a landing includes the ``ground_seconds`` between the two.
    """
    valid_events = events.dropna(subset=["icao24", "last_contact", "on_ground"])
    window = SlicedWindow.balanced(
        valid_events, ["icao24"], ["last_contact", "arrival_seq"]
    )
    elapsed = F.col("last_contact") - F.col("previous.last_contact")
    previous = window.previous("last_contact", "on_ground")
    output_columns = ["last_contact", "latitude", "longitude"]
    transitions = materialize(
        window.annotate(valid_events, previous=previous)
        .filter(
            (F.col("on_ground") != F.col("previous.on_ground"))
            & elapsed.between(1, max_step)
        )
        .select("arrival_seq", "icao24", "callsign", "on_ground", *output_columns)
    )
    return window.annotate(transitions, previous=previous).select(
        "arrival_seq",
        "icao24",
        "callsign",
        F.when(F.col("on_ground"), "landing").otherwise("takeoff").alias("movement"),
        *output_columns,
        F.when(F.col("previous.on_ground") & is_airborne(), elapsed).alias(
            "ground_seconds"
        ),
    )


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each track into flight legs, with their distance and maximum altitude."""
    return split_into_legs(track_points(FLIGHT_EVENTS.load(spark, data_dir)))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that imply an impossible speed: errors, spoofing or a shared address."""
    return find_position_jumps(track_points(FLIGHT_EVENTS.load(spark, data_dir)))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to aligned 30-second intervals, for playback and comparison."""
    return resample_tracks(track_points(FLIGHT_EVENTS.load(spark, data_dir)))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which aircraft are circling, such as when waiting to land."""
    return find_holding_patterns(track_points(FLIGHT_EVENTS.load(spark, data_dir)))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where airborne aircraft drop out of receiver coverage, and for how long."""
    return find_reception_gaps(track_points(FLIGHT_EVENTS.load(spark, data_dir)))


def takeoffs_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect take-offs and landings from the ``on_ground`` flag."""
    return find_takeoffs_and_landings(FLIGHT_EVENTS.load(spark, data_dir))
