"""Traffic volume aggregations by country, time and location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.events import (
    WINDOW_SECONDS,
    format_count_line,
    country,
    has_address,
    is_airborne,
    is_aloft,
    window_start,
)
from wakeline.functions.geo import grid_cell
from wakeline.functions.times import HOUR, MINUTE, ceil_to, floor_to, utc_day, utc_hour
from wakeline.functions.totals import (
    in_air,
    mean_airborne_altitude,
    mean_altitude_from_subtotals,
    subtotal_aggregates,
)
from wakeline.operators.latest import get_latest_records
from wakeline.plans.flights import merge_events
from wakeline.plans.tracks import get_plausible_steps, track_points
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize, new_work_folder_path, write_table

# Heat map resolutions in cells per degree. Each must be a power of two so that cells nest exactly.
GRID_RESOLUTIONS = (1, 4, 16)

# Spacing between cruise levels: 1,000 feet, in metres.
_LEVEL_SPACING = 304.8


def count_by_window(events: DataFrame) -> DataFrame:
    """Count events and distinct aircraft per country and time window, including late events."""
    counts = events.groupBy(
        window_start().alias("window_start"), country().alias("country")
    ).agg(F.count("*").alias("events"), F.count_distinct("icao24").alias("aircraft"))
    return counts.select(
        "window_start",
        (F.col("window_start") + WINDOW_SECONDS).alias("window_end"),
        "country",
        "events",
        "aircraft",
        format_count_line(F.col("country"), F.col("events")).alias("message"),
    )


def detect_surges(
    events: DataFrame, baseline_minutes: int = 15, factor: int = 2, min_events: int = 10
) -> DataFrame:
    """Find minutes where a country's event count reaches ``factor`` times its trailing average."""
    minute = floor_to(F.col("last_contact"), MINUTE)
    counts = (
        events.filter(F.col("last_contact").isNotNull())
        .groupBy(minute.alias("window_start"), country().alias("country"))
        .agg(F.count("*").alias("events"))
    )
    country_window = Window.partitionBy("country").orderBy("window_start")
    trailing_sum = F.col("recent")
    event_count = F.col("events")
    return (
        counts.withColumn(
            "recent",
            F.sum(event_count).over(
                country_window.rangeBetween(-baseline_minutes * MINUTE, -MINUTE)
            ),
        )
        .filter(
            (event_count >= min_events)
            & (event_count * baseline_minutes >= trailing_sum * factor)
        )
        .withColumn("baseline", trailing_sum / baseline_minutes)
        .withColumn("ratio", event_count / F.col("baseline"))
        .drop("recent")
    )


def traffic_rollup(flights: DataFrame) -> DataFrame:
    """Aggregate dashboard metrics by hour, day and all time, per country and worldwide.

    Rows are pre-aggregated by aircraft, country and hour before the six grouping sets are applied.
    This keeps distinct counts exact without expanding every input row six times.
    """
    hour = floor_to(F.col("last_contact"), HOUR).alias("hour_start")
    subtotals = (
        flights.groupBy(hour, "origin_country", "icao24")
        .agg(*subtotal_aggregates())
        .withColumns(
            {"hour": utc_hour(F.col("hour_start")), "day": utc_day(F.col("hour_start"))}
        )
    )
    periods = (["hour"], ["day"], [])
    scopes = (["origin_country"], [])
    grouping_sets = [[*period, *scope] for period in periods for scope in scopes]
    totals = subtotals.groupingSets(grouping_sets, "hour", "day", "origin_country").agg(
        F.sum("flights").alias("flights"),
        F.sum("in_air").alias("in_air"),
        F.count_distinct("icao24").alias("aircraft"),
        mean_altitude_from_subtotals().alias("avg_altitude"),
    )
    return totals.select(
        F.coalesce("hour", "day", F.lit("all")).alias("time_period"),
        F.when(F.col("origin_country").isNull(), "world")
        .otherwise("country")
        .alias("scope"),
        F.coalesce("origin_country", F.lit("")).alias("country"),
        "flights",
        "in_air",
        "aircraft",
        "avg_altitude",
    )


def build_minute_snapshots(events: DataFrame, lookback_minutes: int = 5) -> DataFrame:
    """Aggregate the latest state of each recently seen aircraft per minute and country."""
    valid_events = events.filter(
        has_address() & F.col("last_contact").isNotNull()
    ).withColumn("minute", ceil_to(F.col("last_contact"), MINUTE))
    latest_states = get_latest_records(
        valid_events, ["icao24", "minute"], ["last_contact", "arrival_seq"]
    )
    # Deduplicating to one row per minute keeps window partitions small, even for shared addresses.
    next_minute = F.lead("minute").over(Window.partitionBy("icao24").orderBy("minute"))
    snapshot_times = F.sequence("minute", F.col("until") - MINUTE, F.lit(MINUTE))
    return (
        latest_states.withColumn(
            "until", F.least(next_minute, F.col("minute") + lookback_minutes * MINUTE)
        )
        .withColumn("at_time", F.explode(snapshot_times))
        .groupBy("at_time", country().alias("country"))
        .agg(
            F.count("*").alias("aircraft"),
            in_air().alias("in_air"),
            mean_airborne_altitude().alias("avg_altitude"),
        )
    )


def build_density_grid(points: DataFrame) -> DataFrame:
    """Aggregate airborne track points per grid cell, rolling up from the finest resolution."""
    max_resolution = max(GRID_RESOLUTIONS)
    subtotals = (
        points.filter(is_airborne())
        .groupBy(grid_cell(max_resolution).alias("cell"), "icao24")
        .agg(*subtotal_aggregates())
        .withColumn("cells_per_degree", F.explode(F.lit(list(GRID_RESOLUTIONS))))
    )
    scale = F.col("cells_per_degree") / max_resolution
    cell_columns = [
        F.floor(subtotals.cell[axis] * scale).cast("int").alias(axis)
        for axis in ("cell_y", "cell_x")
    ]
    return subtotals.groupBy("cells_per_degree", *cell_columns).agg(
        F.sum("flights").alias("points"),
        F.count_distinct("icao24").alias("aircraft"),
        mean_altitude_from_subtotals().alias("avg_altitude"),
    )


def compute_sector_peaks(points: DataFrame) -> DataFrame:
    """Compute total and peak per-minute airborne aircraft counts per one-degree cell and hour.

    ``peak_minute`` is the earliest minute in which the peak occurs.
    """
    minute = floor_to(F.col("time_position"), MINUTE).alias("minute")
    sector_keys = ["cell", floor_to(F.col("minute"), HOUR).alias("hour_start")]
    occupancy = materialize(
        points.filter(is_airborne())
        .select(grid_cell(1).alias("cell"), minute, "icao24")
        .distinct()
    )
    totals = occupancy.groupBy(*sector_keys).agg(
        F.count_distinct("icao24").alias("aircraft"),
        F.count("*").alias("aircraft_minutes"),
    )
    minute_counts = occupancy.groupBy("cell", "minute").agg(
        F.count("*").alias("present")
    )
    peaks = minute_counts.groupBy(*sector_keys).agg(
        F.max("present").alias("peak_aircraft"),
        F.min_by("minute", F.struct(-F.col("present"), "minute")).alias("peak_minute"),
    )
    return totals.join(peaks, ["cell", "hour_start"]).select("cell.*", "*").drop("cell")


def compute_level_flight_time(
    points: DataFrame, max_vertical_rate: float = 1.0
) -> DataFrame:
    """Sum seconds of level flight per ``flight_level`` (hundreds of feet) and east/west heading.

    A step is level if its altitude changes by less than ``max_vertical_rate`` metres per second.
    """
    altitude_change = F.col("next.baro_altitude") - F.col("baro_altitude")
    level = F.floor(F.col("baro_altitude") / _LEVEL_SPACING + 0.5)
    heading = F.when(F.col("true_track") % 360 < 180, "east").otherwise("west")
    return (
        get_plausible_steps(points, "baro_altitude")
        .filter(is_aloft() & F.col("true_track").between(0, 360))
        .filter(F.abs(altitude_change) < max_vertical_rate * F.col("step"))
        .groupBy(
            F.try_multiply(level, F.lit(10)).alias("flight_level"),
            heading.alias("heading"),
        )
        .agg(
            F.sum("step").alias("seconds"), F.count_distinct("icao24").alias("aircraft")
        )
    )


def country_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute event counts per country and minute over the full history."""
    return count_by_window(FLIGHT_EVENTS.load(spark, data_dir))


def country_traffic_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the minutes in which a country's traffic is at least twice its trailing average."""
    return detect_surges(FLIGHT_EVENTS.load(spark, data_dir))


def country_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary table of dashboard metrics by time period."""
    summary = traffic_rollup(merge_events(FLIGHT_EVENTS.load(spark, data_dir)))
    return write_table(summary, new_work_folder_path(spark, "traffic-rollup"))


def airspace_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-minute airspace snapshots from the event history."""
    return build_minute_snapshots(FLIGHT_EVENTS.load(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of airborne traffic at three resolutions."""
    return build_density_grid(track_points(FLIGHT_EVENTS.load(spark, data_dir)))


def sector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly peak occupancy of each airspace sector."""
    return compute_sector_peaks(track_points(FLIGHT_EVENTS.load(spark, data_dir)))


def cruise_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time per cruise level. Unlike mean altitude, this excludes climbs and approaches."""
    return compute_level_flight_time(track_points(FLIGHT_EVENTS.load(spark, data_dir)))
