"""Airfields and the route network between them, inferred from ground positions alone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.events import has_position
from wakeline.functions.geo import distance_m, grid_cell, position
from wakeline.operators.graph import (
    connected_components,
    degrees,
    compute_hop_counts,
    page_rank,
)
from wakeline.operators.ranking import exact_percentiles
from wakeline.operators.timeline import SlicedWindow
from wakeline.plans.tracks import (
    MAX_ROLLING_SPEED,
    get_plausible_steps,
    is_position_report,
    track_points,
)
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize

# A place is a half-degree grid cell; an airfield consists of cells under a kilometre wide.
PLACES_PER_DEGREE = 2
AIRFIELD_CELLS_PER_DEGREE = 128

# (north, east) offsets to a cell's forward neighbours. The other four are covered by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def trips(events: DataFrame, min_seconds: int = 300) -> DataFrame:
    """Derive trips from an aircraft's consecutive ground reports in different places.

    Columns: ``icao24``, the places ``src`` and ``dst``, and the times ``left`` and ``reached``.
    """
    ground_reports = events.filter(F.col("on_ground") & is_position_report()).select(
        "icao24",
        "time_position",
        "arrival_seq",
        grid_cell(PLACES_PER_DEGREE).alias("place"),
    )
    window = SlicedWindow.balanced(
        ground_reports, ["icao24"], ["time_position", "arrival_seq"]
    )
    pairs = window.annotate(
        ground_reports, previous=window.previous("time_position", "place")
    ).select(
        "icao24",
        F.col("previous.place").alias("src"),
        F.col("place").alias("dst"),
        F.col("previous.time_position").alias("left"),
        F.col("time_position").alias("reached"),
    )
    return pairs.filter(
        (pairs.src != pairs.dst) & (pairs.reached - pairs.left >= min_seconds)
    )


def route_columns() -> list[Column]:
    """Flatten the ``src`` and ``dst`` structs into top-level columns."""
    return [
        F.col(f"{place}.cell_{axis}").alias(f"{prefix}_{axis}")
        for prefix, place in (("from", "src"), ("to", "dst"))
        for axis in "yx"
    ]


def compute_route_statistics(trips_df: DataFrame) -> DataFrame:
    """Compute trips, distinct aircraft and median duration per route. Reads ``trips_df`` twice."""
    route_key = ["src", "dst"]
    durations = trips_df.withColumn("seconds", F.col("reached") - F.col("left"))
    medians = exact_percentiles(durations, route_key, "seconds", {"median_seconds": 50})
    counts = trips_df.groupBy(*route_key).agg(
        F.count("*").alias("trips"), F.count_distinct("icao24").alias("aircraft")
    )
    route_stats = counts.join(medians, route_key)
    return route_stats.select(*route_columns(), "trips", "aircraft", "median_seconds")


def _build_route_edges(trips_df: DataFrame) -> DataFrame:
    return trips_df.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def rank_places(
    trips_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each place in the route graph."""
    ranked_df = page_rank(_build_route_edges(trips_df), iterations, damping)
    renamed_df = ranked_df.withColumnsRenamed(
        {"outgoing": "departures", "incoming": "arrivals"}
    )
    return renamed_df.select("node.*", "departures", "arrivals", "score")


def compute_hops_from_hub(trips_df: DataFrame) -> DataFrame:
    """Count hops to each place from the one with the most departures; null if unreachable."""
    edges = materialize(_build_route_edges(trips_df))
    places = degrees(edges)
    hub = places.orderBy(F.desc("outgoing"), "node").limit(1)
    return places.join(compute_hop_counts(edges, hub), "node", "left").select(
        "node.*", "hops"
    )


def find_airfields(events: DataFrame, min_events: int = 3) -> DataFrame:
    """Find connected components of grid cells with at least ``min_events`` ground positions each.

    An airfield is identified by its southernmost, then westernmost cell.
    """
    cell_aircraft_stats = materialize(
        events.filter(F.col("on_ground") & has_position())
        .groupBy(grid_cell(AIRFIELD_CELLS_PER_DEGREE).alias("node"), "icao24")
        .agg(
            F.count("*").alias("events"),
            F.sum("latitude").alias("latitude_sum"),
            F.sum("longitude").alias("longitude_sum"),
        )
    )
    cell_counts = cell_aircraft_stats.groupBy("node").agg(
        F.sum("events").alias("events")
    )
    cells = label_airfield_cells(
        cell_counts.filter(F.col("events") >= min_events).select("node")
    )
    return (
        cell_aircraft_stats.join(cells, "node")
        .groupBy("airfield")
        .agg(
            F.count_distinct("node").alias("cells"),
            F.sum("events").alias("events"),
            F.count_distinct("icao24").alias("aircraft"),
            (F.sum("latitude_sum") / F.sum("events")).alias("latitude"),
            (F.sum("longitude_sum") / F.sum("events")).alias("longitude"),
        )
        .select("airfield.*", "cells", "events", "aircraft", "latitude", "longitude")
    )


def label_airfield_cells(cells: DataFrame) -> DataFrame:
    """Label each grid cell, given as ``node``, with its connected component as ``airfield``."""
    cells = materialize(cells)
    neighbours = [
        F.struct(
            (cells.node.cell_y + north).alias("cell_y"),
            (cells.node.cell_x + east).alias("cell_x"),
        )
        for north, east in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidate_edges = cells.select(
        cells.node.alias("src"), F.explode(F.array(*neighbours)).alias("dst")
    )
    components = connected_components(
        candidate_edges.join(cells.toDF("dst"), "dst", "semi")
    )
    labelled_df = cells.join(components, "node", "left")
    return materialize(
        labelled_df.select("node", F.coalesce("component", "node").alias("airfield"))
    )


def compute_runway_usage(points: DataFrame) -> DataFrame:
    """Count take-offs and landings per place and ``runway``, with its ``share`` of the place total.

    A runway is numbered by its direction in tens of degrees, 36 being north. Of the two points
    around an ``on_ground`` transition, the airborne one gives the direction. The ground point's
    speed must not exceed ``MAX_ROLLING_SPEED``; if it is null, the average speed between the two
    points is used instead.
    """
    is_takeoff = F.col("on_ground")
    rolling_speed = F.coalesce(
        F.when(is_takeoff, F.col("velocity")).otherwise(F.col("next.velocity")),
        distance_m(position(), F.col("next")) / F.col("step"),
    )
    course = F.when(is_takeoff, F.col("next.true_track")).otherwise(F.col("true_track"))
    runway = F.pmod(F.floor((course + 5) / 10) - 1, 36) + 1
    movements = F.col("takeoffs") + F.col("landings")
    return (
        get_plausible_steps(points, "on_ground", "true_track", "velocity")
        .filter((is_takeoff != F.col("next.on_ground")) & course.between(0, 360))
        .filter(rolling_speed <= MAX_ROLLING_SPEED)
        .groupBy(
            grid_cell(PLACES_PER_DEGREE).alias("place"),
            runway.cast("int").alias("runway"),
        )
        .agg(
            F.count_if(is_takeoff).alias("takeoffs"),
            F.count_if(~is_takeoff).alias("landings"),
        )
        .withColumn(
            "share", movements / F.sum(movements).over(Window.partitionBy("place"))
        )
        .select("place.*", "runway", "takeoffs", "landings", "share")
    )


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination table."""
    return compute_route_statistics(
        materialize(trips(FLIGHT_EVENTS.load(spark, data_dir)))
    )


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank places by their PageRank in the route network."""
    return rank_places(trips(FLIGHT_EVENTS.load(spark, data_dir)))


def route_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many flights it takes to reach each place from the busiest hub."""
    return compute_hops_from_hub(trips(FLIGHT_EVENTS.load(spark, data_dir)))


def airfield_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover airfields by clustering ground positions in adjacent grid cells."""
    return find_airfields(FLIGHT_EVENTS.load(spark, data_dir))


def runway_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the directions in which aircraft take off and land at each place."""
    return compute_runway_usage(track_points(FLIGHT_EVENTS.load(spark, data_dir)))
