"""Learn the typical path and altitude profile of each route to detect anomalous flights."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.events import is_airborne
from wakeline.functions.geo import (
    METRES_PER_DEGREE,
    cell_centre,
    cross_track_m,
    distance_m,
    position,
)
from wakeline.functions.times import DAY, floor_to
from wakeline.operators.timeline import SlicedWindow
from wakeline.plans.network import PLACES_PER_DEGREE, route_columns, trips
from wakeline.plans.tracks import MAX_SPEED, track_points
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize

# Measures used to score a flight, each with a lower bound on its spread in metres.
_MIN_SPREAD = {"offset": 2000, "altitude": 300}
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

_FLIGHT_ID_COLUMNS = ["icao24", "left", "reached", "src", "dst"]


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, 1000)


def _assign_points_to_trips(events: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Assign airborne track points to trips by forward-filling each aircraft's departures."""
    departures = trips_df.select(
        "icao24",
        F.col("left").alias("time_position"),
        F.lit(1).alias("is_departure"),
        F.struct("left", "reached", "src", "dst").alias("departure"),
    )
    points = (
        track_points(events).filter(is_airborne()).withColumn("is_departure", F.lit(0))
    )
    time = F.col("time_position")
    window = SlicedWindow.periodic(
        ["icao24"], ["time_position", "is_departure"], floor_to(time, DAY)
    )
    combined = points.unionByName(departures, allowMissingColumns=True)
    return (
        window.annotate(combined, trip=window.max_before(F.col("departure")))
        .filter((F.col("is_departure") == 0) & (time < F.col("trip.reached")))
        .select("icao24", "trip.*", "latitude", "longitude", "baro_altitude")
    )


def build_flight_profiles(
    events: DataFrame, trips_df: DataFrame, stages: int
) -> DataFrame:
    """Compute each flight's median cross-track ``offset`` and ``altitude`` per route ``stage``.

    Points that are unreachable within the trip's duration are position errors rather than detours,
    and are dropped. ``length_class`` groups routes whose lengths are within a factor of two.
    """
    origin, destination = (
        cell_centre(F.col(endpoint), PLACES_PER_DEGREE) for endpoint in ("src", "dst")
    )
    from_origin = distance_m(origin, position())
    to_dest = distance_m(position(), destination)
    stage = F.least(
        F.floor(stages * from_origin / (from_origin + to_dest)), F.lit(stages - 1)
    )
    max_distance = (
        MAX_SPEED * (F.col("reached") - F.col("left")) + 2 * METRES_PER_DEGREE
    )
    return (
        _assign_points_to_trips(events, trips_df)
        .filter(from_origin + to_dest <= max_distance)
        .groupBy(*_FLIGHT_ID_COLUMNS, stage.alias("stage"))
        .agg(
            _median(cross_track_m(origin, destination, position())).alias("offset"),
            _median("baro_altitude").alias("altitude"),
        )
        .withColumn(
            "length_class", F.floor(F.log2(1 + distance_m(origin, destination)))
        )
    )


def _compute_medians(
    df: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    medians = [_median(measure).alias(measure) for measure in _MIN_SPREAD]
    return materialize(
        df.groupBy(*group_cols).agg(F.struct(*medians).alias(output_col))
    )


def _with_leave_one_out_median(profiles: DataFrame, measure: str) -> DataFrame:
    """Add ``others_<measure>``: the leave-one-out median and flight count per route and stage."""
    rank_window = Window.partitionBy("src", "dst", "stage").orderBy(
        F.asc_nulls_last(measure)
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_rank = F.col("_place")
    mid_rank = F.floor(F.col("_known") / 2)
    n_non_null = F.col("_known")
    middle_values = F.array(
        *(
            F.max(F.when(row_rank == mid_rank + n, F.col(measure))).over(full_window)
            for n in range(3)
        )
    )

    def get_other_value(rank: Column) -> Column:
        return F.get(
            "_central", (rank + (rank >= row_rank).cast("int") - mid_rank).cast("int")
        )

    n_others = n_non_null - F.col(measure).isNotNull().cast("int")
    median = (
        get_other_value(F.ceil(n_others / 2))
        + get_other_value(F.floor(n_others / 2) + 1)
    ) / 2
    return (
        profiles.withColumn("_place", F.row_number().over(rank_window))
        .withColumn("_known", F.count(measure).over(full_window))
        .withColumn("_central", middle_values)
        .withColumn(
            f"others_{measure}",
            F.struct(median.alias("median"), n_others.alias("flights")),
        )
        .drop("_place", "_known", "_central")
    )


def score_flights(
    events: DataFrame,
    stages: int = 10,
    prior_flights: float = 2.0,
    threshold: float = 3.0,
) -> DataFrame:
    """Compute an anomaly score for each flight from its deviation from the expected profile.

    The expected value at each stage is a weighted average of two medians: that of the route's other
    flights, weighted by their count, and that of all routes in the same length class, weighted by
    ``prior_flights``. ``route_weight`` is the mean relative weight of the former. The ``score`` is
    the root mean square of the deviations, each scaled by a robust estimate of the spread for its
    length class and stage.

    A flight with no plausible airborne position has 0 ``stages`` and null for all other metrics.
    """
    trips_df = materialize(trips(events))
    profiles = materialize(build_flight_profiles(events, trips_df, stages))
    cohort_cols = ["length_class", "stage"]

    def route_weight(measure: str) -> Column:
        n_others = F.col(f"others_{measure}.flights")
        return n_others / (n_others + prior_flights)

    def deviation(measure: str) -> Column:
        prior = F.col("general")[measure]
        expected = prior + route_weight(measure) * (
            F.col(f"others_{measure}.median") - prior
        )
        return F.abs(F.col(measure) - F.coalesce(expected, prior)).alias(measure)

    deviations = materialize(
        reduce(_with_leave_one_out_median, _MIN_SPREAD, profiles)
        .join(_compute_medians(profiles, cohort_cols, "general"), cohort_cols)
        .withColumn("route_weight", route_weight("offset"))
        .select(
            *_FLIGHT_ID_COLUMNS,
            *cohort_cols,
            "route_weight",
            *map(deviation, _MIN_SPREAD),
        )
    )

    mad = F.col("scatter")
    squared_z_scores = [
        F.pow(
            F.col(measure)
            / F.greatest(mad[measure] * _MAD_TO_SIGMA, F.lit(min_spread)),
            2,
        )
        for measure, min_spread in _MIN_SPREAD.items()
    ]
    mean_squared_z = sum(
        F.coalesce(F.avg(z_sq), F.lit(0)) for z_sq in squared_z_scores
    ) / len(squared_z_scores)
    return (
        deviations.join(
            _compute_medians(deviations, cohort_cols, "scatter"), cohort_cols
        )
        .unionByName(trips_df, allowMissingColumns=True)
        .groupBy(
            "icao24",
            F.col("left").alias("start_time"),
            F.col("reached").alias("end_time"),
            *route_columns(),
        )
        .agg(
            F.count("stage").alias("stages"),
            F.avg("route_weight").alias("route_weight"),
            F.max("offset").alias("max_path_deviation_m"),
            F.max("altitude").alias("max_altitude_deviation_m"),
            F.when(F.count("stage") > 0, F.sqrt(mean_squared_z)).alias("score"),
        )
        .withColumn("unusual", F.col("score") >= threshold)
    )


def unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each route's typical path and altitudes, and score each flight against them."""
    return score_flights(FLIGHT_EVENTS.load(spark, data_dir))
