"""Track simplification: reduce each track to the points needed to reconstruct it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import HOUR, floor_to
from wakeline.plans.tracks import track_points
from wakeline.sources.feeds import FLIGHT_EVENTS

# Deviations that differ by less than this many degrees are treated as equal.
_PRECISION = 1e-9
_TRACK_SCHEMA = (
    "array<struct<time_position: bigint, latitude: double, longitude: double>>"
)


def _douglas_peucker(track: Column, tolerance: float) -> Column:
    """Apply Douglas-Peucker with the time-synchronized distance of Meratnia and de By (2004).

    The algorithm is vectorized over all tracks in an Arrow batch, one recursion level per pass. The
    UDF is nested so that Spark serializes it with the task.
    """

    @F.arrow_udf(_TRACK_SCHEMA)
    def simplify_batch(tracks: pa.Array) -> pa.Array:
        points = tracks.flatten()
        time, latitude, longitude = (column.to_numpy() for column in points.flatten())
        input_offsets = np.concatenate(
            [[0], np.cumsum(tracks.value_lengths().to_numpy())]
        )
        keep_mask = np.zeros(len(points), dtype=bool)
        keep_mask[input_offsets[:-1]] = keep_mask[input_offsets[1:] - 1] = True

        candidates = np.flatnonzero(~keep_mask)
        while candidates.size:
            anchors = np.flatnonzero(keep_mask)
            segment_ids = np.searchsorted(anchors, candidates)
            start, end = anchors[segment_ids - 1], anchors[segment_ids]
            fraction = (time[candidates] - time[start]) / (time[end] - time[start])
            lat_error, lon_error = (
                coords[candidates]
                - (coords[start] + (coords[end] - coords[start]) * fraction)
                for coords in (latitude, longitude)
            )
            deviation = np.hypot(lat_error, lon_error)
            max_deviation = np.zeros(len(anchors))
            np.maximum.at(max_deviation, segment_ids, deviation)

            needs_split = max_deviation[segment_ids] - tolerance >= _PRECISION
            is_farthest = needs_split & (
                max_deviation[segment_ids] - deviation < _PRECISION
            )
            _, first_indices = np.unique(segment_ids[is_farthest], return_index=True)
            keep_mask[candidates[is_farthest][first_indices]] = True
            candidates = candidates[needs_split & ~keep_mask[candidates]]

        output_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[input_offsets]
        return pa.ListArray.from_arrays(
            pa.array(output_offsets, pa.int32()), points.filter(keep_mask)
        )

    return simplify_batch(track)


def simplify_tracks(points: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return the track points needed to interpolate all others within ``tolerance`` degrees.

    Each hour of a track is simplified separately, so a collected track has at most 3,600 points.
    """
    point = F.struct("time_position", "latitude", "longitude")
    tracks = points.groupBy("icao24", floor_to(F.col("time_position"), HOUR)).agg(
        F.sort_array(F.collect_list(point)).alias("track")
    )
    return tracks.select(
        "icao24", F.inline(_douglas_peucker(F.col("track"), tolerance))
    )


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify all tracks for map display and archiving."""
    return simplify_tracks(track_points(FLIGHT_EVENTS.load(spark, data_dir)))
