"""K-means clustering of events into flight regimes, such as cruise, climb and approach."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.events import is_airborne
from wakeline.models.learning import to_feature_vector
from wakeline.sources.feeds import FLIGHT_EVENTS
from wakeline.storage import materialize_with_metrics

# Clustering features and their valid ranges.
FEATURE_RANGES = {
    "baro_altitude": (-500, 15_000),
    "velocity": (0, 400),
    "vertical_rate": (-40, 40),
}

_CELLS_PER_STDDEV = 4
_TRAINING_POINTS = 20_000


def _standardize_features(events: DataFrame) -> tuple[list[Column], int]:
    """Return the features as z-scores (0 for a constant feature), and the event count."""
    n_events, *moments = events.agg(
        F.count("*"),
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_RANGES),
    ).first()
    features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_RANGES, moments)
    ]
    return features, n_events


def _fit_centroids(
    events: DataFrame, n_events: int, features: list[Column], k: int
) -> list[list[float]]:
    """Fit k-means on the weighted cell means of a fine grid, so iterations never rescan events."""

    def aggregate_cells(cell_keys: list[Column]) -> tuple[DataFrame, int]:
        means = events.groupBy(F.array(*cell_keys).alias("cell")).agg(
            to_feature_vector([F.avg(feature) for feature in features]),
            F.count("*").alias("weight"),
        )
        return materialize_with_metrics(means, F.count("*"))

    cells, n_cells = aggregate_cells(
        [F.floor(feature * _CELLS_PER_STDDEV) for feature in features]
    )
    if n_cells < k:
        cells, n_cells = aggregate_cells(features)
    if n_cells <= k:
        return [
            vector.toArray().tolist()
            for (vector,) in cells.select("features").collect()
        ]

    # MLlib ignores weights when initializing centroids and would waste one on a few outliers.
    # Split high-weight cells into equal-weight rows so initialization follows the event density.
    n_splits = F.ceil(F.col("weight") * (_TRAINING_POINTS / n_events)).cast("int")
    train_df = cells.withColumn(
        "weight", F.explode(F.array_repeat(F.col("weight") / n_splits, n_splits))
    )
    model = KMeans(
        k=k, weightCol="weight", initSteps=3, maxIter=50, tol=0.005, seed=0
    ).fit(train_df)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def cluster_flight_regimes(events: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Assign each valid airborne event a ``cluster_no``, numbered by ascending mean altitude."""
    valid_df = events.filter(is_airborne())
    for name, (low, high) in FEATURE_RANGES.items():
        valid_df = valid_df.filter(F.col(name).between(low, high))

    features, n_events = _standardize_features(valid_df)
    distances = F.array(
        *(
            sum(
                (feature - coord) * (feature - coord)
                for feature, coord in zip(features, centroid)
            )
            for centroid in _fit_centroids(valid_df, n_events, features, n_clusters)
        )
    ).cast("array<double>")
    assigned_df = valid_df.withColumn(
        "nearest", F.array_position(distances, F.array_min(distances))
    )

    mean_altitudes = (
        assigned_df.groupBy("nearest")
        .agg(F.avg("baro_altitude").alias("altitude"))
        .collect()
    )
    cluster_order = [
        row.nearest
        for row in sorted(mean_altitudes, key=lambda row: (row.altitude, row.nearest))
    ]
    cluster_no = (
        F.array_position(F.lit(cluster_order).cast("array<bigint>"), F.col("nearest"))
        - 1
    )
    return assigned_df.select("arrival_seq", cluster_no.cast("int").alias("cluster_no"))


def flight_phase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into five flight regimes by altitude, speed and vertical rate."""
    return cluster_flight_regimes(FLIGHT_EVENTS.load(spark, data_dir))
