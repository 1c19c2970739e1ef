"""Single-pass model training on very large tables, without sampling.

Both learners first reduce the examples to sufficient statistics: one weighted row per combination
of binned features for the decision tree, and the normal equations for the linear model.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.storage import materialize_with_metrics

_MAX_BINS = 256
_MIN_LEAF_SHARE = 0.001


def is_held_out() -> Column:
    """Return whether a row is in the holdout test set, which covers a quarter of all aircraft."""
    return F.coalesce(F.col("icao24").rlike(r"[c-f]\z"), F.lit(False))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]`` so that outliers cannot dominate. Nulls are preserved."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def bucketize(value: Column, low: float, high: float, step: float) -> Column:
    """Return the bin index of ``value``. Nulls map to -1, since missingness is informative."""
    return F.coalesce(F.rint((clamp(value, low, high) - low) / step), F.lit(-1.0))


def to_feature_vector(columns: Sequence[Column]) -> Column:
    """Assemble numeric columns into the ``features`` vector column that MLlib expects."""
    return array_to_vector(F.array(*columns).cast("array<double>")).alias("features")


def fit_tree(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    depth: int,
    weight: Column | float = 1.0,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a regression tree that predicts the mean ``label`` from ``bucketize`` features.

    Returns a function that adds a ``prediction`` column to a DataFrame. For a 0/1 label, the
    prediction is a probability. If ``examples`` is empty, it is always 0.
    """
    weight = F.lit(weight)
    binned_df, n_rows = materialize_with_metrics(
        examples.groupBy(F.array(*features).alias("bins")).agg(
            (F.sum(label * weight) / F.sum(weight)).alias("label"),
            F.sum(weight).alias("weight"),
        ),
        F.count("*"),
    )
    if not n_rows:
        return lambda df: df.withColumn("prediction", F.lit(0.0))

    model = DecisionTreeRegressor(
        maxDepth=depth,
        maxBins=_MAX_BINS,
        minWeightFractionPerNode=_MIN_LEAF_SHARE,
        weightCol="weight",
        seed=0,
    ).fit(binned_df.withColumn("features", array_to_vector("bins")))
    return lambda df: model.transform(df.select("*", to_feature_vector(features))).drop(
        "features"
    )


def fit_least_squares(examples: DataFrame, fallback: Sequence[float]) -> list[float]:
    """Regress ``label`` on the ``terms`` array, without an intercept, and return the coefficients.

    Returns ``fallback`` if ``examples`` is empty.
    """
    if examples.isEmpty():
        return list(fallback)
    regression = LinearRegression(fitIntercept=False, solver="normal")
    model = regression.fit(
        examples.select(array_to_vector("terms").alias("features"), "label")
    )
    return model.coefficients.toArray().tolist()


def weighted_sum(terms: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of the ``terms`` array and ``weights`` from ``fit_least_squares``."""
    return sum(terms[index] * weight for index, weight in enumerate(weights))
