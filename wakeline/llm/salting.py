"""Salted joins to a per-key lookup table, for data where one key may account for many of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
That is not the case when joining rows back to their own aggregates, so hot keys are salted here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.workspace import Workspace

# Keep buckets smaller than an average task's input, since several may hash to the same task.
_SALT_BUCKETS_PER_TASK = 4
_MIN_ROWS_PER_BUCKET = 500
_SAMPLES_PER_BUCKET = 50


def _find_hot_keys(
    df: DataFrame, on: list[str], workspace: Workspace
) -> DataFrame | None:
    """Return hot keys, if any, with bucket counts (``_parts``): up to ~4 per shuffle partition."""
    n_buckets = _SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_rows = df.count()
    if n_rows <= _MIN_ROWS_PER_BUCKET:
        return None
    rows_per_bucket = max(n_rows / n_buckets, _MIN_ROWS_PER_BUCKET)
    sample = df.select(on).sample(_SAMPLES_PER_BUCKET / rows_per_bucket, seed=0)
    bucket_counts = sample.groupBy(on).agg(
        F.ceil(F.count("*") / _SAMPLES_PER_BUCKET).alias("_parts")
    )
    hot_keys, n_hot_keys = workspace.store_measuring(
        bucket_counts.filter(F.col("_parts") > 1), F.count("*")
    )
    return hot_keys if n_hot_keys else None


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    workspace: Workspace,
    how: str = "inner",
) -> DataFrame:
    """Compute ``df.join(lookup_df, on, how)``, salting hot keys to spread them across tasks.

    ``lookup_df`` should have few rows per key, since a hot key's rows are replicated to each of its
    salt buckets. Bucket counts are estimated from a sample of the keys and do not affect the
    result. Sampling scans the join keys, so ``df`` should be materialized. The salt is a hash of
    the row, so it is deterministic across task retries.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would return the copies of the facts")
    hot_keys = _find_hot_keys(df, on, workspace)
    if hot_keys is None:
        return df.join(lookup_df, on, how)

    n_buckets = F.col("_parts")
    row_salt = F.when(
        n_buckets.isNotNull(), F.pmod(F.xxhash64(*df.columns), n_buckets)
    ).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), F.zeroifnull(n_buckets - 1)))
    df, lookup_df = (
        side.join(F.broadcast(hot_keys), on, "left")
        .withColumn("_salt", salt)
        .drop("_parts")
        for side, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    return df.join(lookup_df, [*on, "_salt"], how).drop("_salt")
