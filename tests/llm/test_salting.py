"""Test that salted joins match unsalted joins and reduce partition skew."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import count_rows
from wakeline.llm.salting import salted_join
from wakeline.llm.workspace import Workspace


def make_skewed_df(spark, n_rows: int):
    """Build a DataFrame with skewed keys: a third are -1, a sixth -2, a sixth null and the rest rare."""
    key = F.expr("array(-1, -1, -2, NULL, id div 6, id div 6)[id % 6]")
    return spark.range(n_rows).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("n_rows", [0, 60, 12_000])
def test_salted_join_matches_unsalted_join(spark, how, n_rows):
    skewed_df = make_skewed_df(spark, n_rows)
    lookup_rows = [
        (-1, "hot"),
        (-1, "twice"),
        (None, "null"),
        (3, "rare"),
        (-7, "absent"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key long, fact string")
    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], Workspace(spark, "test"), how
    )
    assert joined_df.dtypes == skewed_df.join(lookup_df, "key", how).dtypes
    assert count_rows(joined_df) == count_rows(skewed_df.join(lookup_df, "key", how))


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = make_skewed_df(session, 120_000)
    counts_df = skewed_df.groupBy("key").count()

    def get_max_partition_size(df) -> int:
        return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())

    assert get_max_partition_size(skewed_df.join(counts_df, "key")) >= 40_000
    assert (
        get_max_partition_size(
            salted_join(skewed_df, counts_df, ["key"], Workspace(session, "test"))
        )
        < 8_000
    )


def test_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        salted_join(
            make_skewed_df(spark, 6),
            make_skewed_df(spark, 6),
            ["key"],
            Workspace(spark, "test"),
            "full",
        )
