"""Test importance weights against unhashed counts, the sampling distribution and held-out accuracy."""

import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import count_rows, make_documents_df, read_quality
from wakeline.llm.corpus import load_documents, load_labels
from wakeline.llm.importance import (
    fit_log_ratios,
    gumbel_top_k,
    importance_sample,
    compute_importance_weights,
)


def test_weights_match_unhashed_likelihood_ratio(spark):
    texts = ["a b c a b", "b c d", "x y x y x", "a x", "", None]
    features = [
        [*words, *pairwise(words)] for words in ((text or "").split() for text in texts)
    ]
    target_counts = Counter(sum(features[:2], []))
    raw_counts = Counter(sum(features, []))
    target_fraction = target_counts.total() / raw_counts.total()
    ratios = {
        feature: (target_counts[feature] + 10)
        / (raw_counts[feature] * target_fraction + 10)
        for feature in raw_counts
    }
    expected = [
        sum(math.log(ratios[feature]) for feature in doc_features)
        for doc_features in features
    ]

    docs = make_documents_df(spark, enumerate(texts))
    target_ids = spark.createDataFrame(
        [(0,), (1,), (1,), (None,), (99,)], "doc_id long"
    )
    weights = compute_importance_weights(docs, fit_log_ratios(docs, target_ids))
    actual = [
        weight for _, weight in sorted(count_rows(weights, "doc_id", "log_weight"))
    ]
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("k", [7, 10_000])
def test_ranks_each_row_once_and_keeps_top_k(spark, documents, k):
    docs = make_documents_df(spark, documents)
    ranked_df = gumbel_top_k(
        compute_importance_weights(
            docs, fit_log_ratios(docs, docs.filter("doc_id > 102"))
        ),
        k,
    )
    assert count_rows(ranked_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in documents
    )
    assert count_rows(ranked_df, "draw", "kept") == Counter(
        (n + 1, n < k) for n in range(len(documents))
    )


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    weight = F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0)
    weights = spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.lit(0).alias("text_hash"),
        F.log(weight).alias("log_weight"),
    )
    sample = count_rows(gumbel_top_k(weights, 1000).filter("kept"), "doc_id", "draw")
    assert sum(doc_id % 2 == 0 for doc_id, _ in sample) == pytest.approx(750, abs=45)
    assert (
        count_rows(
            gumbel_top_k(weights.repartition(7), 1000).filter("kept"), "doc_id", "draw"
        )
        == sample
    )
    assert (
        count_rows(gumbel_top_k(weights, 1000, seed=1).filter("kept"), "doc_id", "draw")
        != sample
    )


def test_weights_are_uniform_for_empty_target(spark):
    docs = make_documents_df(spark, [(1, "a b"), (2, "c")])
    assert not fit_log_ratios(docs, docs.limit(0)).any()


def test_selection_agrees_with_held_out_labels(spark, sample_dir):
    docs = load_documents(spark, sample_dir)
    quality = read_quality(sample_dir)
    log_ratios = fit_log_ratios(
        docs, load_labels(spark, sample_dir).filter("good AND doc_id % 2 = 0")
    )
    k = round(docs.count() * sum(quality.values()) / len(quality))
    predictions = count_rows(
        gumbel_top_k(compute_importance_weights(docs, log_ratios), k), "doc_id", "kept"
    )
    correct = [
        is_kept == quality[doc_id]
        for doc_id, is_kept in predictions
        if doc_id % 2 and doc_id in quality
    ]
    assert sum(correct) >= 0.9 * len(correct) > 0


def test_sample_fraction_matches_positive_label_rate(spark, sample_dir):
    quality = read_quality(sample_dir)
    kept_counts = count_rows(importance_sample(spark, sample_dir), "kept")
    assert kept_counts[True,] == round(
        kept_counts.total() * sum(quality.values()) / len(quality)
    )
