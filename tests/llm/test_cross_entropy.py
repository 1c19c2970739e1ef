"""Test the sharded language models against an in-memory reference and on held-out documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    count_rows,
    make_documents_df,
    make_edge_case_documents,
    read_quality,
)
from wakeline.llm.corpus import load_documents
from wakeline.llm.cross_entropy import cross_entropy_difference, cross_entropy_scores

TOKEN_PATTERN = re.compile(rb"[!-/:-@\[-`{-~]+|[^\s!-/:-@\[-`{-~]+")


def reference_losses(documents, order: int, prior: float = 1000.0) -> list[tuple]:
    """Compute the expected losses in memory, using documents with even ids as the target set."""
    tokenized = [
        (doc_id, TOKEN_PATTERN.findall((text or "").encode()))
        for doc_id, text in documents
    ]
    tokenized = [
        (doc_id, doc_id is not None and doc_id % 2 == 0, words)
        for doc_id, words in tokenized
    ]
    target_word_counts = Counter(
        word for _, is_target, words in tokenized if is_target for word in words
    )
    tokenized = [
        (
            doc_id,
            is_target,
            (
                "begin",
                *(w if target_word_counts[w] >= 2 else "unknown" for w in words),
                "end",
            ),
        )
        for doc_id, is_target, words in tokenized
    ]
    vocabulary = {token for _, _, tokens in tokenized for token in tokens[1:]}

    def get_ngram(tokens: tuple, last_pos: int, n: int) -> tuple:
        return n, tokens[max(0, last_pos - n + 1) : last_pos + 1]

    def count_ngrams(sequences: list[tuple]) -> Counter:
        counts = Counter(
            get_ngram(t, pos, n + 1)
            for t in sequences
            for pos in range(len(t))
            for n in range(order)
        )
        counts[0, ()] = sum(len(tokens) - 1 for tokens in sequences)
        return counts

    def compute_loss(tokens: tuple, counts: Counter, leave_out: int) -> float:
        weight = target_counts[0, ()] / max(counts[0, ()], 1)
        bits = 0.0
        for pos in range(1, len(tokens)):
            prob = 1 / len(vocabulary)
            for n in range(1, order + 1):
                ngram_count = counts[get_ngram(tokens, pos, n)]
                context_count = counts[get_ngram(tokens, pos - 1, n - 1)]
                smoothed_count = weight * (ngram_count - leave_out) + prior * prob
                prob = smoothed_count / (weight * (context_count - leave_out) + prior)
            bits -= math.log2(prob)
        return bits / (len(tokens) - 1)

    target_counts = count_ngrams([t for _, is_target, t in tokenized if is_target])
    corpus_counts = count_ngrams([t for *_, t in tokenized])
    return [
        (
            doc_id,
            len(t) - 1,
            compute_loss(t, target_counts, is_target),
            compute_loss(t, corpus_counts, 1),
        )
        for doc_id, is_target, t in tokenized
    ]


def assert_same_losses(spark, documents, order: int, **kwargs) -> None:
    docs = make_documents_df(spark, documents)
    is_target = F.col("doc_id") % 2 == 0
    actual = cross_entropy_difference(
        docs, is_target, order, shard_tokens=10_000, **kwargs
    ).collect()
    result_sets = [actual, reference_losses(documents, order)]
    for row, expected in zip(
        *(sorted(rows, key=lambda r: (str(r[0]), *r[1:])) for rows in result_sets),
        strict=True,
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(
            [*expected[2:], expected[2] - expected[3]], abs=1e-9
        )


def test_losses_match_reference(spark, documents):
    assert_same_losses(spark, documents, order=2)


@pytest.mark.parametrize("order", [1, 3])
def test_unigram_and_trigram_losses_match_reference(spark, order):
    assert_same_losses(spark, make_edge_case_documents(), order)


def test_losses_match_reference_with_partial_count_aggregation(spark):
    assert_same_losses(spark, make_edge_case_documents(), order=2, shard_blocks=2)


def test_scores_are_zero_for_empty_target(spark):
    scores = cross_entropy_difference(
        make_documents_df(spark, make_edge_case_documents()),
        F.lit(None).cast("boolean"),
    )
    assert count_rows(scores, "score") == {(0.0,): len(make_edge_case_documents())}


def test_held_out_high_quality_documents_score_below_low_quality(spark, sample_dir):
    quality = read_quality(sample_dir)
    train_ids = [
        doc_id for doc_id, is_good in quality.items() if is_good and doc_id % 2 == 0
    ]
    scores = cross_entropy_difference(
        load_documents(spark, sample_dir), F.col("doc_id").isin(train_ids)
    )
    held_out = [
        (quality[doc_id], score)
        for doc_id, score in count_rows(scores, "doc_id", "score")
        if doc_id % 2 and doc_id in quality
    ]
    correctly_ranked = [
        good_score < bad_score
        for label_a, good_score in held_out
        if label_a
        for label_b, bad_score in held_out
        if not label_b
    ]
    assert sum(correctly_ranked) >= 0.9 * len(correctly_ranked) > 0


def test_scores_every_document_in_data_dir(spark, sample_dir):
    scored_df = cross_entropy_scores(spark, sample_dir).filter(~F.isnan("score"))
    assert count_rows(scored_df, "doc_id") == count_rows(
        load_documents(spark, sample_dir), "doc_id"
    )
