"""Select documents by importance resampling (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023).

Unigrams and bigrams of words and punctuation runs are hashed into buckets. A generative model (a
distribution over the buckets) is fitted to both the target and the raw corpus, and a document's
weight is its likelihood ratio under the two. Taking the top k log weights after adding Gumbel noise
samples k documents without replacement.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import row_indices, iter_text_chunks
from wakeline.llm.corpus import (
    doc_id,
    load_documents,
    load_labels,
    text_bytes,
    text_or_empty,
)
from wakeline.llm.prefix_scan import with_prefix_aggregates
from wakeline.llm.tasks import Batches, map_batches
from wakeline.llm.words import PUNCTUATION, ngram_hashes, split_words
from wakeline.llm.workspace import Workspace


def _extract_hashed_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    words = split_words(texts, apart=PUNCTUATION)
    hashes = words.hashes()
    rows = row_indices(words.counts)
    bigram_ends = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    ngrams = np.concatenate(
        [hashes, ngram_hashes(hashes, words.offsets, 2)[bigram_ends]]
    )
    buckets = (ngrams >> 32) * np.uint64(n_buckets) >> 32
    return np.concatenate([rows, rows[bigram_ends]]), buckets.view(np.int64)


def _count_features(batches: Batches, n_buckets: int) -> Batches:
    target_counts, raw_counts = np.zeros((2, n_buckets), np.int64)
    for chunk in iter_text_chunks(batches):
        rows, buckets = _extract_hashed_features(chunk["text"], n_buckets)
        in_target = chunk["in_target"].to_numpy(zero_copy_only=False)
        target_counts += np.bincount(buckets[in_target[rows]], minlength=n_buckets)
        raw_counts += np.bincount(buckets, minlength=n_buckets)
    nonzero = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "target": target_counts[nonzero],
            "raw": raw_counts[nonzero],
        }
    )


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    n_buckets: int = 1 << 17,
    max_targets: int = 200_000,
    prior: float = 10.0,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the target to that in all ``docs``.

    The raw model is fitted on every document. The target model is fitted on those whose ``doc_id``
    is in ``target_ids``, uniformly sampled down to at most ``max_targets``. This cap allows the ids
    to be broadcast, so no text is shuffled. ``prior`` is added to both a bucket's target count and
    its expected count under the raw model, which keeps the ratio near 1 for sparse buckets.
    """
    sample = target_ids.select(doc_id()).dropna().distinct()
    sample = (
        sample.orderBy(F.xxhash64("doc_id"))
        .limit(max_targets)
        .withColumn("mark", F.lit(True))
    )
    flagged = docs.select(doc_id(), text_bytes()).join(
        F.broadcast(sample), "doc_id", "left"
    )
    flagged = flagged.select("text", F.col("mark").isNotNull().alias("in_target"))
    schema = "bucket long, target long, raw long"
    counts = map_batches(flagged, _count_features, schema, n_buckets=n_buckets)
    totals = counts.groupBy("bucket").sum("target", "raw").toArrow()
    buckets, target_counts, raw_counts = (
        column.to_numpy() for column in totals.columns
    )
    log_ratios = np.zeros(n_buckets)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios[buckets] = np.log((target_counts + prior) / (expected_counts + prior))
    return log_ratios


def _compute_log_weights(batches: Batches, log_ratios: Broadcast) -> Batches:
    for chunk in iter_text_chunks(batches):
        rows, buckets = _extract_hashed_features(chunk["text"], len(log_ratios.value))
        log_weights = np.bincount(rows, log_ratios.value[buckets], len(chunk))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_features": np.bincount(rows, minlength=len(chunk)),
                "log_weight": log_weights.astype(np.float64),
            }
        )


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_features`` and ``log_weight`` for each input row.

    A null or empty text has no features and a log weight of 0. Ids may be null or duplicated, and
    other columns are ignored.
    """
    return map_batches(
        docs.select(
            doc_id(), F.xxhash64(text_or_empty()).alias("text_hash"), text_bytes()
        ),
        _compute_log_weights,
        "doc_id long, text_hash long, n_features long, log_weight double",
        log_ratios=docs.sparkSession.sparkContext.broadcast(log_ratios),
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``draw`` (1-based rank) and ``kept`` to the output of ``compute_importance_weights``.

    Exactly ``k`` rows are kept, or all rows if there are fewer. The noise is a hash of the seed, id
    and text, so task retries are deterministic. Duplicate rows tie and get consecutive ranks. The
    ranking is distributed, so ``k`` may be any fraction of the corpus.
    """
    workspace = Workspace(weights.sparkSession, "resampling")
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    perturbed = F.col("log_weight") - F.log(-F.log(uniform))
    ranking_columns = {
        "cost": -perturbed,
        "tie": F.monotonically_increasing_id(),
        "one": F.lit(1),
    }
    scored = workspace.store(weights.withColumns(ranking_columns))
    ranked = with_prefix_aggregates(
        scored, workspace, ["cost", "doc_id", "tie"], sums={"earlier": "one"}
    )
    n_preceding = F.col("earlier")
    return ranked.select(
        *weights.columns,
        (n_preceding + 1).alias("draw"),
        (n_preceding < k).alias("kept"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus towards documents labeled good, keeping the fraction labeled good."""
    docs = load_documents(spark, data_dir)
    labels = load_labels(spark, data_dir)
    (good_fraction,) = labels.agg(
        F.coalesce(F.avg(F.col("good").cast("int")), F.lit(1.0))
    ).first()
    weights = compute_importance_weights(
        docs, fit_log_ratios(docs, labels.filter("good"))
    )
    return gumbel_top_k(weights, round(good_fraction * docs.count())).drop("text_hash")
