"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained: one on the target documents and one on the whole corpus. They share
their vocabulary, order and smoothing, so a token's loss differs only because of the training data.

Both models grow with the corpus and are never pruned or broadcast. The corpus is stored as token
blocks, and each block requests the global counts of its distinct n-grams (``sharded_counts``). An
n-gram is therefore shuffled once per block, regardless of its frequency.
"""

from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
    unpack,
)
from wakeline.llm.corpus import doc_id, load_documents, load_labels, text_bytes
from wakeline.llm.sharded_counts import REQUEST_SCHEMA, HashShards, unpack_totals
from wakeline.llm.tasks import Batches, map_batches
from wakeline.llm.words import PUNCTUATION, ngram_hashes, split_words
from wakeline.llm.workspace import Workspace

# Reserved hash values for the three special tokens.
_BEGIN = np.uint64(1)
_END = np.uint64(2)
_UNKNOWN = np.uint64(3)
_BLOCK_SCHEMA = (
    "doc_ids array<long>, in_target array<boolean>, lengths array<long>, dictionary binary, "
    "codes binary"
)


@dataclass(frozen=True)
class _TokenBlock:
    """A block of documents, encoded as ``codes`` into a ``dictionary`` of token hashes.

    Each document is wrapped in begin and end tokens.
    """

    doc_ids: pa.Array
    in_target: np.ndarray
    lengths: np.ndarray
    dictionary: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch) -> Self:
        byte_planes = np.frombuffer(
            zstandard.decompress(unpack(row["codes"])[0]), np.uint8
        )
        return cls(
            row["doc_ids"].flatten(),
            row["in_target"].flatten().to_numpy(zero_copy_only=False),
            row["lengths"].flatten().to_numpy(),
            unpack(row["dictionary"], np.uint64)[0],
            np.ascontiguousarray(byte_planes.reshape(4, -1).T).view(np.int32).ravel(),
        )

    def as_row(self) -> pa.RecordBatch:
        """Serialize to one row. The codes dominate its size and are compressed as byte planes."""
        byte_planes = self.codes.astype(np.int32).view(np.uint8).reshape(-1, 4).T
        offsets = [0, len(self.doc_ids)]
        return pa.record_batch(
            {
                "doc_ids": to_list_array(self.doc_ids, offsets),
                "in_target": to_list_array(self.in_target, offsets),
                "lengths": to_list_array(self.lengths, offsets),
                "dictionary": [self.dictionary.tobytes()],
                "codes": [zstandard.compress(byte_planes.tobytes(), 1)],
            }
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one ending at each token."""
        if n == 1:
            keys, inverse = np.unique(self.dictionary, return_inverse=True)
            return keys, inverse[self.codes]
        hashes = ngram_hashes(
            self.dictionary[self.codes], lengths_to_offsets(self.lengths), n
        )
        return np.unique(hashes, return_inverse=True)


def _tokenize(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"], apart=PUNCTUATION)
        doc_bounds = np.column_stack([words.offsets[:-1], words.offsets[1:]]).ravel()
        yield _TokenBlock(
            chunk["doc_id"],
            chunk["in_target"].to_numpy(zero_copy_only=False),
            words.counts + 2,
            np.concatenate([[_BEGIN, _END], words.dictionary_hashes()]),
            np.insert(words.codes + 2, doc_bounds, np.tile([0, 1], len(chunk))),
        ).as_row()


def _emit_count_requests(batches: Batches, n: int, shards: HashShards) -> Batches:
    for batch in batches:
        for i, block_id in enumerate(batch["block"]):
            block = _TokenBlock.of(batch.slice(i, 1))
            keys, inverse = block.ngrams(n)
            indices_by_model = (
                inverse[np.repeat(block.in_target, block.lengths)],
                inverse,
            )
            counts = np.column_stack(
                [np.bincount(idx, minlength=len(keys)) for idx in indices_by_model]
            )
            yield shards.requests(block_id, keys, counts)


def _count_ngrams(
    blocks: DataFrame, n: int, shards: HashShards, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Return the global counts of each block's n-grams, and the number of distinct n-grams."""
    requests = map_batches(
        blocks, _emit_count_requests, REQUEST_SCHEMA, n=n, shards=shards
    )
    return shards.answers(requests, workspace)


def _get_ngram_totals(responses: pa.Table, n: int) -> np.ndarray:
    """Return the target and corpus counts for each of a block's distinct n-grams."""
    return unpack_totals(responses.filter(responses["n"].to_numpy() == n))


def _mask_rare_words(
    blocks: DataFrame, word_counts: DataFrame, min_count: int
) -> DataFrame:
    """Replace words seen fewer than ``min_count`` times in the target with the unknown token."""

    def mask_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TokenBlock.of(row.to_batches()[0])
        words, inverse = block.ngrams(1)
        in_vocab = (
            (unpack_totals(responses)[:, 0] >= min_count)
            | (words == _BEGIN)
            | (words == _END)
        )
        dictionary, codes = np.unique(
            np.where(in_vocab, words, _UNKNOWN), return_inverse=True
        )
        return pa.table(
            replace(block, dictionary=dictionary, codes=codes[inverse]).as_row()
        )

    cogrouped = blocks.groupBy("block").cogroup(word_counts.groupBy("block"))
    return cogrouped.applyInArrow(mask_block, _BLOCK_SCHEMA)


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of the target and background models. ``sizes`` are their training token counts."""

    order: int
    prior: float
    vocabulary: int
    sizes: tuple[int, int]

    def losses(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TokenBlock.of(row.to_batches()[0])
        doc_starts = lengths_to_offsets(block.lengths)[:-1]
        counts = [
            _get_ngram_totals(responses, n)[block.ngrams(n)[1]]
            for n in range(1, self.order + 1)
        ]
        result = {"doc_id": block.doc_ids, "n_tokens": block.lengths - 1}
        leave_one_out_counts = {
            "target_loss": np.repeat(block.in_target, block.lengths),
            "background_loss": 1,
        }
        for model_idx, (column, held_out) in enumerate(leave_one_out_counts.items()):
            weight = self.sizes[0] / max(self.sizes[model_idx], 1)
            probs = 1 / self.vocabulary
            context_counts = self.sizes[model_idx]
            for order_counts in counts:
                ngram_counts = order_counts[:, model_idx].astype(np.float64)
                smoothed_counts = (
                    weight * (ngram_counts - held_out) + self.prior * probs
                )
                probs = smoothed_counts / (
                    weight * np.maximum(context_counts - held_out, 0) + self.prior
                )
                context_counts = np.roll(ngram_counts, 1)
            probs[doc_starts] = 1
            result[column] = (
                np.add.reduceat(-np.log2(probs), doc_starts) / result["n_tokens"]
            )
        return pa.table(result)


def _count_predicted_tokens(lengths: Column) -> Column:
    return F.sum(
        F.aggregate(
            lengths, F.lit(0).cast("long"), lambda acc, length: acc + length - 1
        )
    )


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    order: int = 2,
    min_count: int = 2,
    prior: float = 1000.0,
    shard_tokens: int = 1_000_000,
    shard_blocks: int = 8192,
) -> DataFrame:
    """Score each row by its cross-entropy under the ``in_target`` model minus the corpus model.

    Returns ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits per token, and
    their difference ``score``. Lower scores mean greater similarity to the target.

    Tokens are words, runs of ASCII punctuation, and an end token. The vocabulary contains the words
    that occur at least ``min_count`` times in the target; both models map all others to a single
    unknown token. Each order is smoothed with ``prior`` pseudo-counts from the next lower order,
    and unigrams with the uniform distribution. Background counts are scaled down to the target size
    so that smoothing is equally strong in both models. Token probabilities are leave-one-out
    estimates that exclude the token's own occurrence.

    A null or empty text contains only the end token, and a null ``in_target`` is treated as false.
    If there are no target rows, all scores are 0. Duplicate rows are counted and returned once per
    occurrence. Ids may be null, and other columns are ignored. ``shard_tokens`` and
    ``shard_blocks`` limit how much one task aggregates and do not affect the result.
    """
    workspace = Workspace(docs.sparkSession, "cross-entropy")
    texts = docs.select(
        doc_id(), text_bytes(), in_target.eqNullSafe(True).alias("in_target")
    )
    block_id = F.monotonically_increasing_id()
    raw_blocks, n_blocks, *token_counts = workspace.store_measuring(
        map_batches(texts, _tokenize, _BLOCK_SCHEMA).withColumn("block", block_id),
        F.count("*"),
        _count_predicted_tokens(
            F.filter("lengths", lambda _, i: F.col("in_target")[i])
        ),
        _count_predicted_tokens(F.col("lengths")),
    )
    shards = HashShards.plan(
        n_blocks, token_counts[1] // shard_tokens + 1, shard_blocks
    )
    word_counts, _ = _count_ngrams(raw_blocks, 1, shards, workspace)
    blocks = workspace.store(
        _mask_rare_words(raw_blocks, word_counts, min_count).withColumn(
            "block", block_id
        )
    )
    workspace.discard(raw_blocks, word_counts)

    counts_by_order = [
        _count_ngrams(blocks, n, shards, workspace) for n in range(1, order + 1)
    ]
    count_dfs, n_distinct = zip(*counts_by_order)
    responses = (df.withColumn("n", F.lit(n)) for n, df in enumerate(count_dfs, 1))
    # The begin token is counted as a context but never predicted.
    params = _ModelParams(order, prior, n_distinct[0] - 1, tuple(token_counts))
    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.unionByName, responses).groupBy("block"))
        .applyInArrow(
            lambda row, totals: params.losses(row, totals),
            "doc_id long, n_tokens long, target_loss double, background_loss double",
        )
        .withColumn("score", F.col("target_loss") - F.col("background_loss"))
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, using those labelled good and not toxic as the target."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    # The labels grow with the corpus, but each partition is small, so use a shuffle hash join to
    # avoid sorting the text.
    docs = docs.join(
        load_labels(spark, data_dir).hint("shuffle_hash"), "doc_id", "left"
    )
    return cross_entropy_difference(docs, F.col("good") & ~F.col("toxic"))
