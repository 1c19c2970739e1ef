"""Detection of benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of the benchmark items is then binary-searched in each shard, extending the match one word at
a time. This finds every exact match with its length and position. Documents are never shuffled;
the items are broadcast in blocks of bounded size.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    CHUNK_BYTES,
    to_list_array,
    lengths_to_offsets,
    row_indices,
    chunk_slices,
    concat_ranges,
    run_offsets,
    take_rows,
    iter_text_chunks,
    unpack,
)
from wakeline.llm.corpus import (
    doc_id,
    load_benchmark,
    load_documents,
    text_bytes,
    row_struct,
)
from wakeline.llm.tasks import Batches, map_batches, prepare_workers
from wakeline.llm.words import NOT_ALPHANUMERIC, split_words
from wakeline.llm.workspace import Workspace

_MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)


@dataclass(frozen=True)
class _TokenizedTexts:
    """Texts as a flat ``tokens`` array. Token 0 marks text ends and out-of-vocabulary words."""

    tokens: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array | None = None) -> Self:
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        vocabulary = words.dictionary if vocabulary is None else vocabulary
        token_ids = (
            pc.index_in(words.dictionary, vocabulary).fill_null(-1).to_numpy() + 1
        )
        tokens = np.insert(token_ids[words.codes], words.offsets[1:], 0)
        return cls(tokens, lengths_to_offsets(words.counts + 1), vocabulary)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return text_indices, positions - self.offsets[text_indices]


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the positions of all non-zero tokens, sorted by their suffix up to the next 0.

    Matches never cross a 0, so suffixes that are equal up to that point may be in any order. Uses
    prefix doubling, where each round sorts only the groups that are still tied.
    """
    terminators = np.flatnonzero(tokens == 0)
    suffix_lengths = np.repeat(
        terminators, np.diff(terminators, prepend=-1)
    ) - np.arange(len(tokens))
    suffixes = np.flatnonzero(tokens)
    ranks = np.zeros(len(tokens), np.int64)
    tied = np.arange(len(suffixes))
    keys = tokens[suffixes]
    depth = 1
    while tied.size:
        order = np.argsort(keys)
        suffixes[tied] = positions = suffixes[tied][order]
        group_offsets = run_offsets(keys[order])
        sizes = np.diff(group_offsets)
        ranks[positions] = np.repeat(tied[group_offsets[:-1]] + 1, sizes)
        still_tied = np.repeat(sizes > 1, sizes) & (suffix_lengths[positions] >= depth)
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = ranks[positions] * len(tokens) + ranks[positions + depth]
        depth = 2 * depth
    return suffixes


def _search_suffix_ranges(
    items: _TokenizedTexts, shard: _TokenizedTexts, suffixes: np.ndarray
) -> Iterator[tuple]:
    """Yield each match length from 1 up, with the matching item positions and suffix ranges."""

    def lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while active.size:
            mid = (low[active] + high[active]) // 2
            is_less = shard.tokens[suffixes[mid] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[low[active] < high[active]]
        return low

    queries = np.flatnonzero(items.tokens)
    low, high = np.zeros_like(queries), np.full_like(queries, len(suffixes))
    for depth in count():
        targets = items.tokens[queries + depth]
        low = lower_bound(targets, low, high, depth)
        high = lower_bound(targets + 1, low, high, depth)
        has_match = (low < high) & (targets > 0)
        if not has_match.any():
            return
        queries, low, high = queries[has_match], low[has_match], high[has_match]
        yield depth + 1, queries, low, high


def _compute_shard_overlap(
    texts: pa.Array, item_ids: pa.Array, items: _TokenizedTexts, window: int
) -> pa.Array:
    """Return the word count, maximal matches and matching item ids of each text in a shard."""
    shard = _TokenizedTexts.of(texts, items.vocabulary)
    suffixes = build_suffix_array(shard.tokens)
    min_lengths = np.repeat(np.minimum(items.n_words, window), items.n_words + 1)
    match_lengths, item_positions = np.zeros((2, len(shard.tokens)), np.int64)
    text_item_pairs = np.zeros(0, np.int64)
    for length, *hits in _search_suffix_ranges(items, shard, suffixes):
        queries, low, high = (values[min_lengths[hits[0]] <= length] for values in hits)
        # Ranges for the same match length are identical or disjoint, so expand each only once.
        low, first_idx, range_ids = np.unique(
            low, return_index=True, return_inverse=True
        )
        sizes = high[first_idx] - low
        positions = suffixes[concat_ranges(low, sizes)]
        match_lengths[positions], item_positions[positions] = length, np.repeat(
            queries[first_idx], sizes
        )
        if length <= window and positions.size:
            range_text_pairs = np.unique(
                row_indices(sizes) * len(texts) + shard.locate(positions)[0]
            )
            bounds = np.searchsorted(
                range_text_pairs, np.arange(len(sizes) + 1) * len(texts)
            )
            rows, offsets = take_rows(range_text_pairs % len(texts), bounds, range_ids)
            matched_items = np.repeat(items.locate(queries)[0], np.diff(offsets))
            text_item_pairs = np.union1d(
                text_item_pairs, rows * len(item_ids) + matched_items
            )

    starts = np.flatnonzero(match_lengths)
    starts = starts[
        run_offsets(np.maximum.accumulate(starts + match_lengths[starts]))[:-1]
    ]
    item_rows, item_starts = items.locate(item_positions[starts])
    matches = pa.StructArray.from_arrays(
        [
            shard.locate(starts)[1],
            match_lengths[starts],
            item_ids.take(item_rows),
            item_starts,
        ],
        ["start", "length", "item_id", "item_start"],
    )
    rows, matched_items = np.divmod(text_item_pairs, len(item_ids))
    return pa.StructArray.from_arrays(
        [
            shard.n_words,
            to_list_array(matches, np.searchsorted(starts, shard.offsets)),
            to_list_array(
                item_ids.take(matched_items),
                np.searchsorted(rows, np.arange(len(texts) + 1)),
            ),
        ],
        ["n_words", "matches", "item_ids"],
    )


def _broadcast_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast distinct items' ids and tokens, hash-partitioned into about ``block_bytes`` each."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, text_bytes()).distinct()
    (n_bytes,) = items.agg(F.sum(F.length("text") + F.length("item_id"))).first()
    n_blocks = (n_bytes or 0) // block_bytes + 1
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        )
        sorted_items = block.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        ids, texts = (column.combine_chunks() for column in sorted_items.columns)
        yield benchmark.sparkSession.sparkContext.broadcast(
            (ids, _TokenizedTexts.of(texts))
        )


def _block_overlap_column(block: Broadcast, window: int) -> Column:
    @F.arrow_udf(f"n_words long, matches {_MATCHES_SCHEMA}, item_ids array<string>")
    def search_shards(texts: pa.Array) -> pa.Array:
        shards = [
            texts[rows] for rows in chunk_slices(unpack(texts)[1], CHUNK_BYTES)
        ] or [texts]
        return pa.concat_arrays(
            [_compute_shard_overlap(shard, *block.value, window) for shard in shards]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it in a filter on its result.
    return search_shards.asNondeterministic()("text")


def _with_overlap(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    workspace = Workspace(docs.sparkSession, "overlap")
    checkpoints = []
    empty_cols = {
        "matches": F.array().cast(_MATCHES_SCHEMA),
        "item_ids": F.array().cast("array<string>"),
    }
    df = docs.select(passthrough_col, text_bytes()).withColumns(empty_cols)
    for block_idx, block in enumerate(_broadcast_item_blocks(benchmark, block_bytes)):
        if block_idx:
            # Materialize between blocks so that a worker never holds two broadcasts at once.
            df = workspace.store(df)
            workspace.discard(*checkpoints)
            checkpoints = [df]
        df = df.withColumn("new", _block_overlap_column(block, window)).withColumns(
            {
                "n_words": F.col("new.n_words"),
                "matches": F.sort_array(F.concat("matches", "new.matches")),
                "item_ids": F.sort_array(F.array_union("item_ids", "new.item_ids")),
            }
        )
    return df


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Compute each input row's overlap with the ``benchmark`` items (``item_id``, ``text``).

    A match is at least ``window`` consecutive words of an item, or the whole of a shorter item.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by matches), the sorted
    matching ``item_ids`` as strings, and the maximal ``matches`` with their document and item
    offsets.

    Null and empty texts have no words and never match. Items with the same id count as one, and a
    null ``item_id`` is treated as the empty string. If several items tie for a match, the smallest
    id is reported. Document ids may be null or duplicated, and other columns are ignored. The
    corpus is scanned once per ``block_bytes`` of benchmark data.
    """

    def add_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc.end, match.start + match.length)
        n_new_words = end - F.greatest(acc.end, match.start)
        return F.struct((acc.words + n_new_words).alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    coverage = F.aggregate(
        "matches", F.struct(zero.alias("words"), zero.alias("end")), add_coverage
    )
    return _with_overlap(docs, doc_id(), benchmark, window, block_bytes).select(
        "doc_id", "n_words", coverage.words.alias("n_hit"), "item_ids", "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Drop the rows in which ``find_overlap`` finds a match, and return the rest unchanged."""
    overlap_df = _with_overlap(docs, row_struct(), benchmark, window, block_bytes)
    return overlap_df.filter(F.size("matches") == 0).select("row.*")


def _find_longest_per_suffix(batches: Batches, block: Broadcast) -> Batches:
    item_ids, items = block.value
    best_lengths = np.zeros(len(items.tokens), np.int64)
    for chunk in iter_text_chunks(batches):
        shard = _TokenizedTexts.of(chunk["text"], items.vocabulary)
        suffixes = build_suffix_array(shard.tokens)
        match_lengths, positions = np.zeros((2, len(items.tokens)), np.int64)
        for length, queries, low, _ in _search_suffix_ranges(items, shard, suffixes):
            match_lengths[queries], positions[queries] = length, suffixes[low]
        improved = np.flatnonzero(match_lengths > best_lengths)
        best_lengths[improved] = match_lengths[improved]
        item_rows, item_starts = items.locate(improved)
        rows, starts = shard.locate(positions[improved])
        yield pa.record_batch(
            {
                "item_id": item_ids.take(item_rows),
                "item_start": item_starts,
                "length": match_lengths[improved],
                "doc_id": chunk["doc_id"].take(rows),
                "start": starts,
            }
        )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = 8 << 20
) -> DataFrame:
    """Find the longest exact corpus match for each suffix of each item, with no minimum length.

    Returns ``item_id``, ``item_start``, ``length``, and the ``doc_id`` and ``start`` of one such
    match. Suffixes whose first word appears in no document are omitted. Useful for choosing a
    window size.
    """
    texts = docs.select(doc_id(), text_bytes())
    schema = "item_id string, item_start long, length long, doc_id long, start long"
    best_match = F.max(F.struct("length", "doc_id", "start")).alias("best")
    workspace = Workspace(docs.sparkSession, "overlap")
    result = None
    for block in _broadcast_item_blocks(benchmark, block_bytes):
        matches = map_batches(texts, _find_longest_per_suffix, schema, block=block)
        grouped = (matches if result is None else matches.union(result)).groupBy(
            "item_id", "item_start"
        )
        result = workspace.store(
            grouped.agg(best_match).select("item_id", "item_start", "best.*")
        )
    return result


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark, using a 10-word window."""
    return find_overlap(
        load_documents(spark, data_dir), load_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
    )
