"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A *window* is a substring of ``min_length`` bytes. It is repeated if its suffix shares a prefix of
that length with an adjacent entry in the suffix array. A corpus-wide suffix array would be too
large, so the corpus is partitioned into small collections that co-locate identical windows:

1. A window's *anchor* is its minimizer, the shorter substring with the smallest hash. Consecutive
   windows with the same anchor form a *segment*. Identical windows have identical anchors, so only
   segments whose anchor occurs more than once are extracted from the text.
2. Identical segments are counted rather than indexed again. An anchor with too many distinct
   segments is split using progressively longer anchors, up to the whole window.
3. The segments of each anchor are indexed together, column by column (``bwt``).
4. The repeated windows are joined back to the documents, and their bytes are removed.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    CHUNK_BYTES,
    to_list_array,
    lengths_to_offsets,
    row_indices,
    pack,
    chunk_slices,
    concat_ranges,
    run_offsets,
    iter_text_chunks,
    unpack,
)
from wakeline.llm.bwt import StringCollection, build_transforms
from wakeline.llm.corpus import ROW_KEY_SCHEMA, load_documents, row_key, text_bytes
from wakeline.llm.salting import salted_join
from wakeline.llm.tasks import Batches, map_batches
from wakeline.llm.workspace import Workspace

# Indexing takes one pass per column, so cap the long segments that periodic text produces.
_MAX_SEGMENT_WINDOWS = 240
# These two limits keep each step's arrays within the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
_COLLECTION_BYTES = 256 << 10

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_SCHEMA = (
    f"key {ROW_KEY_SCHEMA}, start int, length int, anchor long, recurs boolean"
)


def _find_window_anchors(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the anchor hashes."""
    hashes = (data + np.uint64(1)) * _ODD_MULTIPLIER
    width = 1
    while width < anchor:
        step = min(width, anchor - width)
        left = hashes[:-step]
        hashes = (left ^ (left >> 29)) * _ODD_MULTIPLIER + hashes[step:]
        width = width + step

    position_mask = np.uint64((1 << (_HASH_BATCH_SIZE + window).bit_length()) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width, n_candidates = 1, window - anchor + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    change_points = run_offsets(minimizers)[:-1]
    return change_points, hashes[minimizers[change_points] & position_mask].view(
        np.int64
    )


def _find_segments(
    batches: Batches, window: int, anchor: int, with_text: bool
) -> Batches:
    """Split each ``text``, located at offset ``start`` of document ``key``, into segments.

    ``recurs`` is true if the anchor may occur more than once within the segment itself.
    """
    # Fewer candidate anchors per window produce more segments per byte, so scale the chunk size.
    for chunk in iter_text_chunks(
        batches, CHUNK_BYTES * min(window - anchor + 1, 32) // 32
    ):
        data, offsets = unpack(chunk["text"])
        change_points, hashes = [], []
        for block_start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
            block = data[block_start : block_start + _HASH_BATCH_SIZE + window - 1]
            block_change_points, block_hashes = _find_window_anchors(
                block, window, anchor
            )
            change_points.append(block_start + block_change_points)
            hashes.append(block_hashes)
        change_points = np.concatenate(change_points)
        hashes = np.concatenate(hashes)

        # Exclude windows that cross a text boundary.
        stops = offsets[1:] - window + 1
        splits = np.sort(np.concatenate([change_points, offsets[:-1], stops]))
        text_indices = np.searchsorted(offsets[:-1], splits[:-1], "right") - 1
        valid = np.flatnonzero(
            (splits[:-1] < stops[text_indices]) & (splits[:-1] < splits[1:])
        )
        anchors = hashes[np.searchsorted(change_points, splits[valid], "right") - 1]
        runs = run_offsets(text_indices[valid], anchors)
        run_starts = splits[valid[runs[:-1]]]
        run_stops = splits[valid[runs[1:] - 1] + 1]

        n_segments = -((run_starts - run_stops) // _MAX_SEGMENT_WINDOWS)
        run_ids = row_indices(n_segments)
        starts = run_starts[run_ids] + _MAX_SEGMENT_WINDOWS * concat_ranges(
            0 * n_segments, n_segments
        )
        lengths = (
            np.minimum(run_stops[run_ids] - starts, _MAX_SEGMENT_WINDOWS) + window - 1
        )
        rows = text_indices[valid[runs[run_ids]]]
        segments = {
            "key": chunk["key"].take(rows),
            "start": (chunk["start"].to_numpy()[rows] + starts - offsets[rows]).astype(
                np.int32
            ),
            "length": lengths.astype(np.int32),
            "anchor": anchors[runs[run_ids]],
            "recurs": np.diff(runs)[run_ids] > 1,
        }
        if not with_text:
            yield pa.record_batch(segments)
            continue
        for part in chunk_slices(lengths_to_offsets(lengths), CHUNK_BYTES):
            text = pack(
                data[concat_ranges(starts[part], lengths[part])],
                lengths_to_offsets(lengths[part]),
            )
            yield pa.record_batch(segments)[part].append_column("text", text)


def _find_shared_segments(
    texts: DataFrame, window: int, anchor: int, workspace: Workspace
) -> DataFrame:
    """Return the segments, with their ``text``, whose anchor occurs more than once in the corpus."""
    texts = texts.filter(F.length("text") >= window)
    settings = {"window": window, "anchor": anchor, "with_text": False}
    locations = workspace.store(
        map_batches(
            texts.withColumn("start", F.lit(0)),
            _find_segments,
            _SEGMENT_SCHEMA,
            **settings,
        )
    )
    anchors = locations.groupBy("anchor").agg(
        ((F.count("*") > 1) | F.max("recurs")).alias("shared")
    )
    shared_locations = workspace.store(
        salted_join(locations, anchors.filter("shared"), ["anchor"], workspace, "semi")
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("start", "length", "anchor", "recurs")).alias(
                "places"
            )
        )
    )
    workspace.discard(locations)
    segments = workspace.store(
        texts.join(shared_locations, "key")
        .select("key", "text", F.inline(F.sort_array("places")))
        .withColumn("text", F.substring("text", F.col("start") + 1, F.col("length")))
    )
    workspace.discard(shared_locations)
    return segments


def _index_groups(batches: Batches, window: int, folder_uri: str) -> Batches:
    """Index each anchor's ``segments`` and yield the byte ranges covered by repeated windows."""
    for batch in batches:
        group_sizes = batch["segments"].value_lengths().to_numpy()
        anchors, group_offsets = batch["anchor"].take(
            row_indices(group_sizes)
        ), lengths_to_offsets(group_sizes)
        digests, strings = batch["segments"].flatten().flatten()
        group_slices = chunk_slices(
            unpack(strings)[1][group_offsets], _COLLECTION_BYTES
        )
        parts = [
            slice(group_offsets[s.start], group_offsets[s.stop]) for s in group_slices
        ]
        parts_per_chunk = CHUNK_BYTES // _COLLECTION_BYTES
        for chunk_parts in (
            parts[i : i + parts_per_chunk]
            for i in range(0, len(parts), parts_per_chunk)
        ):
            collections = [
                StringCollection(strings[part], window) for part in chunk_parts
            ]
            transforms = build_transforms(collections, folder_uri)
            for (bwt, lcp), collection, part in zip(
                transforms, collections, chunk_parts, strict=True
            ):
                is_repeated = (lcp == window) | np.append(lcp[1:] == window, False)
                window_mask = is_repeated[
                    collection.suffix_rows(bwt, collection.width - window + 1)
                ]
                rows, edges = np.nonzero(
                    np.diff(window_mask, axis=1, prepend=False, append=False)
                )
                yield pa.record_batch(
                    {
                        "anchor": anchors[part].take(rows[::2]),
                        "digest": digests[part].take(rows[::2]),
                        "first": edges[::2].astype(np.int32),
                        "stop": (edges[1::2] + window - 1).astype(np.int32),
                    }
                )


def _find_repeated_spans(
    segments: DataFrame, window: int, max_group: int | None, workspace: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """Return the repeated spans in ``segments``, and the segments of oversized groups, if any."""
    digest = F.xxhash64("text").alias("digest")
    distinct_segments = workspace.store(
        segments.groupBy("anchor", "text")
        .agg((F.count("*") > 1).alias("copied"), F.max("recurs").alias("recurs"))
        .select("*", digest, F.length("text").alias("stop"))
    )
    groups, n_oversized = workspace.store_measuring(
        distinct_segments.groupBy("anchor")
        .agg(
            (~F.min("copied") & ((F.count("*") > 1) | F.max("recurs"))).alias(
                "undecided"
            ),
            (F.count("*") > max_group if max_group else F.lit(False)).alias("crowded"),
        )
        .filter("undecided"),
        F.count_if("crowded"),
    )
    candidates = salted_join(
        distinct_segments.select("anchor", "text"), groups, ["anchor"], workspace
    )
    indexed_spans = map_batches(
        candidates.filter(~F.col("crowded"))
        .groupBy("anchor")
        .agg(F.collect_list(F.struct(digest, "text")).alias("segments")),
        _index_groups,
        "anchor long, digest long, first int, stop int",
        window=window,
        folder_uri=workspace.folder.uri(),
    )
    duplicates = distinct_segments.filter("copied").select(
        "anchor", "digest", F.lit(0).alias("first"), "stop"
    )

    # Join each location to its repeated spans. Only oversized groups have their text shuffled again.
    oversized = candidates.filter("crowded").select("anchor", digest, "text")
    results = indexed_spans.unionByName(duplicates).unionByName(
        oversized, allowMissingColumns=True
    )
    locations = segments.select("key", "start", "anchor", digest)
    start = F.col("start")
    is_unresolved = F.col("text").isNotNull()
    span = F.struct(
        (start + F.col("first")).alias("start"), (start + F.col("stop")).alias("end")
    )
    joined = salted_join(locations, results, ["anchor", "digest"], workspace)
    doc_results = workspace.store(
        joined.select("key", span.alias("span"), "start", "text")
    )
    workspace.discard(distinct_segments)
    spans = doc_results.filter(~is_unresolved).select("key", "span")
    return spans, (
        doc_results.filter(is_unresolved).drop("span") if n_oversized else None
    )


def _remove_spans(batches: Batches) -> Batches:
    """Merge each text's sorted ``spans`` where they overlap or are adjacent, then remove them."""
    for chunk in iter_text_chunks(batches):
        data, offsets = unpack(chunk["text"])
        rows = row_indices(chunk["spans"].value_lengths().fill_null(0).to_numpy())
        starts, ends = (
            offsets[rows] + bound.to_numpy()
            for bound in chunk["spans"].flatten().flatten()
        )
        ends = np.maximum.accumulate(ends)
        runs = run_offsets(rows, np.cumsum(starts > np.roll(ends, 1)))
        rows, starts, ends = rows[runs[:-1]], starts[runs[:-1]], ends[runs[1:] - 1]

        interval_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(
            np.arange(len(interval_lengths)) % 2 == 0, interval_lengths
        )
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        spans = [starts - offsets[rows], ends - offsets[rows]]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(
                    pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
                ),
                "kept": pack(
                    data[keep_mask],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def remove_repeats(
    docs: DataFrame, min_length: int = 200, max_group: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (byte
    offsets, end exclusive) and the ``kept`` bytes. A span boundary may split a UTF-8 character.

    All occurrences are removed, including the first, so no tie-breaking is needed. Occurrences may
    overlap or be in the same document, but never cross a document boundary. Null, empty and shorter
    texts have nothing removed. Duplicate rows count as repeats, ids may be null or duplicated, and
    other columns are ignored. ``max_group`` limits the number of segments indexed per anchor and
    defaults to what fits in one collection. It does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    workspace = Workspace(docs.sparkSession, "repeats")
    texts = docs.select(row_key(), text_bytes())
    anchor_lengths = sorted(
        {max(1, min_length * percent // 100) for percent in (32, 64, 92, 100)}
    )

    span_dfs = []
    segments = _find_shared_segments(
        texts, min_length, anchor_lengths.pop(0), workspace
    )
    while segments is not None:
        current_segments = segments
        spans, segments = _find_repeated_spans(
            current_segments,
            min_length,
            max_group if anchor_lengths else None,
            workspace,
        )
        span_dfs.append(spans)
        if segments is not None:
            settings = {
                "window": min_length,
                "anchor": anchor_lengths.pop(0),
                "with_text": True,
            }
            segments = workspace.store(
                map_batches(
                    segments,
                    _find_segments,
                    f"{_SEGMENT_SCHEMA}, text binary",
                    **settings,
                )
            )
        workspace.discard(current_segments)

    spans_by_doc = (
        reduce(DataFrame.unionByName, span_dfs)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )
    return map_batches(
        texts.join(spans_by_doc, "key", "left").select("key.doc_id", "text", "spans"),
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte passages; return per-document stats and a hash of the kept bytes."""
    return remove_repeats(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
