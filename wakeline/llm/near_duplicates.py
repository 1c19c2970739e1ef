"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Identical shingle sets are deduplicated, so any number of copies costs the same as one.
2. Chosen-path trees over MinHash signatures generate candidate groups (``chosen_path``).
3. Within each group, edges are verified on the full sets. Tasks emit only a spanning forest.

A group too large for one task is split into blocks. Comparing within blocks already connects most
of a near-duplicate cluster. Only the unmatched sets, those outside the group's largest component,
are then compared with the other blocks. No edge that could change a component is skipped.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    pack,
    run_offsets,
    iter_text_chunks,
    unpack,
)
from wakeline.llm.chosen_path import (
    N_TOKENS,
    ChosenPathForest,
    find_candidate_groups,
    compute_minhash_signatures,
)
from wakeline.llm.components import (
    connected_components,
    relabel,
    label_local_components,
)
from wakeline.llm.corpus import (
    ROW_KEY_SCHEMA,
    load_documents,
    row_key,
    text_bytes,
    row_struct,
)
from wakeline.llm.salting import salted_join
from wakeline.llm.tasks import Batches, map_batches
from wakeline.llm.words import ngram_hashes, split_words
from wakeline.llm.workspace import Workspace

# Each set takes one slot in a block, plus one more per this many shingles.
_SHINGLES_PER_SLOT = 1000
_COLUMNS_PER_CHUNK = 4096


def _compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
    words = split_words(texts, lower=True)
    rows = row_indices(words.counts)
    first_complete = words.offsets[:-1] + np.minimum(words.counts, size) - 1
    is_complete = np.arange(len(rows)) >= first_complete[rows]
    shingles = ngram_hashes(words.hashes(), words.offsets, size)[is_complete]
    rows = rows[is_complete]
    for start, stop in pairwise(run_offsets(rows).tolist()):
        shingles[start:stop].sort()
    distinct = run_offsets(rows, shingles)[:-1]
    return shingles[distinct], np.searchsorted(
        rows[distinct], np.arange(len(texts) + 1)
    )


def _compute_sketches(batches: Batches, size: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        shingles, offsets = _compute_shingle_sets(chunk["text"], size)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        signatures = compute_minhash_signatures(shingles, offsets).ravel()
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
                "signature": pack(signatures, N_TOKENS * np.arange(len(offsets))),
            }
        )


def _emit_shingle_sets(batches: Batches, size: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        shingles = pack(*_compute_shingle_sets(chunk["text"], size))
        yield pa.record_batch({"set_id": chunk["set_id"], "shingles": shingles})


def _iter_incidence_chunks(
    shingles: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column chunks of the set-by-shingle incidence matrix, for shared shingles only."""
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    rows = row_indices(sizes)[order[np.repeat(counts > 1, counts)]]
    columns = row_indices(counts[counts > 1])
    for start, stop in pairwise(run_offsets(columns // _COLUMNS_PER_CHUNK)):
        chunk = np.zeros(
            (len(sizes), columns[stop - 1] - columns[start] + 1), np.float32
        )
        chunk[rows[start:stop], columns[start:stop] - columns[start]] = 1
        yield chunk


def _verify_candidates(batches: Batches, threshold: Fraction) -> Batches:
    """Compare each tile's probes with all of its ``members`` and yield spanning forest edges."""
    for batch in batches:
        labels, is_probe, sets = batch["members"].flatten().flatten()
        labels = labels.to_numpy()
        is_probe = is_probe.to_numpy(zero_copy_only=False)
        roots = np.arange(len(labels))
        for start, stop in pairwise(
            lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        ):
            shingles, offsets = unpack(sets[start:stop], np.uint64)
            sizes = np.diff(offsets)
            probes = np.flatnonzero(is_probe[start:stop])
            intersection = np.zeros((len(probes), len(sizes)), np.int64)
            for chunk in _iter_incidence_chunks(shingles, sizes):
                intersection += (chunk[probes] @ chunk.T).astype(np.int64)
            union = sizes[probes, None] + sizes - intersection
            left, right = np.nonzero(
                intersection * threshold.denominator >= union * threshold.numerator
            )
            roots[start:stop] = start + label_local_components(
                len(sizes), probes[left], right
            )
        yield pa.record_batch({"src": labels, "dst": labels[roots]}).filter(
            labels != labels[roots]
        )


def _find_edges_in_tiles(
    tiles: DataFrame, full_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return verified edges for ``tiles`` rows of ``tile``, ``set_id``, ``label``, ``is_probe``."""
    members = F.collect_list(F.struct("label", "is_probe", "shingles")).alias("members")
    grouped = (
        tiles.join(full_sets, "set_id").repartition("tile").groupBy("tile").agg(members)
    )
    return map_batches(
        grouped,
        _verify_candidates,
        "src long, dst long",
        threshold=Fraction(str(threshold)),
    )


def _assign_block(n_blocks_col: str, *salt: str) -> Column:
    return F.pmod(F.xxhash64("group", "set_id", *salt), F.col(n_blocks_col))


def _build_unmatched_tiles(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair each block of a group's unmatched sets with each block of the whole group."""
    members = workspace.store(members)
    component_sizes = members.groupBy("group", "label").agg(F.sum("fill").alias("fill"))
    groups = component_sizes.groupBy("group").agg(
        F.max_by("label", F.struct("fill", "label")).alias("largest"),
        F.ceil(F.sum("fill") - F.max("fill")).alias("n_stray_blocks"),
    )
    members = members.join(
        workspace.store(groups.filter(F.col("n_stray_blocks") > 0)), "group"
    )

    def explode_blocks(n_blocks_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n_blocks_col) - 1))

    def assign_tiles(
        df: DataFrame, unmatched_block: Column, block: Column, is_probe: bool
    ) -> DataFrame:
        df = df.withColumn("stray_block", unmatched_block).withColumn("block", block)
        tile = F.struct("group", "stray_block", "block").alias("tile")
        return df.select(tile, "set_id", "label", F.lit(is_probe).alias("is_probe"))

    unmatched = members.filter(F.col("label") != F.col("largest"))
    probes = assign_tiles(
        unmatched, _assign_block("n_stray_blocks"), explode_blocks("n_blocks"), True
    )
    return probes.union(
        assign_tiles(
            members, explode_blocks("n_stray_blocks"), _assign_block("n_blocks"), False
        )
    )


def _merge_overlapping_groups(candidates: DataFrame, workspace: Workspace) -> DataFrame:
    """Merge overlapping candidate groups wherever that shuffles fewer sets.

    A near-duplicate cluster appears in every tree and is cheapest to compare once. A long chain of
    barely overlapping groups stays unmerged: as one group, every block pair might need comparing.
    """

    def worst_case_cost(groups: DataFrame, sign: int) -> DataFrame:
        cost = sign * F.ceil(F.sum("fill")) * F.sum("fill")
        return groups.groupBy("family", "group").agg(cost.alias("cost"))

    memberships = candidates.select("group", "set_id").toDF("src", "dst")
    components = connected_components(memberships, workspace).toDF("set_id", "family")
    unmerged = workspace.store(candidates.join(components, "set_id"))
    merged = unmerged.withColumn("group", F.col("family")).distinct()
    costs = (
        worst_case_cost(merged, 1)
        .union(worst_case_cost(unmerged, -1))
        .groupBy("family")
    )
    chains = workspace.store(
        costs.agg(F.sum("cost").alias("extra")).filter("extra > 0")
    )
    return merged.join(chains, "family", "anti").unionByName(
        unmerged.join(chains, "family", "semi")
    )


def _cluster_similar_sets(
    texts: DataFrame,
    sets: DataFrame,
    size: int,
    forest: ChosenPathForest,
    block_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``component`` of each set (``node``) that is similar to another set."""
    block_fraction = (1 + F.col("n_shingles") / _SHINGLES_PER_SLOT) / block_size
    raw_candidates = find_candidate_groups(sets, forest, workspace)
    raw_candidates = workspace.store(
        raw_candidates.join(
            sets.select("set_id", "key", block_fraction.alias("fill")), "set_id"
        )
    )
    candidates = workspace.store(_merge_overlapping_groups(raw_candidates, workspace))

    # Candidates grow with the corpus, so use a shuffle hash join, which also avoids sorting texts.
    keys = candidates.select("key", "set_id").distinct().hint("shuffle_hash")
    candidate_texts = texts.join(keys, "key").dropDuplicates(["key"])
    shingled = map_batches(
        candidate_texts, _emit_shingle_sets, "set_id long, shingles binary", size=size
    )
    full_sets = workspace.store(shingled)
    is_split = F.col("n_blocks") > 1
    groups, n_split = workspace.store_measuring(
        candidates.groupBy("group").agg(F.ceil(F.sum("fill")).alias("n_blocks")),
        F.count_if(is_split),
    )
    members = candidates.drop("key").withColumn("label", F.col("set_id"))
    sized_members = salted_join(members, groups, ["group"], workspace)

    # Partition large groups twice with different salts, so each pass connects the other's blocks.
    salted = sized_members.withColumn(
        "deal", F.explode(F.sequence(F.lit(0), is_split.cast("int")))
    )
    tile = F.struct("group", "deal", _assign_block("n_blocks", "deal"))
    blocks = salted.withColumns({"tile": tile, "is_probe": F.lit(True)})
    components = connected_components(
        _find_edges_in_tiles(blocks, full_sets, forest.threshold), workspace
    )
    if not n_split:
        return components
    tiles = _build_unmatched_tiles(
        relabel(sized_members.filter(is_split), "label", components), workspace
    )
    edges = _find_edges_in_tiles(tiles, full_sets, forest.threshold)
    return connected_components(edges.union(components), workspace)


def _with_group_leaders(
    docs: DataFrame, size: int, forest: ChosenPathForest, block_size: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader`` (the smallest key in its group)."""

    def min_key(key_col: str) -> Column:
        return F.min(F.struct(F.col(f"{key_col}.doc_id").isNull(), key_col))[key_col]

    workspace = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(row_key(), text_bytes())
    sketch_schema = (
        f"key {ROW_KEY_SCHEMA}, n_shingles long, digest binary, signature binary"
    )
    sketches = workspace.store(
        map_batches(texts, _compute_sketches, sketch_schema, size=size)
    )
    sets = workspace.store(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(min_key("key").alias("key"), F.first("signature").alias("signature"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    components = _cluster_similar_sets(texts, sets, size, forest, block_size, workspace)
    labeled = workspace.store(
        relabel(sets.select("digest", "key", "set_id"), "set_id", components)
    )
    leaders = workspace.store(
        labeled.groupBy("set_id").agg(min_key("key").alias("leader"))
    )
    leader_by_digest = salted_join(labeled, leaders, ["set_id"], workspace).select(
        "digest", "leader"
    )
    return salted_join(
        sketches.drop("signature"), leader_by_digest, ["digest"], workspace, "left"
    ).select("key", "n_shingles", F.coalesce("leader", "key").alias("leader"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    forest: ChosenPathForest = ChosenPathForest(0.8),
    block_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A document's shingles are its
    distinct n-grams of ``shingle_size`` words; a shorter text forms a single shingle. Documents are
    linked if the Jaccard similarity of their shingle sets is at least ``forest.threshold``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it
    equals the row's own id.

    Null texts and texts without words are never linked. Null ids sort last, so ``component_id`` is
    null only if every id in the group is null. Rows that share an id are compared by their own
    texts, duplicate rows get identical results, and other columns are ignored. ``block_size``
    limits how many sets one task compares and does not affect the result.
    """
    return _with_group_leaders(docs, shingle_size, forest, block_size).select(
        "key.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    forest: ChosenPathForest = ChosenPathForest(0.8),
    block_size: int = 1024,
) -> DataFrame:
    """Return exactly one unmodified row per group found by ``group_near_duplicates``.

    The row with the smallest id is kept. Ties are broken by content hash.
    """
    leaders = _with_group_leaders(docs, shingle_size, forest, block_size).filter(
        "key = leader"
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        docs.select(row_key(), row_struct())
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .join(leaders.select("key").distinct(), "key", "semi")
        .select("row.*")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(load_documents(spark, data_dir), shingle_size=2)
