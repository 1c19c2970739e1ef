"""Connected components for graphs with high edge locality, such as document similarity graphs.

Each task computes the components of its own edges, and the graph is then contracted by the result.
Most components fit within one task, so this takes far fewer iterations than merging one neighbour
at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import mix64
from wakeline.llm.tasks import Batches, map_batches
from wakeline.llm.workspace import Workspace


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def _buffer_edges(batches: Batches, n_links: int) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack([batch["src"], batch["dst"]]))
        if sum(map(len, buffer)) >= n_links:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _propose_leaders(batches: Batches, n_links: int, seed: int) -> Batches:
    """Pick local leaders by random priority, so long chains shrink by a constant factor per pass."""
    for edges in _buffer_edges(batches, n_links):
        hashes = mix64(mix64(edges.ravel().view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        priorities, first_idx, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = edges.ravel()[first_idx]
        leaders = label_local_components(
            len(priorities), endpoints[::2], endpoints[1::2]
        )
        yield pa.record_batch(
            {"node": nodes, "lot": priorities[leaders], "leader": nodes[leaders]}
        )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("_to")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("_to", column))
        .drop("_to")
    )


def connected_components(
    edges: DataFrame, workspace: Workspace, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges`` (``src``, ``dst``).

    A component is identified by one of its member nodes. Self-loops are ignored.
    """

    def store_edges(df: DataFrame) -> tuple[DataFrame, int]:
        endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
            "dst"
        )
        return workspace.store_measuring(
            df.filter("src != dst").select(*endpoints), F.count("*")
        )

    contractions = []
    edges, n_edges = store_edges(edges)
    while n_edges or not contractions:
        proposals = map_batches(
            edges.coalesce(n_edges // links_per_task + 1),
            _propose_leaders,
            "node long, lot long, leader long",
            n_links=links_per_task,
            seed=len(contractions),
        )
        leaders = proposals.groupBy("node").agg(
            F.min_by("leader", "lot").alias("component")
        )
        contractions.append(workspace.store(leaders))
        prev_edges = edges
        edges, n_edges = store_edges(
            relabel(
                relabel(edges, "src", contractions[-1]), "dst", contractions[-1]
            ).distinct()
        )
        workspace.discard(prev_edges)

    components = contractions.pop()
    while contractions:
        components = workspace.store(
            relabel(contractions.pop(), "component", components)
        )
    return components.select("node", "component")
