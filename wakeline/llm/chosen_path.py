"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is embedded as a MinHash signature. Every tree node samples a few signature positions and
routes its sets to one child per token value at those positions. Two sets match at a position with
probability equal to their Jaccard similarity. With 1 / threshold positions per node, a pair at the
threshold is expected to share one node per level, while dissimilar pairs are quickly separated.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_offsets,
    mix64,
    unpack,
)
from wakeline.llm.components import label_local_components
from wakeline.llm.salting import salted_join
from wakeline.llm.tasks import Batches, map_batches
from wakeline.llm.workspace import Workspace

N_TOKENS = 128
# Maximum probability that the signature comparison rejects a pair at the threshold.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6
# Number of tokens whose least significant bits are used to estimate a node's mean similarity.
_DENSITY_BITS = 32


def compute_minhash_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``N_TOKENS`` 16-bit MinHash tokens per set of 64-bit hashes (zeros for empty sets)."""
    signatures = np.zeros((len(offsets) - 1, N_TOKENS), np.uint16)
    non_empty = np.flatnonzero(np.diff(offsets))
    values = (elements >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, N_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for position, multiplier in enumerate(multipliers):
        signatures[non_empty, position] = np.minimum.reduceat(
            values * multiplier, offsets[non_empty]
        )
    return signatures


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of independent trees, sized to reach ``recall`` for pairs at ``threshold``.

    The recall target applies to a pair that descends all ``rounds * levels_per_round`` levels. Most
    pairs are more similar, or reach a small node in the first round, and are missed far less often.
    A node is small if it has at most ``leaf_size`` sets.
    """

    threshold: float
    recall: float = 0.99
    leaf_size: int = 128
    levels_per_round: int = 4
    rounds: int = 3

    def __post_init__(self):
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1 - 2 * _SKETCH_FALSE_NEGATIVE_RATE
        ):
            raise ValueError(
                "the threshold must lie from 0.5 to 1, and the recall below 0.99999"
            )

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial distribution of the number of matching tokens for a pair at the threshold."""
        p, n = self.threshold, N_TOKENS
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching tokens for a pair to qualify for exact comparison."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances), _SKETCH_FALSE_NEGATIVE_RATE
            )
        )

    @cached_property
    def n_trees(self) -> int:
        depth = self.rounds * self.levels_per_round
        return next(n for n in count(1) if self.chance_to_find(n, depth) >= self.recall)

    def chance_to_find(self, n_trees: int, depth: int) -> float:
        """Return the probability that a pair at the threshold becomes a candidate.

        The pair must share a node at ``depth`` and pass the signature comparison.
        """
        p_extra, base_positions = math.modf(1 / self.threshold)
        agreement = np.arange(N_TOKENS + 1) / N_TOKENS
        p_collision = 1.0
        for _ in range(depth):
            p_per_position = agreement * p_collision
            p_collision = 1 - (1 - p_per_position) ** base_positions * (
                1 - p_extra * p_per_position
            )
        p_found = self._agreement_chances * (1 - (1 - p_collision) ** n_trees)
        return float(p_found[self.min_agreement :].sum())


def _descend(batches: Batches, forest: ChosenPathForest) -> Batches:
    """Route each set from its ``nodes`` down one round of levels. A node id is its path's hash."""
    p_extra, base_positions = math.modf(1 / forest.threshold)
    for batch in batches:
        signatures = unpack(batch["signature"], np.uint16)[0].reshape(-1, N_TOKENS)
        rows = row_indices(batch["nodes"].value_lengths().to_numpy())
        nodes = mix64(batch["nodes"].flatten().to_numpy().view(np.uint64))
        for _ in range(forest.levels_per_round):
            n_positions = int(base_positions) + (nodes / 2.0**64 < p_extra)
            branch_ids = concat_ranges(np.ones_like(n_positions), n_positions).view(
                np.uint64
            )
            rows = np.repeat(rows, n_positions)
            branch_hashes = mix64(np.repeat(nodes, n_positions) + branch_ids)
            nodes = mix64(branch_hashes + signatures[rows, branch_hashes % N_TOKENS])
        yield pa.record_batch(
            {"node": nodes.view(np.int64), "set_id": batch["set_id"].take(rows)}
        )


def _compare_signatures(batches: Batches, min_agreement: int) -> Batches:
    """Compare the ``members`` of each small node pairwise and emit the groups of similar sets."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        set_ids, packed_signatures = batch["members"].flatten().flatten()
        signatures = unpack(packed_signatures, np.uint16)[0].reshape(-1, N_TOKENS)
        node_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
        rows = labels = np.arange(len(signatures))
        for shift in range(1, sizes.max(initial=0)):
            rows = rows[rows + shift < node_ends[rows]]
            unmerged = rows[labels[rows] != labels[rows + shift]]
            agreement = (signatures[unmerged] == signatures[unmerged + shift]).sum(
                axis=1, dtype=np.uint8
            )
            if (similar := unmerged[agreement >= min_agreement]).size:
                roots = label_local_components(
                    len(signatures), labels[similar], labels[similar + shift]
                )
                labels = roots[labels]
        grouped_rows = np.flatnonzero(np.bincount(labels)[labels] > 1)
        grouped_rows = grouped_rows[np.argsort(labels[grouped_rows], kind="stable")]
        yield pa.record_batch(
            {
                "set_ids": to_list_array(
                    set_ids.take(grouped_rows), run_offsets(labels[grouped_rows])
                )
            }
        )


def _flag_dense_nodes(
    members: DataFrame, forest: ChosenPathForest, workspace: Workspace
) -> DataFrame:
    """Flag nodes whose sets are so similar that further branching would only replicate them."""
    low_bytes = (
        F.substring("signature", 2 * position + 1, 1)
        for position in range(_DENSITY_BITS)
    )
    bits = (F.conv(F.hex(byte), 16, 10).cast("int") % 2 for byte in low_bytes)
    mean_similarity = sum((2 * F.avg(bit) - 1) ** 2 for bit in bits) / _DENSITY_BITS
    is_dense = (mean_similarity >= forest.threshold**2).alias("is_dense")
    return salted_join(
        members, members.groupBy("node").agg(is_dense), ["node"], workspace
    )


def find_candidate_groups(
    sets: DataFrame, forest: ChosenPathForest, workspace: Workspace
) -> DataFrame:
    """Return (``group``, ``set_id``) rows that group ``sets`` with a similar ``signature``.

    A node stops branching when it is small, dense or at the maximum depth. Small nodes are compared
    pairwise by signature. The others can be arbitrarily large and are emitted directly as groups.
    """
    sets = sets.select("set_id", "signature")
    roots = F.sequence(F.lit(1), F.lit(forest.n_trees)).cast("array<long>")
    frontier = sets.withColumn("nodes", roots)
    small_nodes = []
    large_groups = []
    for rounds_left in reversed(range(forest.rounds)):
        assignments = workspace.store(
            map_batches(frontier, _descend, "node long, set_id long", forest=forest)
        )
        node_sizes = assignments.groupBy("node").count().filter(F.col("count") > 1)
        is_large = F.col("count") > forest.leaf_size
        members, n_large = workspace.store_measuring(
            salted_join(assignments, node_sizes, ["node"], workspace).join(
                sets, "set_id"
            ),
            F.count_if(is_large),
        )
        workspace.discard(assignments)
        small_nodes.append(members.filter(~is_large))
        if not n_large:
            break
        is_terminal = F.col("is_dense") | F.lit(not rounds_left)
        flagged, n_branching = workspace.store_measuring(
            _flag_dense_nodes(members.filter(is_large), forest, workspace),
            F.count_if(~is_terminal),
        )
        large_groups.append(
            flagged.filter(is_terminal).select(F.col("node").alias("group"), "set_id")
        )
        if not n_branching:
            break
        frontier = flagged.filter(~is_terminal).select(
            *sets.columns, F.array("node").alias("nodes")
        )

    leaves = reduce(DataFrame.unionByName, small_nodes).groupBy("node")
    leaves = leaves.agg(F.collect_list(F.struct(*sets.columns)).alias("members"))
    leaf_groups = (
        map_batches(
            leaves,
            _compare_signatures,
            "set_ids array<long>",
            min_agreement=forest.min_agreement,
        )
        .select(F.sort_array("set_ids").alias("set_ids"))
        .distinct()
        .select(
            F.xxhash64("set_ids").alias("group"), F.explode("set_ids").alias("set_id")
        )
    )
    return reduce(DataFrame.unionByName, large_groups, leaf_groups)
