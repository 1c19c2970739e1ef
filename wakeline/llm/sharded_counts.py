"""Compute corpus-wide key counts and return them to each block that contains those keys.

Each block sends its distinct keys and their counts to the shards that own them, one packed row per
shard. Each shard responds with the global totals in the same order.

A key present in every block would send its shard one row per block, so large numbers of blocks are
hashed into regions for tree aggregation. A region sums its blocks' counts, requests the totals as
if it were a single block, and forwards them back. This limits each task to about ``fan_in`` rows
and keeps the packed rows large.
"""

from dataclasses import dataclass, replace
from itertools import count
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import pack, run_offsets, unpack
from wakeline.llm.workspace import Workspace

REQUEST_SCHEMA = "shard long, block long, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard long, block long, totals binary, n_distinct long"


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Return the pair of totals for each key of one block, in ascending key order."""
    packed = responses.sort_by("shard")["totals"].combine_chunks()
    return unpack(packed, np.float32)[0].reshape(-1, 2)


@dataclass(frozen=True)
class HashShards:
    """Layout of ``n_shards`` 64-bit hash ranges per region; ``n_regions`` is a power of ``fan_in``."""

    n_shards: int
    n_regions: int
    fan_in: int
    count_type: type = np.uint32

    @classmethod
    def plan(cls, n_blocks: int, n_tasks: int, max_fan_in: int) -> Self:
        """Plan the shallowest aggregation tree, with at least ``n_tasks`` shards per level."""
        if max_fan_in < 2:
            raise ValueError("a shard must be able to add up two blocks")
        n_levels = next(n for n in count(1) if max_fan_in**n >= n_blocks)
        fan_in = max(2, ceil(n_blocks ** (1 / n_levels)))
        n_regions = fan_in ** (n_levels - 1)
        return cls(ceil(n_tasks / n_regions), n_regions, fan_in)

    def requests(
        self, block: pa.Scalar, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build ``REQUEST_SCHEMA`` rows from a block's ascending ``keys``, with two ``counts`` each."""
        shards = (keys >> 32) * np.uint64(self.n_shards) >> 32
        offsets = run_offsets(shards)
        return pa.record_batch(
            {
                "shard": shards[offsets[:-1]].astype(np.int64),
                "block": pa.repeat(block, len(offsets) - 1),
                "keys": pack(keys, offsets),
                "counts": pack(counts.astype(self.count_type).ravel(), 2 * offsets),
            }
        )

    def answers(
        self, requests: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, int]:
        """Return one materialized row of ``totals`` per request, and the number of distinct keys."""
        n_distinct = F.sum("n_distinct")
        if self.n_regions == 1:
            responses = requests.groupBy("shard").applyInArrow(
                lambda group: self._answer(group), _RESPONSE_SCHEMA
            )
            return workspace.store_measuring(responses, n_distinct)

        parent = replace(
            self,
            n_shards=self.n_shards * self.fan_in,
            n_regions=self.n_regions // self.fan_in,
            count_type=np.uint64,
        )

        def build_parent_requests(group: pa.Table) -> pa.Table:
            keys, counts, *_ = self._add_up(group)
            return pa.table(parent.requests(group["region"][0], keys, counts))

        region = F.pmod(F.xxhash64("block"), F.lit(self.n_regions))
        requests = workspace.store(requests.withColumn("region", region))
        shards = requests.groupBy("region", "shard")
        parent_responses, _ = parent.answers(
            shards.applyInArrow(build_parent_requests, REQUEST_SCHEMA), workspace
        )
        source_shard = F.expr(f"shard div {self.fan_in}")
        cogrouped = shards.cogroup(
            parent_responses.withColumn("sender", source_shard).groupBy(
                "block", "sender"
            )
        )
        responses = cogrouped.applyInArrow(
            lambda group, totals: self._answer(group, totals), _RESPONSE_SCHEMA
        )
        result = workspace.store_measuring(responses, n_distinct)
        workspace.discard(requests, parent_responses)
        return result

    def _add_up(self, requests: pa.Table) -> tuple[np.ndarray, ...]:
        """Sum counts by key; return the distinct keys, sums, inverse indices and request offsets."""
        keys, offsets = unpack(requests["keys"].combine_chunks(), np.uint64)
        counts = unpack(requests["counts"].combine_chunks(), self.count_type)[
            0
        ].reshape(-1, 2)
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        sums = np.column_stack([np.bincount(inverse, column) for column in counts.T])
        return distinct_keys, sums, inverse, offsets

    def _answer(
        self, requests: pa.Table, parent_responses: pa.Table | None = None
    ) -> pa.Table:
        """Build responses from the totals in ``parent_responses``, or from local sums at the root."""
        keys, totals, inverse, offsets = self._add_up(requests)
        n_distinct = len(keys)
        if parent_responses is not None:
            totals = unpack_totals(parent_responses)
            n_distinct = parent_responses["n_distinct"].to_numpy().sum()
        return pa.table(
            {
                "shard": requests["shard"],
                "block": requests["block"],
                "totals": pack(totals.astype(np.float32)[inverse].ravel(), 2 * offsets),
                "n_distinct": n_distinct * (np.arange(len(requests)) == 0),
            }
        )
