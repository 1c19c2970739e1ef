"""Test sharded counts aggregated across regions against a single in-memory Counter."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from wakeline.llm.arrays import mix64
from wakeline.llm.sharded_counts import HashShards, unpack_totals
from wakeline.llm.tasks import prepare_workers
from wakeline.llm.workspace import Workspace


@pytest.mark.parametrize(("max_fan_in", "n_regions"), [(40, 1), (7, 7), (4, 16)])
def test_each_block_receives_global_totals_for_its_keys(spark, max_fan_in, n_regions):
    rng = np.random.default_rng(0)
    # Every block contains key 0, so its second total needs more than 32 bits.
    random_keys = (np.append(rng.integers(1, 500, size), 0) for size in range(40))
    blocks = [np.unique(mix64(keys.astype(np.uint64))) for keys in random_keys]
    key_counts = Counter(np.concatenate(blocks))

    shards = HashShards.plan(len(blocks), 20, max_fan_in)
    assert shards.n_regions == n_regions
    requests = pa.Table.from_batches(
        shards.requests(pa.scalar(block_id), keys, np.tile([1, 2**31], (len(keys), 1)))
        for block_id, keys in enumerate(blocks)
    )
    prepare_workers(spark)
    responses, n_distinct = shards.answers(
        spark.createDataFrame(requests), Workspace(spark, "test")
    )

    assert n_distinct == len(key_counts)
    responses = responses.toArrow()
    for block_id, keys in enumerate(blocks):
        totals = unpack_totals(responses.filter(pc.field("block") == block_id))
        assert totals.tolist() == [
            [key_counts[key], key_counts[key] * 2**31] for key in keys
        ]


@pytest.mark.parametrize("n_blocks", [0, 1, 4096, 4097, 25_000_000])
def test_shard_fan_in_is_bounded(n_blocks):
    shards = HashShards.plan(n_blocks, n_blocks + 1, max_fan_in=4096)
    assert n_blocks / shards.n_regions <= shards.fan_in <= 4096
    assert shards.n_shards * shards.n_regions > n_blocks
