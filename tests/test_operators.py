"""Test the generic operators against brute-force and hand-computed results."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import values
from wakeline.operators.graph import connected_components, compute_hop_counts, page_rank
from wakeline.operators.latest import get_latest_records
from wakeline.operators.proximity import find_candidate_pairs
from wakeline.operators.ranking import exact_percentiles, rank_top_n


@pytest.fixture
def frame(spark):
    return lambda rows, *columns: spark.createDataFrame(
        pa.table(list(zip(*rows)), columns)
    )


def test_get_latest_records_keeps_whole_row_and_orders_null_versions_last(frame):
    df = frame(
        [("a", 1, "x"), ("a", 2, None), ("a", None, "y"), (None, 0, "z")], "k", "v", "t"
    )
    assert values(get_latest_records(df, ["k"], ["v"]), "k", "v", "t") == [
        (None, 0, "z"),
        ("a", 2, None),
    ]


def test_rank_top_n_returns_top_rows_with_rank(frame):
    df = frame([("a", 1), ("c", 5), ("b", 5)], "name", "score")
    assert values(rank_top_n(df, 2, F.desc("score"), "name"), "place", "name") == [
        (1, "b"),
        (2, "c"),
    ]


def test_exact_percentiles_never_interpolate(frame):
    df = frame([("a", n) for n in (1, 1, 7, 9)] + [("b", -3)], "key", "value")
    percentiles_df = exact_percentiles(
        df, ["key"], "value", {"p50": 50, "p51": 51, "p100": 100}
    )
    assert values(percentiles_df, "key", "p50", "p51", "p100") == [
        ("a", 1, 7, 9),
        ("b", -3, -3, -3),
    ]


def test_candidate_pairs_include_each_nearby_pair_once_with_few_false_positives(frame):
    rng = random.Random(5)
    points = [
        (n, rng.randint(-80, 80), rng.randint(-80, 80), n % 2) for n in range(1200)
    ]
    df = frame(points, "n", "x", "y", "team")
    pairs_df = find_candidate_pairs(
        df, df, [(F.col("x"), 3), (F.col("y"), 2)], same=["team"]
    )
    candidates = values(pairs_df, "a.n", "b.n")
    nearby_pairs = {
        (a[0], b[0])
        for a in points
        for b in points
        if abs(a[1] - b[1]) <= 3 and abs(a[2] - b[2]) <= 2 and a[3] == b[3]
    }
    assert nearby_pairs <= set(candidates)
    assert len(set(candidates)) == len(candidates) < 10 * len(nearby_pairs)


def test_connected_components_handles_long_chains_and_large_stars(frame):
    chain = random.Random(7).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, n) for n in range(1000, 1999)),
        (5000, 5000),
    ]
    components_df = connected_components(frame(edges * 2, "src", "dst"))
    assert values(components_df, "node", "component", "members") == [
        *((node, 0, 300) for node in range(300)),
        *((node, 1000, 1000) for node in range(1000, 2000)),
    ]


def test_page_rank_redistributes_dangling_node_rank_to_all_nodes(frame):
    edges_df = frame(
        [("a", "b", 3), ("a", "c", 1), ("b", "a", 1)], "src", "dst", "weight"
    )
    incoming_rank = {"a": 1 / 3 + 1 / 9, "b": 1 / 4 + 1 / 9, "c": 1 / 12 + 1 / 9}
    scores = dict(
        values(page_rank(edges_df, iterations=1, damping=0.5), "node", "score")
    )
    assert scores == pytest.approx(
        {node: 1 / 6 + rank / 2 for node, rank in incoming_rank.items()}
    )


def test_page_rank_keeps_source_node_in_graph_without_dangling_nodes(frame):
    edges_df = frame(
        [("a", "b", 1), ("b", "a", 1), ("c", "a", 1)], "src", "dst", "weight"
    )
    scores = dict(
        values(page_rank(edges_df, iterations=7, damping=0.5), "node", "score")
    )
    assert (scores["c"], sum(scores.values())) == pytest.approx((1 / 6, 1))


def test_hop_counts_respect_edge_direction(frame):
    edges_df = frame([(0, 1), (1, 2), (2, 3), (0, 2), (3, 0), (9, 0)], "src", "dst")
    hops_df = compute_hop_counts(edges_df, frame([(0,)], "node"))
    assert values(hops_df, "node", "hops") == [(0, 0), (1, 1), (2, 1), (3, 2)]
