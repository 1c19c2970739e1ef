"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    count_rows,
    replace_random_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_texts,
)
from wakeline.llm.chosen_path import ChosenPathForest
from wakeline.llm.components import connected_components
from wakeline.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from wakeline.llm.workspace import Workspace


def brute_force_groups(documents, shingle_size: int) -> Counter:
    tokenized_docs = [(text or "").encode().lower().split() for _, text in documents]
    shingle_sets = [
        {
            hash(tuple(words[pos : pos + shingle_size]))
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    groups = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and groups[i] != groups[j]
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        ):
            if 9 * len(a & b) >= 4 * (len(a) + len(b)):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    min_id_by_group = {}
    for i, group in sorted(
        (doc_id, group)
        for (doc_id, _), group in zip(documents, groups)
        if doc_id is not None
    ):
        min_id_by_group.setdefault(group, i)
    return Counter(
        (
            doc_id,
            len(shingles),
            min_id_by_group.get(group),
            min_id_by_group.get(group) == doc_id,
        )
        for (doc_id, _), shingles, group in zip(documents, shingle_sets, groups)
    )


def make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_groups_match_brute_force(spark, documents):
    assert count_rows(
        group_near_duplicates(make_documents_df(spark, documents))
    ) == brute_force_groups(documents, 5)


def test_report_uses_bigram_shingles(spark, sample_dir):
    assert count_rows(near_duplicate_groups(spark, sample_dir)) == brute_force_groups(
        read_texts(sample_dir), 2
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    chain = [make_numbered_words(10 * n, 10 * n + 90) for n in range(30)]
    below_threshold = [
        make_numbered_words(0, 90, "v"),
        make_numbered_words(10, 101, "v"),
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, enumerate(chain + below_threshold)), shingle_size=1
    )
    assert count_rows(groups_df, "component_id") == {(0,): 30, (30,): 1, (31,): 1}


def test_splitting_large_cluster_into_blocks_preserves_groups(spark):
    base_text = generate_text(0, 150)
    variants = [
        replace_random_words(base_text, seed, 1 + seed % 14) for seed in range(240)
    ]
    shared_prefix_texts = [
        f"{base_text[:600]} {generate_text(seed, 50)}" for seed in range(1, 150)
    ]
    documents = list(enumerate([*variants, *[variants[0]] * 100, *shared_prefix_texts]))
    groups_df = group_near_duplicates(
        make_documents_df(spark, documents),
        2,
        ChosenPathForest(0.8, leaf_size=8),
        block_size=16,
    )
    assert count_rows(groups_df) == brute_force_groups(documents, 2)


def test_forest_recall_matches_prediction(spark):
    forest = ChosenPathForest(0.8, recall=0.75, rounds=1)
    paired_texts = [
        make_numbered_words(start, start + 45, f"p{n}-")
        for n in range(1500)
        for start in (0, 5)
    ]
    n_duplicates = (
        group_near_duplicates(
            make_documents_df(spark, enumerate(paired_texts)), 1, forest
        )
        .filter("NOT kept")
        .count()
    )
    assert n_duplicates / 1500 == pytest.approx(
        forest.chance_to_find(forest.n_trees, 4), abs=0.15
    )


def test_keeps_exactly_one_unchanged_row_per_group(spark):
    docs = make_documents_df(spark, make_edge_case_documents())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert count_rows(deduplicated_df) <= count_rows(docs)
    expected_ids = [
        -5,
        *range(1, 12),
        100,
        100,
        101,
        102,
        *range(104, 108),
        None,
        None,
        None,
    ]
    assert count_rows(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_finds_connected_components_across_tasks(spark):
    edges = [
        *((n, n + 1) for n in range(300)),
        *((1000, n) for n in range(1001, 1200)),
        (-1, -1),
    ]
    random.Random(0).shuffle(edges)
    edges_df = spark.createDataFrame(edges, "src long, dst long")
    components = dict(
        connected_components(
            edges_df, Workspace(spark, "test"), links_per_task=40
        ).collect()
    )
    assert len(components) == 501
    assert all(
        components[node] == components[0 if node < 1000 else 1000]
        for node in components
    )
    assert components[0] != components[1000]
