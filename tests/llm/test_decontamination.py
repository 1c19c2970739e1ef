"""Test the suffix array search against a brute-force sliding-window lookup."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    make_documents_table,
    count_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_texts,
)
from wakeline.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_overlap,
    find_longest_matches,
)

EDGE_CASE_ITEMS = [
    (10, generate_text(23, 40)),
    (10, generate_text(23, 40)),
    (10, generate_text(2, 12)),
    (9, generate_text(23, 10)),
    (None, generate_text(21, 11)),
    (1, "two, words!"),
    (2, "HA " * 30),
    (3, None),
    (4, "?!"),
]


def tokenize_words(text: str | None) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_overlap(documents, items, window_size: int = 10) -> Counter:
    ngram_index = defaultdict(set)
    for item_id, words in ((i, tokenize_words(text)) for i, text in items):
        for start in range(max(len(words) - window_size + 1, bool(words))):
            ngram_index[words[start : start + window_size]].add(
                "" if item_id is None else str(item_id)
            )
    results = Counter()
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((i, tokenize_words(text)) for i, text in documents):
        spans = (
            (pos, pos + size)
            for size in ngram_sizes
            for pos in range(len(words) - size + 1)
        )
        spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        matched_positions = {pos for span in spans for pos in range(*span)}
        item_ids = {
            item_id for start, end in spans for item_id in ngram_index[words[start:end]]
        }
        results[
            doc_id, len(words), len(matched_positions), tuple(sorted(item_ids))
        ] += 1
    return results


def benchmark(spark, items):
    return spark.createDataFrame(make_documents_table(items, "item_id"))


def few_words(seed: int, n_texts: int, max_words: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [
        (i, " ".join(rng.choices("aabc", k=rng.randint(3, max_words))))
        for i in range(n_texts)
    ]


@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS, []])
def test_overlap_matches_brute_force(spark, documents, items):
    overlap_df = find_overlap(
        make_documents_df(spark, documents), benchmark(spark, items)
    )
    assert count_rows(overlap_df.drop("matches")) == reference_overlap(documents, items)


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_matches_are_exact_regardless_of_block_size(spark, block_bytes):
    documents = few_words(0, 80, 60)
    items = few_words(1, 20, 14)
    overlap_df = find_overlap(
        make_documents_df(spark, documents), benchmark(spark, items), 6, block_bytes
    )
    assert count_rows(overlap_df.drop("matches")) == reference_overlap(
        documents, items, 6
    )
    for doc_id, matches in count_rows(overlap_df, "doc_id", "matches"):
        for start, length, item_id, item_start in matches:
            item_words = tokenize_words(items[int(item_id)][1])
            assert (
                tokenize_words(documents[doc_id][1])[start:][:length]
                == item_words[item_start:][:length]
            )


def test_finds_longest_match_and_position_for_each_benchmark_suffix(spark):
    documents = few_words(2, 30, 40)
    items = [*few_words(3, 8, 20), (8, "unheard")]
    tokenized_docs = [tokenize_words(text) for _, text in documents]
    matches = count_rows(
        find_longest_matches(
            make_documents_df(spark, documents),
            benchmark(spark, items),
            block_bytes=100,
        )
    )
    assert len(matches) == sum(len(tokenize_words(text)) for _, text in items[:8])
    for item_id, item_start, length, doc_id, start in matches:
        suffix = tokenize_words(items[int(item_id)][1])[item_start:]
        assert tokenized_docs[doc_id][start:][:length] == suffix[:length]
        assert length == max(
            len(os.path.commonprefix([suffix, words[pos:]]))
            for words in tokenized_docs
            for pos in range(len(words))
        )


def test_drop_contaminated_returns_clean_rows_unchanged(spark):
    docs = make_documents_df(spark, make_edge_case_documents())
    clean_df = drop_contaminated(docs, benchmark(spark, EDGE_CASE_ITEMS))
    assert clean_df.dtypes == docs.dtypes
    assert count_rows(clean_df) <= count_rows(docs)
    assert {row[0] for row in count_rows(docs) - count_rows(clean_df)} == {
        None,
        5,
        7,
        8,
        102,
    }


def test_report_includes_digest_of_matched_item_ids(spark, sample_dir):
    expected = reference_overlap(
        read_texts(sample_dir), read_texts(sample_dir, "benchmark", "item_id")
    )
    assert count_rows(
        benchmark_overlap(spark, sample_dir).drop("longest_match")
    ) == Counter(
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids in expected.elements()
    )
