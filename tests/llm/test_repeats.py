"""Test the column-wise BWT against a naive suffix sort, and substring deduplication against window counts."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.llm.corpora import count_rows, make_documents_df, generate_text, read_texts
from wakeline.llm.bwt import StringCollection, build_transforms
from wakeline.llm.repeats import remove_repeats, repeated_passages


def reference_repeats(documents, length: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    hashes_by_doc = [
        [hash(t[p : p + length]) for p in range(len(t) - length + 1)] for _, t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    results = Counter()
    for (doc_id, text), doc_hashes in zip(texts, hashes_by_doc):
        removal_mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        results[
            doc_id,
            len(text),
            spans,
            bytes(b for b, masked in zip(text, removal_mask) if not masked),
        ] += 1
    return results


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0\1\xff", bytes(range(256))])
@pytest.mark.parametrize("limit", [3, 300])
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path, alphabet, limit):
    rng = random.Random(limit)
    groups = [
        [
            bytes(rng.choices(alphabet, k=rng.randint(0, width)))
            for _ in range(n_strings)
        ]
        for n_strings, width in [(1, 0), (1, 9), (12, 5), (30, 25)]
    ]
    collections = [StringCollection(pa.array(strings), limit) for strings in groups]
    transforms = list(build_transforms(collections, f"file:{tmp_path}"))
    for strings, collection, (bwt, lcp) in zip(groups, collections, transforms):
        suffixes = sorted(
            (s[c:], i, c) for i, s in enumerate(strings) for c in range(len(s) + 1)
        )
        prefix_lengths = [
            len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)
        ]
        assert lcp.tolist() == [0, *(min(n, limit) for n in prefix_lengths)]
        rows = collection.suffix_rows(bwt, collection.width + 1)
        assert sorted(rows[i, c] for _, i, c in suffixes) == list(range(len(suffixes)))
        assert all(suffixes[rows[i, c]][0] == suffix for suffix, i, c in suffixes)
        assert all(bwt[rows[i, c]] == strings[i][c - 1] for _, i, c in suffixes if c)
    assert not list(tmp_path.iterdir())


def test_remove_repeats_matches_brute_force_reference(spark, documents):
    assert count_rows(
        remove_repeats(make_documents_df(spark, documents))
    ) == reference_repeats(documents, 200)


@pytest.mark.parametrize("length", [1, 7, 12, 300])
def test_removes_overlapping_and_periodic_repeats(spark, length):
    rng = random.Random(length)

    def make_periodic_text() -> str:
        units = ("".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(6))
        return "".join(unit * rng.choice([1, 1, 2, 3, 50]) for unit in units)

    documents = [(i, make_periodic_text()) for i in range(60)]
    assert count_rows(
        remove_repeats(make_documents_df(spark, documents), length)
    ) == reference_repeats(documents, length)


def test_splitting_oversized_groups_loses_no_matches(spark):
    passage = generate_text(0, 30)
    documents = [
        (i, generate_text(i % 31, 9) + passage[i % 5 :] + generate_text(i % 37, 9))
        for i in range(150)
    ]
    assert count_rows(
        remove_repeats(make_documents_df(spark, documents), max_group=2)
    ) == reference_repeats(documents, 200)


def test_ignores_repeats_below_min_length_or_spanning_documents(spark):
    text = generate_text(1, 200, "ka lo mi nu pe ra si tu")
    boundary_texts = [text[600:700], text[700:800], text[600:800]]
    texts = [
        f"<{text[:199]}>",
        f"[{text[:199]}]",
        f"<{text[300:500]}>",
        f"[{text[300:500]}]",
        *boundary_texts,
    ]
    deduplicated_df = remove_repeats(
        make_documents_df(spark, enumerate(texts))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert sorted(
        count_rows(deduplicated_df.filter("size(removed) > 0"), "doc_id", "removed")
    ) == [
        (2, ((1, 201),)),
        (3, ((1, 201),)),
    ]


def test_report_summarizes_deduplicated_text(spark, sample_dir):
    assert count_rows(repeated_passages(spark, sample_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_repeats(
            read_texts(sample_dir), 200
        ).elements()
    )
