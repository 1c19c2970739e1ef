"""Test quality metrics against a Python reference, and policies and ablations on handcrafted rows."""

import re
from collections import Counter

from tests.llm.corpora import (
    count_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_quality,
)
from wakeline.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    CURRENT_POLICY,
    RULES,
    WORD_POLICY,
    QualityPolicy,
    compare_policies,
    filter_by_policy,
    quality_verdicts,
    compute_rule_ablations,
    evaluate_rules,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")
WORDS = generate_text(1, 100).split()
FAILING_TEXTS = {
    "few_words": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:74] + WORDS[:26]),
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
    "long_words": " ".join(word * 4 for word in WORDS),
    "many_symbols": " ".join(WORDS) + "#" * 11,
    "few_lettered_words": " ".join([*WORDS[:79], *map(str, range(100, 121))]),
    "repeated_lines": " ".join(WORDS[:50])
    + ("\n" + "o" * 300) * 2
    + "\n"
    + " ".join(WORDS[50:52]),
    "bullet_lines": "\n".join(
        f"- {' '.join(WORDS[i : i + 10])}" for i in range(0, 100, 10)
    ),
    "ellipsis_lines": "\n".join(
        f"{' '.join(WORDS[i : i + 10])}…" for i in range(0, 100, 10)
    ),
    "capitals": " ".join(WORDS).upper(),
}


def reference_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark, documents):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = Counter(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in documents
    )
    assert (
        count_rows(evaluate_rules(make_documents_df(spark, documents)), *columns)
        == expected
    )


def test_each_rule_sets_its_failure_bit(spark):
    evaluated_df = evaluate_rules(
        make_documents_df(
            spark, [(RULE_BITS[rule], FAILING_TEXTS[rule]) for rule in RULES]
        )
    )
    assert all(
        rule_bit & failure_bits
        for rule_bit, failure_bits in count_rows(evaluated_df, "doc_id", "failure_bits")
    )


def test_threshold_values_pass_and_null_text_fails_only_few_words(spark):
    boundary_texts = [
        " ".join(WORDS[:50]),
        " ".join(WORDS[:75] + WORDS[:25]),
        " ".join(WORDS) + "#" * 10,
    ]
    evaluated_df = evaluate_rules(
        make_documents_df(spark, enumerate([*boundary_texts, None]))
    )
    assert sorted(count_rows(evaluated_df, "doc_id", "failure_bits")) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_filter_preserves_schema_and_passing_rows(spark):
    documents_df = make_documents_df(spark, make_edge_case_documents())
    rejected_ids = {1, 2, 3, 4, 5, 6, 8, 9, 11}
    expected = {
        row: n
        for row, n in count_rows(documents_df).items()
        if row[1] and row[0] not in rejected_ids
    }
    assert filter_by_policy(documents_df).dtypes == documents_df.dtypes
    assert count_rows(filter_by_policy(documents_df)) == expected


def test_ablations_match_toggling_each_rule(spark):
    evaluated_df = evaluate_rules(
        make_documents_df(
            spark, [*enumerate(FAILING_TEXTS.values()), *make_edge_case_documents()]
        )
    ).cache()
    baseline_count = evaluated_df.filter(WORD_POLICY.keeps()).count()
    ablations = compute_rule_ablations(evaluated_df, WORD_POLICY).collect()
    assert {row.rule for row in ablations} == set(RULES)
    for row in ablations:
        toggled_policy = QualityPolicy(0, tuple(set(WORD_POLICY.rules) ^ {row.rule}))
        assert row.documents_changed == abs(
            evaluated_df.filter(toggled_policy.keeps()).count() - baseline_count
        )
        assert row.fails_with & RULE_BITS[row.rule]


def test_current_policy_is_stricter_than_base_policy(spark):
    evaluated_df = evaluate_rules(
        make_documents_df(spark, enumerate([" ".join(WORDS), *FAILING_TEXTS.values()]))
    )
    transitions = count_rows(
        compare_policies(evaluated_df, BASE_POLICY, CURRENT_POLICY),
        "kept_before",
        "kept_after",
        "documents",
    )
    assert set(transitions) == {(True, True, 1), (True, False, 8), (False, False, 2)}


def test_verdicts_agree_with_quality_labels(spark, sample_dir):
    labels = read_quality(sample_dir)
    verdicts = count_rows(
        quality_verdicts(spark, sample_dir).filter("NOT base_failed"), "doc_id", "kept"
    )
    matches = [
        is_kept == labels[doc_id] for doc_id, is_kept in verdicts if doc_id in labels
    ]
    assert sum(matches) >= 0.98 * len(matches) > 0
