"""Heuristic quality filtering based on a per-document bitmask of failed rules.

Scanning the text is the expensive step, so it runs once: the ledger table stores each document's
metrics and one bit per failed rule. A policy is a mask over those bits, so evaluating another
policy or ablating a single rule never rescans the text.

Only built-in expressions are used, and only the report aggregations require a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.columns import bind
from wakeline.llm.corpus import doc_id, load_documents, row_struct, text_or_empty
from wakeline.llm.workspace import Workspace

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"^\s*+[-*•‣▪]\s"
_ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*+\z"


def _exceeds(part_col: str, percent: int, total_col: str) -> Column:
    return 100 * F.col(part_col) > percent * F.col(total_col)


def _falls_below(part_col: str, percent: int, total_col: str) -> Column:
    return 100 * F.col(part_col) < percent * F.col(total_col)


# Failure condition for each rule, largely based on Rae et al., "Scaling Language Models" (2021).
# A rule's position is its bit in persisted ledgers: append new rules and never change existing ones.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: _exceeds("n_repeat_words", 50, "n_words"),
    "short_words": lambda: F.col("word_chars") < 3 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 12 * F.col("n_words"),
    "many_symbols": lambda: _exceeds("n_symbols", 10, "n_words"),
    "few_lettered_words": lambda: _falls_below("n_lettered_words", 80, "n_words"),
    "repeated_lines": lambda: _exceeds("dup_line_chars", 30, "line_chars"),
    "bullet_lines": lambda: _exceeds("n_bullet_lines", 90, "n_lines"),
    "ellipsis_lines": lambda: _exceeds("n_ellipsis_lines", 30, "n_lines"),
    "capitals": lambda: _exceeds("n_capitals", 40, "word_chars"),
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is kept only if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to the rules in this policy."""
        return F.col("failure_bits").bitwiseAND(
            sum(RULE_BITS[rule] for rule in set(self.rules))
        )

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = QualityPolicy(1, ("few_words", "repeated_phrases"))
WORD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "short_words",
        "long_words",
        "many_symbols",
        "few_lettered_words",
    ),
)
CURRENT_POLICY = QualityPolicy(
    3,
    (
        *WORD_POLICY.rules,
        "repeated_lines",
        "bullet_lines",
        "ellipsis_lines",
        "capitals",
    ),
)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting so that duplicates are adjacent."""

    def build_trigram(word: Column, start: Column) -> Column:
        phrase = F.concat_ws(" ", word, words[start + 1], words[start + 2])
        return F.struct(phrase.cast("binary").alias("phrase"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(current: Column, i: Column) -> Column:
            previous = F.get(trigrams, i - 1)
            following = F.get(trigrams, i + 1)
            return (current.phrase == previous.phrase) | (
                current.phrase == following.phrase
            )

        spans = F.transform(
            F.filter(trigrams, is_duplicate), lambda t: F.sequence(t.start, t.start + 2)
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return bind(
        F.sort_array(F.transform(first_words, build_trigram)), count_covered_words
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(strings: Column) -> Column:
        return F.length(F.array_join(strings, ""))

    def filter_matches(strings: Column, pattern: str) -> Column:
        return F.filter(strings, lambda string: string.rlike(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": count_chars(words),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lettered_words": F.regexp_count(
                text, F.lit(rf"\p{{L}}{_WORD_CHARACTER}*")
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "line_chars": count_chars(lines),
            "dup_line_chars": count_chars(lines) - count_chars(F.array_distinct(lines)),
            "n_bullet_lines": F.size(filter_matches(lines, _BULLET_LINE)),
            "n_ellipsis_lines": F.size(filter_matches(lines, _ELLIPSIS_LINE)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0)
    non_blank_lines = filter_matches(F.split(text, "\n"), _WORD_CHARACTER)
    return bind(
        all_words,
        lambda words: bind(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # Use a generator so Catalyst does not copy the metric expressions into each downstream predicate.
    metrics_df = docs.select(
        passthrough_col, F.inline(F.array(_compute_text_metrics(text_or_empty())))
    )
    bits = (
        F.when(fails(), RULE_BITS[name]).otherwise(0).cast("long")
        for name, fails in RULES.items()
    )
    return metrics_df.withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits)
    )


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, text metrics and the ``failure_bits`` for ``RULES``, one row per input row.

    Words are split on ASCII whitespace, characters are code points, and blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once in the text.

    For null or empty text, all metrics are 0 and only ``few_words`` fails. A value exactly at a
    threshold passes. The cost is O(n log n) for a text of n words. Null and duplicate ids are
    passed through, other columns are ignored, and empty input produces empty output.
    """
    return _evaluate_rules(docs, doc_id())


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass ``policy``, unchanged. Duplicates are all kept or all dropped."""
    return _evaluate_rules(docs, row_struct()).filter(policy.keeps()).select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Report, per rule, how many documents fail it and the impact of toggling only that rule.

    ``documents_changed`` and ``words_changed`` count what would be recovered by removing a rule
    that is ``in_policy``, or lost by adding one that is not. ``fails_with`` is the bitmask of rules
    that all of its failing documents fail; any bit other than its own makes the rule redundant.
    """
    bitmask_totals = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = (
        F.struct(F.lit(name).alias("rule"), F.lit(RULE_BITS[name]).alias("bit"))
        for name in RULES
    )
    fails_rule = F.col("failure_bits").bitwiseAND(F.col("bit")) != 0
    is_sole_failure = fails_rule & (
        policy.violations().bitwiseAND(F.bitwise_not("bit")) == 0
    )
    return (
        bitmask_totals.select("*", F.inline(F.array(*rules)))
        .groupBy("rule", F.col("rule").isin(*policy.rules).alias("in_policy"))
        .agg(
            F.sum(fails_rule.cast("int") * F.col("documents")).alias(
                "documents_failing"
            ),
            F.sum(is_sole_failure.cast("int") * F.col("documents")).alias(
                "documents_changed"
            ),
            F.sum(is_sole_failure.cast("int") * F.col("words")).alias("words_changed"),
            F.bit_and(F.when(fails_rule, F.col("failure_bits"))).alias("fails_with"),
        )
    )


def compare_policies(
    ledger: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count documents and words for each combination of ``kept_before`` and ``kept_after``."""
    return ledger.groupBy(
        old.keeps().alias("kept_before"), new.keeps().alias("kept_after")
    ).agg(
        F.count("*").alias("documents"),
        F.sum("n_words").alias("words"),
        F.bit_or("failure_bits").alias("failure_bits"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the ledger and evaluate every document against the base and current policies.

    ``sole_failure`` is set when a document fails exactly one rule of the current policy. It names
    that rule, which is the one the document counts toward in the ablations.
    """
    ledger = Workspace(spark, "ledger").store(
        evaluate_rules(load_documents(spark, data_dir))
    )
    violations = CURRENT_POLICY.violations()
    sole_failure = F.coalesce(
        *(F.when(violations == RULE_BITS[name], name) for name in RULES)
    )
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps()).alias("base_failed"),
        CURRENT_POLICY.keeps().alias("kept"),
        "failure_bits",
        F.lit(CURRENT_POLICY.version).alias("policy_version"),
        sole_failure.alias("sole_failure"),
    )
