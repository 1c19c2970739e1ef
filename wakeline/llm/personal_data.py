"""Detect and redact personal data (PII) by format and by context.

Identifiers with a known format serve as seeds, and their surrounding words form patterns. When a
pattern mostly matches identifiers of one kind, its other matches are labeled as that kind too. The
new values in turn support further patterns (Agichtein and Gravano, "Snowball", 2000).

Texts are scanned once, using only built-in expressions. Bootstrapping iterates on the graph of
distinct patterns and values, so duplicate documents add no extra weight.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.columns import bind, running
from wakeline.llm.corpus import load_documents, row_key, row_struct, text_or_empty
from wakeline.llm.identifiers import (
    context_patterns,
    may_have_mentions,
    extract_mentions,
)
from wakeline.llm.salting import salted_join
from wakeline.llm.workspace import Workspace

BASE_KINDS = ("email", "ip", "card", "phone")

# A pattern's confidence is the lower bound of a 99% interval for its fraction of trusted values.
_WILSON_Z_SCORE = 2.58
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, confidence: double>>"


@dataclass(frozen=True)
class PersonalDataFindings:
    """The result of ``find_personal_data``.

    ``documents`` has one row per input row, with ``doc_id`` and sorted ``spans``: ``start`` and
    ``end`` in code points, ``kind`` and ``confidence``. The kind is prefixed with ``known_`` if the
    value matched a seed, or with ``likely_`` if it was discovered by a pattern.
    ``patterns`` lists each accepted ``pattern`` with its ``kind`` and ``confidence``.
    """

    documents: DataFrame
    patterns: DataFrame
    spans_by_key: DataFrame


def _select_confident_patterns(
    graph: DataFrame, trusted: DataFrame, min_confidence: float
) -> DataFrame:
    """Filter patterns by Wilson lower bound, to reject those that match a few seeds by chance."""
    n = F.col("n_values")
    precision = F.sum("confidence") / n
    margin = _WILSON_Z_SCORE * F.sqrt(
        precision * (1 - precision) / n + (_WILSON_Z_SCORE / (2 * n)) ** 2
    )
    return (
        graph.join(trusted, "value")
        .groupBy("pattern", "kind", "n_values")
        .agg(
            (
                (precision + _WILSON_Z_SCORE**2 / (2 * n) - margin)
                / (1 + _WILSON_Z_SCORE**2 / n)
            ).alias("confidence")
        )
        .filter(F.col("confidence") >= min_confidence)
        .drop("n_values")
    )


def _select_best_kind(votes: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return votes.groupBy("value").agg(best).select("value", "best.*")


def _bootstrap(
    mentions: DataFrame,
    seeds: DataFrame,
    rounds: int,
    min_confidence: float,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return accepted patterns and trusted values after ``rounds``, or once no value is added."""
    pattern = F.explode(context_patterns(F.col("before"), F.col("after"))).alias(
        "pattern"
    )
    edges = workspace.store(mentions.select(pattern, "value").distinct())
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("n_values"))
    multi_value_patterns = degrees.filter(F.col("n_values") > 1)
    graph = workspace.store(
        salted_join(edges, multi_value_patterns, ["pattern"], workspace)
    )
    workspace.discard(edges)

    seeds, n_trusted = workspace.store_measuring(
        _select_best_kind(seeds.withColumn("confidence", F.lit(1.0))), F.count("*")
    )
    trusted = seeds
    for _ in range(rounds):
        patterns = workspace.store(
            _select_confident_patterns(graph, trusted, min_confidence)
        )
        votes = graph.join(patterns, "pattern").select(seeds.columns)
        n_before = n_trusted
        trusted, n_trusted = workspace.store_measuring(
            _select_best_kind(seeds.union(votes)), F.count("*")
        )
        if n_trusted == n_before:
            break
    return patterns, trusted


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rounds: int = 3,
    min_confidence: float = 0.5,
) -> PersonalDataFindings:
    """Find email and IP addresses, card and phone numbers, secrets, and values in similar contexts.

    ``seeds`` optionally adds known identifiers, such as customer numbers, as ``value`` and ``kind``
    rows. For up to ``rounds`` iterations, patterns that reach ``min_confidence`` discover new
    values. A discovered value is reported everywhere it occurs; ties go to the kind that sorts last.

    Null and empty texts have no spans. Spans of different kinds may overlap. A text with n mentions
    takes O(n log n) time. Rows with null or duplicate ids get the spans of their own text, and
    other columns are ignored.
    """
    if rounds < 1:
        raise ValueError("at least one round is needed")
    workspace = Workspace(docs.sparkSession, "personal-data")
    scanned = workspace.store(
        docs.select(row_key(), extract_mentions(text_or_empty()).alias("mentions"))
    )
    mentions = scanned.select("key", F.inline("mentions"))
    validated = mentions.filter(~F.col("is_candidate")).withColumn(
        "confidence", F.lit(1.0)
    )
    all_seeds = validated.select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("value", "kind").dropna())
    patterns, trusted = _bootstrap(
        mentions, all_seeds, rounds, min_confidence, workspace
    )

    prefix = F.when(F.col("confidence") < 1, "likely_").otherwise("known_")
    candidates = mentions.filter("is_candidate").drop("kind")
    discovered = salted_join(candidates, trusted, ["value"], workspace)
    span = F.struct("start", "end", "kind", "confidence")
    spans = workspace.store(
        validated.unionByName(discovered.withColumn("kind", F.concat(prefix, "kind")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )
    documents = scanned.join(spans, "key", "left").select(
        "key.doc_id", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans")
    )
    return PersonalDataFindings(documents, patterns, spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slices a character array, as substring rescans the text."""

    def rebuild_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    ends = running(spans.end, F.greatest)
    return bind(
        F.split(text, ""),
        lambda chars: bind(ends, lambda max_ends: rebuild_text(chars, max_ends)),
    )


def redact(docs: DataFrame, findings: PersonalDataFindings) -> DataFrame:
    """Return all ``docs`` with each span in ``text`` replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans collapse into the first span's placeholder. ``n_chars``, if present, is updated
    for redacted texts. Texts without spans, including nulls, and all other columns are unchanged.
    """
    row, spans = F.col("row"), F.col("spans")

    def with_text(text: Column) -> Column:
        updated_row = row.withField("text", text)
        if "n_chars" not in docs.columns:
            return updated_row
        return updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )

    redacted_row = F.when(spans.isNull(), row).otherwise(
        bind(_redact_spans(row.text, spans), with_text)
    )
    # The spans grow with the corpus and cannot be broadcast, so the join shuffles texts. Limit it
    # to those that may contain a mention.
    is_candidate = may_have_mentions(text_or_empty())
    candidates = docs.filter(is_candidate).select(row_key(), row_struct())
    joined = candidates.join(findings.spans_by_key.hint("shuffle_hash"), "key", "left")
    return docs.filter(~is_candidate).union(
        joined.select(F.inline(F.array(redacted_row)))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of validated identifiers, plus all spans as text."""

    def format_spans(spans: Column) -> Column:
        def sort_key(span: Column) -> Column:
            kind_rank = F.array_position(
                F.array_append(F.lit(list(BASE_KINDS)), span.kind), span.kind
            )
            return F.struct(
                kind_rank,
                *(span[field].alias(field) for field in ("kind", "start", "end")),
            )

        sorted_spans = F.sort_array(F.transform(spans, sort_key))
        return F.array_join(
            F.transform(
                sorted_spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(load_documents(spark, data_dir)).documents.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
