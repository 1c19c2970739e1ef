"""Test validated PII detection against reference regexes, context-based discovery and redaction.

All addresses, numbers and keys in this file are synthetic test data.
"""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    count_rows,
    make_documents_df,
    make_edge_case_documents,
    read_texts,
)
from wakeline.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    personal_data_spans,
    redact,
)


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    terms = (
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(digits(value)[::-1])
    )
    return sum(terms) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def assert_same_base_spans(spark, documents) -> None:
    actual = Counter(
        (
            doc_id,
            frozenset((s.kind, s.start, s.end) for s in spans if s.kind in BASE_KINDS),
        )
        for doc_id, spans in find_personal_data(
            make_documents_df(spark, documents)
        ).documents.collect()
    )
    assert actual == Counter(
        (doc_id, frozenset(reference_spans(text))) for doc_id, text in documents
    )


def redact_texts(spark, texts: list[str], **kwargs) -> list[str]:
    docs = make_documents_df(spark, enumerate(texts))
    return [
        text
        for _, text in sorted(
            count_rows(
                redact(docs, find_personal_data(docs, **kwargs)), "doc_id", "text"
            )
        )
    ]


def test_base_spans_match_reference_regexes(spark, documents):
    assert_same_base_spans(spark, documents)


def test_handles_adjacent_overlapping_and_near_miss_identifiers(spark):
    rng = random.Random(0)
    fragments = "a@b.c|_x@y-z.org|@|.|-| |+|😀|\n|é|0|7|255|256|1.2.3.4|0000000000001.2"
    fragments += "|+49 (30) 123456|4111 1111 1111 1111"
    texts = (
        "".join(rng.choices(fragments.split("|"), k=rng.randint(1, 12)))
        for _ in range(2000)
    )
    assert_same_base_spans(spark, list(enumerate(texts)))


def test_handles_long_repetitive_texts_and_many_matches(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + "@",
        "a@" + "b." * 200_000,
        "😀 a@b.c " * 10_000,
    ]
    assert redact_texts(spark, texts) == [
        *texts[:2],
        "[EMAIL].",
        "😀 [EMAIL] " * 10_000,
    ]


def test_bootstrapping_discovers_new_values_and_patterns(spark):
    known_format = [f"Please call +49 30 555 01{n:02d}" for n in range(90)]
    unknown_format = [
        f"{context} 030 555 02{n:02d}"
        for context in ("Please call", "Fax:")
        for n in range(20)
    ]
    known_format += [f"Fax: +49 30 555 03{n:02d}" for n in range(15)]
    texts = [
        *known_format,
        *unknown_format,
        "Fax: 555-0999",
        "Elsewhere 555-0999 too",
        "Invoice 030 555 0777",
    ]
    assert redact_texts(spark, texts, rounds=1)[-4:] == [
        "Fax: [LIKELY_PHONE]",
        *texts[-3:],
    ]
    assert redact_texts(spark, texts)[-3:] == [
        "Fax: [LIKELY_PHONE]",
        "Elsewhere [LIKELY_PHONE] too",
        texts[-1],
    ]


def test_learns_new_pii_kind_from_custom_seeds(spark):
    seeds = [*((f"KD-100{n}", "customer") for n in range(20)), (None, None)]
    texts = [
        *(f"customer no. KD-100{n} has paid" for n in range(20)),
        "Customer no. zx_81/b",
        "model KD-9999",
    ]
    redacted = redact_texts(
        spark, texts, seeds=spark.createDataFrame(seeds, "value string, kind string")
    )
    assert redacted[-3:] == [
        "customer no. [KNOWN_CUSTOMER] has paid",
        "Customer no. [LIKELY_CUSTOMER]",
        texts[-1],
    ]


def test_learns_no_patterns_from_duplicate_rare_or_ambiguous_contexts(spark):
    duplicates = ["write to a@example.org"] * 50
    low_support = [f"host 10.0.0.{n}" for n in range(4)]
    ambiguous = [
        f"see {value}"
        for n in range(30)
        for value in (f"u{n}@example.org", f"table-{n}")
    ]
    non_pii = ["write to room-101", "host party-2024", "see figure-3"]
    assert (
        redact_texts(spark, [*duplicates, *low_support, *ambiguous, *non_pii])[-3:]
        == non_pii
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    text = f"😀 1.2.3.4@example.org, 10.0.0.1 key = '{'0f' * 20}' 4111-1111-1111-1111"
    expected_text = "😀 [IP], [IP] key = '[SECRET]' [CARD]"

    def make_df_with_length(extra_text: str):
        documents = [
            *make_edge_case_documents(),
            (100, extra_text),
            (None, extra_text),
            (None, extra_text),
        ]
        return make_documents_df(spark, documents).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    docs = make_df_with_length(text)
    redacted_df = redact(docs, find_personal_data(docs))
    assert redacted_df.dtypes == docs.dtypes
    assert count_rows(redacted_df) == count_rows(make_df_with_length(expected_text))


def test_report_lists_spans_by_kind(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in read_texts(sample_dir):
        kind_counts = Counter(kind for kind, *_ in reference_spans(text))
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        assert rows_by_id[doc_id][1:6] == (
            *(kind_counts[kind] for kind in BASE_KINDS),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert rows_by_id[doc_id].spans.startswith(serialized_spans)
