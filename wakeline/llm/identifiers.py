"""Column expressions that extract identifiers from text, with their offsets and context.

Every regex runs in linear time and without recursion: quantifiers are possessive, and a lookbehind
prevents a failed match from being retried at each character of the same run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.llm.columns import bind, running

# Number of characters on each side of a mention to search for context words.
_CONTEXT_CHARS = 48
_MENTIONS_SCHEMA = (
    "array<struct<start: int, is_candidate: boolean, end: int, kind: string, value: string,"
    " before: string, after: string>>"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_valid_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class IdentifierFormat:
    """A regex ``pattern`` whose leftmost non-overlapping matches are filtered by ``is_valid``."""

    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


# Identifiers that can be detected by format alone.
FORMATS = {
    "email": IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": IdentifierFormat(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ip
    ),
    "card": IdentifierFormat(r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card),
    "phone": IdentifierFormat(r"\+[0-9][\x20().0-9-]+[0-9]", _is_valid_phone),
    "secret": IdentifierFormat(r"""(?<=[=:]\x20?["'])[0-9A-Fa-f]{32,}+(?=["'])"""),
}
# Catch-all for other possible identifiers: alphanumeric runs joined by punctuation or by spaces
# between digits, containing at least one digit, @ or _.
_CANDIDATE_FORMAT = IdentifierFormat(
    r"(?<![\p{L}0-9._%+@#/-])(?=[\p{L}.%+#/-]*+[0-9@_])[+@#]?"
    r"[\p{L}0-9]++(?:(?:[._%+@#/-]++|(?<=[0-9])\x20(?=[0-9]))[\p{L}0-9]++)*+",
    lambda value: F.length(value) >= 6,
)


def _find_matches(text: Column, kind: str | None, fmt: IdentifierFormat) -> Column:
    """Return the valid matches of ``fmt``. End offsets are running sums of gap and match lengths."""

    def build_mentions(values: Column, gaps: Column, ends: Column) -> Column:
        def to_mention(value: Column, i: Column) -> Column:
            start = ends[i] - F.length(value)
            is_candidate = F.lit(kind is None)
            context = F.right(gaps[i], F.lit(_CONTEXT_CHARS)), F.left(
                gaps[i + 1], F.lit(_CONTEXT_CHARS)
            )
            return F.struct(start, is_candidate, ends[i], F.lit(kind), value, *context)

        mentions = F.transform(values, to_mention).cast(_MENTIONS_SCHEMA)
        return F.filter(mentions, lambda m: fmt.is_valid(m.value))

    def locate_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = bind(
            segment_lengths, lambda lengths: running(lengths, lambda a, b: a + b)
        )
        return bind(ends, lambda end_offsets: build_mentions(values, gaps, end_offsets))

    def mentions_or_empty(values: Column) -> Column:
        mentions = bind(
            F.split(text, fmt.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, mentions).otherwise(
            F.array().cast(_MENTIONS_SCHEMA)
        )

    return bind(F.regexp_extract_all(text, F.lit(fmt.pattern), 0), mentions_or_empty)


def may_have_mentions(text: Column) -> Column:
    """Return a cheap prefilter that is true for every text containing a mention."""
    return text.rlike("[0-9@_]")


def extract_mentions(text: Column) -> Column:
    """Return the valid matches of all ``FORMATS``, plus candidates not contained in any of them.

    Each mention has ``start`` and ``end`` offsets in code points, a ``kind`` (null if
    ``is_candidate``), a ``value``, and the text immediately ``before`` and ``after`` it.
    """

    def drop_covered_candidates(mentions: Column) -> Column:
        ends = F.transform(
            mentions, lambda m: F.when(m.is_candidate, 0).otherwise(m.end)
        )
        return bind(
            bind(ends, lambda end_offsets: running(end_offsets, F.greatest)),
            lambda max_ends: F.filter(
                mentions, lambda m, i: ~m.is_candidate | (m.end > max_ends[i])
            ),
        )

    matches = (
        _find_matches(text, kind, fmt)
        for kind, fmt in {**FORMATS, None: _CANDIDATE_FORMAT}.items()
    )
    mentions = bind(F.sort_array(F.concat(*matches)), drop_covered_candidates)
    return F.when(may_have_mentions(text), mentions).otherwise(
        F.array().cast(_MENTIONS_SCHEMA)
    )


def context_patterns(before: Column, after: Column) -> Column:
    """Return the lexical patterns around a mention, such as ``call _`` or ``write to _``.

    A pattern has one or two words to the left, one on each side, or two to the right. Words are
    lowercased, quotation marks are dropped, and every number is normalized to 0.
    """

    def tokenize(context: Column) -> Column:
        normalized = F.regexp_replace(F.lower(context), "[0-9]+", "0")
        return F.regexp_extract_all(normalized, F.lit(r"""[^\s"']+"""), 0)

    def build_pattern(*parts: Column) -> Column:
        return F.concat(
            *(piece for part in parts for piece in (F.lit(" "), part))
        ).substr(2, 1000)

    left = F.reverse(tokenize(before))
    right = tokenize(after)
    placeholder = F.lit("_")
    return F.array_compact(
        F.array(
            build_pattern(F.get(left, 0), placeholder),
            build_pattern(F.get(left, 1), F.get(left, 0), placeholder),
            build_pattern(F.get(left, 0), placeholder, F.get(right, 0)),
            build_pattern(placeholder, F.get(right, 0), F.get(right, 1)),
        )
    )
