"""Detect and mask PII using only Spark SQL expressions.

A regular expression finds candidate spans, a validator checks them, and context words raise or
lower their score. Every step is row-local, so there is no shuffle, and no step is quadratic in
the text length or the number of matches.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.2
# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative integers, doubling the stride in each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda total, i: combine(
                total, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    max_exponent = F.floor(F.log2(F.size(values) + 1)).cast("int")
    return F.aggregate(F.sequence(F.lit(0), max_exponent), values, scan_step)


def _digits(match: Column) -> Column:
    return F.regexp_extract_all(match, F.lit("[0-9]"), 0).cast("array<int>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value)


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    luhn_sum = _array_sum(F.transform(F.reverse(_digits(match)), luhn_term))
    return F.size(_digits(match)).between(12, 19) & (luhn_sum % 10 == 0)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters and a valid ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(match, "^(.{4})(.*)", "$2$1")
    characters = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    return F.size(characters).between(15, 34) & (
        F.aggregate(characters, F.lit(0), update_remainder) == 1
    )


def is_routing_number(match: Column) -> Column:
    """Check the ABA checksum: digits weighted 3, 7, 1 must sum to a multiple of ten."""
    weights = F.lit([3, 7, 1])
    weighted = F.transform(
        _digits(match), lambda digit, i: digit * F.get(weights, i % 3)
    )
    return _array_sum(weighted) % 10 == 0


def is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_phone_number(match: Column) -> Column:
    return F.size(_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject SSNs whose area, group or serial number is never issued."""
    return ~match.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    ``pattern`` must not match the empty string. ``clue`` is a character class present in every
    match, used to prefilter texts. ``score`` is the base score of a validated match.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    validator: Callable[[Column], Column] | None = None
    clue: str = "0-9"


# Base scores of 0.7 or more always meet the default threshold; the others need a context boost.
# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        ("address", "client", "host", "ip", "login"),
        is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.8,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
        is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
        is_phone_number,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.8,
        ("account", "bank", "iban", "transfer"),
        is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("social security", "ssn", "taxpayer"),
        is_social_security_number,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        0.3,
        ("aba", "routing", "transit"),
        is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.4,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
)

_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double,"
    " start_byte: int, end_byte: int>>"
)


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return candidate spans for one recognizer; matches that fail validation get a null score.

    The text is split into matches and the gaps around them. Offsets come from their cumulative
    lengths, and context comes from the adjacent ends of the two surrounding gaps.
    """

    def zip_with_offsets(parts: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = F.transform(
                parts.matches,
                lambda m, i: length_fn(F.get(parts.gaps, i)) + length_fn(m),
            )
            return _running(lengths, lambda total, previous: total + previous)

        return F.arrays_zip(
            parts.matches.alias("match"),
            end_offsets(F.length).alias("end"),
            end_offsets(F.octet_length).alias("end_byte"),
        ).cast("array<struct<match: string, end: int, end_byte: int>>")

    def build_span(candidate: Column, before: Column, after: Column) -> Column:
        context_chars = F.lit(_CONTEXT_CHARS)
        context = F.concat_ws(
            "\n", F.right(before, context_chars), F.left(after, context_chars)
        )

        def has_keyword(words: Sequence[str]) -> Column:
            alternation = "|".join(map(re.escape, words)) or "(?!)"
            return context.rlike(rf"(?iu)\b(?:{alternation})\b").cast("int")

        delta = _CONTEXT_BOOST * has_keyword(
            recognizer.context
        ) - _CONTEXT_PENALTY * has_keyword(_NEGATIVE_CONTEXT_WORDS)
        score = F.round(F.least(recognizer.score + delta, F.lit(1.0)), 2)
        is_valid = (
            recognizer.validator(candidate.match)
            if recognizer.validator
            else F.lit(True)
        )
        return F.struct(
            (candidate.end - F.length(candidate.match)).alias("start"),
            F.lit(rank).alias("rank"),
            candidate.end.alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            F.when(is_valid, score).alias("score"),
            (candidate.end_byte - F.octet_length(candidate.match)).alias("start_byte"),
            candidate.end_byte.alias("end_byte"),
        )

    def build_spans(parts: Column) -> Column:
        return F.transform(
            zip_with_offsets(parts),
            lambda candidate, i: build_span(
                candidate, F.get(parts.gaps, i), F.get(parts.gaps, i + 1)
            ),
        )

    def matches_to_spans(matches: Column) -> Column:
        parts = F.struct(
            matches.alias("matches"), F.split(text, recognizer.pattern).alias("gaps")
        )
        return F.when(F.size(matches) > 0, _let(parts, build_spans)).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return _let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _accepted_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    candidates = F.concat(
        *(
            _find_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted = F.sort_array(F.filter(candidates, lambda span: span.score >= min_score))
    prefilter_chars = "".join(sorted({recognizer.clue for recognizer in recognizers}))
    return F.when(text.rlike(f"[{prefilter_chars}]"), accepted).otherwise(
        F.array().cast(_SPANS_SCHEMA)
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based code point positions, with ``end`` exclusive. Spans are sorted by start,
    then by recognizer order. Spans of the same kind are leftmost, non-overlapping matches, and
    substrings of a match that fails validation are not retried.

    Null or empty text has no spans, and long text is searched in full. All rows and columns are
    preserved, except that an existing ``spans`` column is overwritten.
    """
    spans = _accepted_spans(F.col("text"), recognizers, min_score)
    fields = ("kind", "start", "end", "score")
    return docs.withColumn(
        "spans",
        F.transform(spans, lambda span: F.struct(*(span[f].alias(f) for f in fields))),
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace spans that :func:`find_personal_data` detects in ``text`` with tags like ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Null text, text without PII and
    all other columns are left unchanged.
    """
    text = F.col("text")

    def replace_spans(spans: Column, source: Column) -> Column:
        def masked_end(num_spans: Column) -> Column:
            return F.coalesce(F.get(source.covered, num_spans - 1), F.lit(0))

        def slice_text(start: Column, end: Column) -> Column:
            return source.bytes.substr(start + 1, end - start).cast("string")

        def concat_gap_and_tag(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            gap = slice_text(masked_end(i), span.start_byte)
            return F.when(span.start_byte >= masked_end(i), F.concat(gap, tag))

        suffix = slice_text(masked_end(F.size(spans)), F.length(source.bytes))
        return F.concat(
            F.array_join(F.transform(spans, concat_gap_and_tag), ""), suffix
        )

    def mask_text(spans: Column) -> Column:
        # Binary values support random access, whereas slicing a string scans from its start.
        running_max_end = _running(spans.end_byte, F.greatest)
        source = F.struct(
            text.cast("binary").alias("bytes"), running_max_end.alias("covered")
        )
        masked_text = _let(source, lambda bound: replace_spans(spans, bound))
        return F.when(F.size(spans) > 0, masked_text).otherwise(text)

    return docs.withColumn(
        "text", _let(_accepted_spans(text, recognizers, min_score), mask_text)
    )
