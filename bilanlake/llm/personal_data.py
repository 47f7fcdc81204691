"""Detect and mask personal data (PII) using regex matching, validation and context scoring.

Everything runs as a single projection of built-in functions, with no shuffle or Python UDFs.
Patterns use possessive quantifiers and are anchored at the start of a character run, which keeps
matching linear and avoids stack overflows on long text.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    isnotnull,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
)

from bilanlake.llm.expressions import let, matches, null_to_empty, prefix_sums

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25

# Context words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

_SPANS_TYPE = "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    ``pattern`` is a Java regex that must not match the empty string. Matches that pass ``valid``
    get ``score`` as their base score. ``cue`` is a cheaper prefilter pattern that must occur in
    every match; text without it is skipped.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    valid: Callable[[Column], Column] = isnotnull
    cue: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda acc, value: acc + value) % 10 == 0


def mod_97(characters: Column) -> Column:
    """Compute an arbitrary-length number modulo 97, mapping the letters A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        with_digit = remainder * 10 + code - 48
        with_letter = remainder * 100 + code - 55
        return when(code <= ord("9"), with_digit).otherwise(with_letter) % 97

    return aggregate(split(characters, ""), lit(0), update_remainder)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")


def _is_iban(value: Column) -> Column:
    rotated = regexp_replace(translate(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    return let(
        rotated, lambda chars: length(chars).between(15, 34) & (mod_97(chars) == 1)
    )


def _is_french_id(value: Column) -> Column:
    check_digits = right(value, lit(2)).cast("int")
    return mod_97(left(_extract_digits(value), lit(13))) + check_digits == 97


def _is_us_id(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "tél",
    "téléphone",
)

# These base scores are high enough that negative context cannot push a match below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "correo", "courriel", "email", "mail"),
        cue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.8,
        ("host", "ip", "server"),
        _is_ipv4_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        ("amex", "card", "carte", "kreditkarte", "mastercard", "tarjeta", "visa"),
        _is_card,
    ),
    Recognizer("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.8, _PHONE_WORDS, _is_phone),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        0.8,
        ("account", "compte", "cuenta", "iban", "konto"),
        _is_iban,
    ),
    Recognizer(
        "french_id",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        0.6,
        ("insee", "nir", "sécu", "sécurité sociale"),
        _is_french_id,
    ),
    Recognizer(
        "us_id",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.3,
        ("social security", "ssn"),
        _is_us_id,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])"
        r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ .-]?[0-9]{2}){4})\b",
        0.3,
        _PHONE_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans`` with the kind, start, end and score of each PII match in ``text``.

    Offsets are zero-based, end-exclusive and measured in code points. Each recognizer takes its
    leftmost non-overlapping matches; substrings of a match that fails validation are not retried.
    Spans of different kinds may overlap and are sorted by start, then by recognizer order. Null or
    empty text has no spans. Rows are processed independently, so duplicate rows get identical
    spans. An existing ``spans`` column is overwritten.
    """
    text = null_to_empty("text")
    span_arrays = []
    for prefilter in dict.fromkeys(rec.cue for rec in recognizers):
        candidates = [
            _find_valid_matches(text, rec, i)
            for i, rec in enumerate(recognizers)
            if rec.cue == prefilter
        ]
        span_arrays.append(
            when(text.rlike(prefilter), concat(*candidates)).otherwise(
                array().cast(_SPANS_TYPE)
            )
        )
    spans = sort_array(
        F.filter(concat(*span_arrays), lambda span: span.score >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    return docs.withColumn(
        "spans",
        transform(spans, lambda span: struct(*(span[f].alias(f) for f in fields))),
    )


def masked(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Text without spans, including null, is
    returned unchanged.
    """

    def rebuild_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = inputs.wide.substr(
                (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")
            )
            return decode(concat(lit(BOM_UTF32_BE), encoded), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = inputs.ends[index]
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(element_at(inputs.ends, -1), length(inputs.wide) / 4)
        return concat(array_join(transform(inputs.spans, render_segment), ""), suffix)

    def mask_spans(pii_spans: Column) -> Column:
        # UTF-32 is fixed-width, so each segment can be sliced without scanning the preceding text.
        mask_inputs = struct(
            encode(make_valid_utf8(text), "UTF-32").alias("wide"),
            array_prepend(sort_array(pii_spans.end), lit(0).cast("long")).alias("ends"),
            pii_spans.alias("spans"),
        )
        return when(size(pii_spans) > 0, let(mask_inputs, rebuild_text)).otherwise(text)

    return let(spans, mask_spans)


def _find_valid_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a recognizer's valid matches. Offsets are prefix sums of gap and match lengths."""

    def build_spans(values: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, index: Column) -> Column:
            radius = lit(CONTEXT_CHARS)
            context = concat_ws(
                " ", right(gaps[index], radius), left(gaps[index + 1], radius)
            )
            score = (
                recognizer.score
                + CONTEXT_BONUS * _contains_any_word(context, recognizer.context)
                - CONTEXT_PENALTY * _contains_any_word(context, NEGATIVE_CONTEXT_WORDS)
            )
            span = struct(
                (ends[index + 1] - length(value)).alias("start"),
                lit(rank).alias("rank"),
                ends[index + 1].alias("end"),
                lit(recognizer.kind).alias("kind"),
                F.round(least(score, lit(1.0)), 4).alias("score"),
            )
            return when(recognizer.valid(value), span)

        return array_compact(transform(values, build_span))

    def locate_matches(parts: Column) -> Column:
        lengths = transform(
            parts.found, lambda match, i: length(parts.gaps[i]) + length(match)
        )
        return let(
            prefix_sums(lengths),
            lambda ends: build_spans(parts.found, parts.gaps, ends),
        )

    pattern = recognizer.pattern
    return let(
        struct(
            matches(text, pattern).alias("found"), split(text, pattern).alias("gaps")
        ),
        locate_matches,
    )


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    """Return 1 if the text contains any of ``words`` as a whole word (case-insensitive), else 0."""
    if not words:
        return lit(0)
    alternatives = "|".join(rf"\Q{word}\E" for word in words)
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})").cast("int")
