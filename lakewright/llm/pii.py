"""PII detection and masking using only built-in Spark functions.

A regex finds candidate spans, a checksum or range check validates them, and context words raise or lower their scores.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from lakewright.llm.expressions import let, prefix_scan

MIN_SCORE = 0.5
_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.3, 0.2
# Words that usually indicate a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    The leftmost non-overlapping matches of ``pattern`` that pass ``confirm`` get the base ``score``, which is boosted
    if a ``context`` word is nearby. ``needs`` is a cheap prefilter regex: texts that do not match it are skipped.
    Spans from a ``fallback`` recognizer are dropped if they are contained in another span.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    needs: str = "[0-9]"
    fallback: bool = False


def passes_luhn(number: Column) -> Column:
    """Check whether a string has 13 to 19 digits with a valid Luhn check digit."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (index_from_right % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    total = aggregate(
        transform(split(reverse(_extract_digits(number)), ""), weight_digit),
        lit(0),
        operator.add,
    )
    return when(
        length(_extract_digits(number)).between(13, 19), total % 10 == 0
    ).otherwise(False)


def passes_mod_97(iban: Column) -> Column:
    """Check the length and ISO 7064 check digits of an IBAN made of uppercase letters, digits and spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(iban, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    return length(compact).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _has_phone_length(number: Column) -> Column:
    return length(_extract_digits(number)).between(9, 15)


def _is_valid_ssn(number: Column) -> Column:
    return ~number.rlike("^(000|666|9)|-00-|-0000$")


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "kreditkarte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# The possessive quantifiers and lookbehinds do not change what matches. They prevent deep recursion and
# repeated scans in Java's regex engine on very long runs of digits or letters.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.9,
        ("contact", "correo", "courriel", "email", "kontakt", "mail"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.7,
        ("address", "host", "ip", "server"),
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9]){12,}+", passes_luhn, 0.8, _CARD_CONTEXT_WORDS
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_phone_length,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        passes_mod_97,
        0.8,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_valid_ssn,
        0.3,
        ("social", "ssn"),
    ),
    # The patterns above merge a card or phone number with any adjacent number.
    Recognizer(
        "listed_card",
        r"(?<![A-Za-z0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![A-Za-z0-9])",
        passes_luhn,
        0.6,
        _CARD_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "area_phone",
        r"(?:\+1 )?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
        _has_phone_length,
        0.6,
        _PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"(?<![A-Za-z0-9+./-])[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}+(?![A-Za-z0-9])",
        _has_phone_length,
        0.3,
        _PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
)


def with_pii_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with the PII in each full text that scores at least ``min_score``, ordered by start.

    A span has ``kind``, ``start``, ``end`` (zero-based code point offsets, end exclusive) and ``score``. Spans of
    different kinds may overlap. Ties on start are broken by longest span first, then by recognizer order.

    Null or empty texts have no spans. Rows are processed independently and none are dropped; empty input gives an
    empty result. Other columns pass through, and an existing ``spans`` column is replaced.
    """
    return docs.withColumn(
        "spans", _detect_spans(col(text_column), recognizers, min_score)
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span that :func:`with_pii_spans` detects with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder that uses the first span's kind. Null texts, texts without
    spans, all other columns and the row count are unchanged.
    """
    text = col(text_column)

    def apply_mask(spans: Column) -> Column:
        # UTF-32 is fixed-width, so substrings can be extracted without scanning from the start of the text.
        masked_text = let(
            encode(text, "UTF-32"), lambda utf32_text: _mask_spans(utf32_text, spans)
        )
        return when(size(spans) > 0, masked_text).otherwise(text)

    return docs.withColumn(
        text_column, let(_detect_spans(text, recognizers, min_score), apply_mask)
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    candidate_groups = []
    for prefilter, group in groupby(
        enumerate(recognizers), key=lambda entry: entry[1].needs
    ):
        candidates = concat(
            *[
                _find_candidate_spans(text, recognizer, rank)
                for rank, recognizer in group
            ]
        )
        candidate_groups.append(
            when(text.rlike(prefilter), candidates).otherwise(array())
        )

    def drop_contained_fallbacks(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: ~span.fallback | (span.end > max_ends[i])
            )

        return let(_running_max_end(spans), filter_spans)

    accepted = sort_array(
        F.filter(concat(*candidate_groups), lambda span: span.score >= min_score)
    )
    return transform(
        let(accepted, drop_contained_fallbacks),
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end", "score")]
        ),
    )


def _find_candidate_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return all matches as sortable spans, with a null score for those that fail validation.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            context_chars = lit(_CONTEXT_CHARS)
            context = concat_ws(
                " ", right(gaps[i], context_chars), left(gaps[i + 1], context_chars)
            )
            positive_hit = _mentions(context, recognizer.context)
            negative_hit = _mentions(context, _NEGATIVE_CONTEXT_WORDS)
            score = F.round(
                least(
                    recognizer.score + _SUPPORT * positive_hit - _DOUBT * negative_hit,
                    lit(1.0),
                ),
                2,
            )
            return struct(
                (ends[i] - length(match)).alias("start"),
                (-ends[i]).alias("longest_first"),
                lit(rank).alias("rank"),
                ends[i].alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(recognizer.confirm(match), score).alias("score"),
                lit(recognizer.fallback).alias("fallback"),
            )

        return transform(matches, build_span)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return let(
            prefix_scan(offset_deltas, operator.add),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _mentions(text: Column, words: Sequence[str]) -> Column:
    """Return 1 if the text contains any of the words (case-insensitive), otherwise 0."""
    return (
        text.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})").cast("int")
        if words
        else lit(0)
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans.end, 0), greatest)


def _mask_spans(utf32_text: Column, spans: Column) -> Column:
    def decode_slice(start: Column, end: Column) -> Column:
        # Decoding strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
        return decode(
            concat(
                lit(_BYTE_ORDER_MARK),
                utf32_text.substr(4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def build_masked_text(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= max_ends[i],
                concat(decode_slice(max_ends[i], span.start), placeholder),
            )

        suffix = decode_slice(
            element_at(max_ends, -1), shiftright(length(utf32_text), 2)
        )
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(_running_max_end(spans), build_masked_text)
