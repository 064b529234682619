"""Split comma-separated text into records and fields.

Spark's CSV reader exposes neither field counts nor record numbers, so jobs that
report malformed records split the text themselves. All regex quantifiers are
possessive: matching takes linear time and constant stack space, regardless of value length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)

# The field value that represents null in unquoted delimited text.
PLAIN_NULL_MARKER = r"\N"

_LINE = r"(?:[^\r\n]++|\r(?!\n))++"
_QUOTED_RECORD = r'(?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?+)++'
_QUOTED_FIELD = r'\G((?:[^",]++|"[^"]*+")*+),'
_QUOTED_SEGMENT = r'"((?:[^"]++|"")*+)"'
_BACKSLASH_ENCLOSED = r'"((?:[^"\\]++|\\.)*+)"'
_BACKSLASH_FIELD = rf"(?s)\G({_BACKSLASH_ENCLOSED}|[^,]*+),"


def lines(content: Column) -> Column:
    """Split text into non-empty lines, without their LF or CRLF terminators."""
    return regexp_extract_all(content, lit(_LINE), 0)


def get_first_line(content: Column) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return regexp_substr(content, lit(_LINE))


def has_records(content: Column) -> Column:
    """Check whether the text has a non-empty line after its header."""
    return content.rlike(rf"\A(?:\r?\n)*+{_LINE}(?:\r?\n)++{_LINE}")


def split_quoted_records(content: Column) -> Column:
    """Split like :func:`lines`, but preserve newlines inside double quotes. An unclosed quote consumes the rest."""
    return regexp_extract_all(content, lit(_QUOTED_RECORD), 0)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record has an unclosed quote, i.e. an odd number of double quotes."""
    quote_count = octet_length(record) - octet_length(replace(record, lit('"')))
    return quote_count.bitwiseAND(1) == 1


def get_malformed_reason(
    record: Column,
    field_count: Column,
    expected_count: Column,
    quoted: Column | bool = True,
) -> Column:
    """Return ``open_quote``, ``too_few_fields`` or ``too_many_fields`` for a malformed record, otherwise null."""
    return (
        when(lit(quoted) & has_unclosed_quote(record), "open_quote")
        .when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
    )


def split_plain_fields(record: Column) -> Column:
    r"""Split on every comma. Quotes are literal, ``\N`` is null and an empty field is an empty string."""
    return transform(
        split(record, ","), lambda field: when(field != PLAIN_NULL_MARKER, field)
    )


def split_quoted_fields(record: Column) -> Column:
    """Split on commas outside quotes, treating ``""`` as an escaped quote. Only an unquoted empty field is null."""

    def unquote(field: Column) -> Column:
        inner = replace(
            regexp_replace(field, _QUOTED_SEGMENT, "$1"), lit('""'), lit('"')
        )
        return when(field.contains('"'), inner).when(field != "", field)

    return transform(_split_raw_fields(record, _QUOTED_FIELD), unquote)


def split_backslash_fields(record: Column) -> Column:
    r"""Split on commas outside quoted fields, and unescape ``\"`` and ``\\`` inside them."""

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, rf"(?s)\A{_BACKSLASH_ENCLOSED}\z", "$1")
        return when(
            field.startswith('"'), regexp_replace(inner, r'\\(["\\])', "$1")
        ).otherwise(field)

    unquoted = transform(_split_raw_fields(record, _BACKSLASH_FIELD), unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _split_raw_fields(record: Column, field_pattern: str) -> Column:
    """Split a record into raw fields. Most records contain no quotes, and a plain split is much faster for them."""
    matched_fields = regexp_extract_all(concat(record, lit(",")), lit(field_pattern), 1)
    return when(record.contains('"'), matched_fields).otherwise(split(record, ","))
