"""Strict conversion of strings to typed values.

Spark's casts are lenient: they trim whitespace and accept ``2024`` as a date and ``t`` as a boolean.
Loads must reject ambiguous input, so each value's format is validated before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, regexp_replace, rpad, rtrim, when
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

# Accepted formats. Year 0000 is invalid.
_YEAR = r"(?!0000)[0-9]{4}"
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_FLOAT = _DECIMAL + r"(?:[eE][+-]?[0-9]+)?"
_BOOLEAN = r"(?i:true|false)"
_ISO_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_MONTH_FIRST_DATE = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

_TYPE_PATTERNS = (
    (IntegralType, _INTEGER),
    (DecimalType, _DECIMAL),
    (FractionalType, _FLOAT),
    (BooleanType, _BOOLEAN),
    (DateType, _ISO_DATE),
    ((TimestampNTZType, TimestampType), f"{_ISO_DATE}[ T]{_TIME}"),
)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def convert_text(
    text: Column, data_type: DataType, *, month_first_dates: bool = False
) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is not a valid value of that type.

    Decimals are rounded half away from zero, and ``char(n)`` values are padded with spaces.
    With ``month_first_dates``, dates may be formatted as ``M/d/yyyy`` as well as ``yyyy-MM-dd``.
    """
    if isinstance(data_type, CharType):
        return when(length(text) <= data_type.length, rpad(text, data_type.length, " "))
    if isinstance(data_type, VarcharType):
        return when(length(text) <= data_type.length, text)
    if isinstance(data_type, StringType):
        return text
    pattern = next(
        (
            pattern
            for type_class, pattern in _TYPE_PATTERNS
            if isinstance(data_type, type_class)
        ),
        None,
    )
    if pattern is None:
        raise ValueError(f"text cannot be converted to {data_type.simpleString()}")
    value = when(
        matches_pattern(text, pattern), text.try_cast(data_type.simpleString())
    )
    if month_first_dates and isinstance(data_type, DateType):
        year_first = regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2")
        value = value.when(
            matches_pattern(text, _MONTH_FIRST_DATE), year_first.try_cast("date")
        )
    return value


def get_storage_type(data_type: DataType) -> DataType:
    """Return the type that :func:`convert_text` produces for a declared type."""
    return StringType() if isinstance(data_type, CharType | VarcharType) else data_type


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSSZ`` as a UTC ``timestamp_ntz``, returning null for invalid input."""
    matches_format = matches_pattern(text, rf"{_ISO_DATE}T{_TIME}\.[0-9]{{3}}Z")
    return when(matches_format, rtrim(text, lit("Z")).try_cast("timestamp_ntz"))
