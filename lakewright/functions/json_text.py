"""Strict validation of JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, lit, xxhash64

# Spark's reader accepts these JSON extensions by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: Column) -> Column:
    """Check whether the entire string is exactly one JSON value.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text
    is wrapped in an array, followed by its own checksum as a sentinel. The checksum only parses
    as the second and last element if the text was a single value.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), checksum, lit('"]'))
    trailing_elements = F.slice(from_json(wrapped, "array<string>", STRICT_JSON), 2, 2)
    return trailing_elements.eqNullSafe(array(checksum))
