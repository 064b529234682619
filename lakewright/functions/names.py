"""Expressions for parsing file names and object keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

CSV_EXTENSION = ".csv"


def derive_table_name(file_name: Column) -> Column:
    """Derive a file's target table name: ``Product_Subcategories_0611.csv`` gives ``product_subcategories``."""
    return regexp_replace(
        replace(lower(file_name), lit(CSV_EXTENSION)), r"_[^_]*+\z", ""
    )


def decode_object_key(key: Column) -> Column:
    """URL-decode an object key from an event notification without failing on malformed input.

    ``+`` becomes a space, malformed escapes are left unchanged and each invalid UTF-8 sequence becomes U+FFFD.
    """
    escaped_key = regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java replaces the three bytes of an encoded surrogate with one U+FFFD; Unicode recommends one per byte.
    return url_decode(regexp_replace(escaped_key, "(?i)%ED(?=%[AB])", "%FF"))


def base_name(path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)
