"""Helpers for selecting, renaming and casting columns."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, btrim, col, explode, lit
from pyspark.sql.types import DataType, StringType, StructType

from lakewright.functions.conversion import convert_text

_ASCII_WHITE_SPACE = " \t\n\v\f\r"


class MissingColumnsError(ValueError):
    """Raised when columns required by a mapping or a declared schema are missing."""


class ColumnMapping(NamedTuple):
    """A mapping that renames column ``source`` to ``target`` and casts it to ``data_type``."""

    source: str
    target: str
    data_type: DataType


def mapping_from_schema(schema: StructType) -> list[ColumnMapping]:
    """Build a mapping that reads each field of ``schema`` from the source column of the same name."""
    return [ColumnMapping(field.name, field.name, field.dataType) for field in schema]


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` unless all ``required`` names are in ``available``, ignoring case."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")


def apply_mapping(
    df: DataFrame,
    mapping: Sequence[ColumnMapping],
    *,
    keep: Sequence[str] = (),
    trim: bool = True,
) -> DataFrame:
    """Rename and cast the mapped columns, and drop all others except those in ``keep``.

    Values that cannot be cast become null. With ``trim``, strings are trimmed before being cast to another type.
    """
    require_columns(df.columns, [entry.source for entry in mapping])
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def cast_column(entry: ColumnMapping) -> Column:
        value = quoted_col(entry.source)
        source_type = source_types[entry.source.lower()]
        if source_type == entry.data_type:
            return value
        if isinstance(source_type, StringType):
            return convert_text(
                btrim(value, lit(_ASCII_WHITE_SPACE)) if trim else value,
                entry.data_type,
            )
        return value.try_cast(entry.data_type)

    return df.select(
        *[cast_column(entry).alias(entry.target) for entry in mapping], *keep
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``, failing on missing columns or incompatible types."""
    require_columns(df.columns, schema.names)
    return df.to(schema)


def quoted_col(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With ``withColumn``, the optimizer inlines the expression into every downstream filter that references the
    column. It cannot push those filters through a generator, so this explodes a single-element array instead.
    """
    return df.select("*", explode(array(expression)).alias(name))


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )
