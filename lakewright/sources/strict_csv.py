r"""Strict CSV parsing for warehouse loads, which accept a file only if every record is well formed.

Two formats are supported. In ``plain`` files every comma is a delimiter, quotes are literal
characters, ``\N`` is null and an empty field is an empty string. In ``quoted`` files commas and
line breaks inside double quotes are data, ``""`` inside them is an escaped quote, and an empty
field is null unless it is quoted. Dates are ``yyyy-MM-dd`` or ``M/d/yyyy``.

Files for multiple tables are parsed in one pass. The output has one row per record, with the file-level columns and:

- ``record_no``, starting at 1 after the header, and ``record``, the raw text;
- one struct of typed values per table, null for the records of other tables;
- ``reason``: null for a well-formed record, otherwise ``open_quote``, ``too_few_fields``,
  ``too_many_fields`` or ``bad_value``, or ``unreadable_file`` if the content could not be read;
- ``column_name`` and ``raw_value`` of the first unparseable field, for ``bad_value``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lakewright.functions import delimited
from lakewright.functions.conversion import convert_text
from lakewright.operators.records import (
    repartition_records,
    explode_split_records,
    explode_file_records,
)
from lakewright.schemas import STRING
from lakewright.sources.files import ChosenFiles

PLAIN = "plain"
QUOTED = "quoted"
BAD_VALUE = "bad_value"
UNREADABLE_FILE = "unreadable_file"


@dataclass(frozen=True, eq=False)
class FileLayout:
    """The ordered columns and file format of the source files for the table ``name``."""

    name: str
    columns: StructType
    file_format: str

    def __post_init__(self) -> None:
        if not re.fullmatch("[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"table name {self.name!r} must be a lower-case identifier, as files are routed by those"
            )
        if self.file_format not in (PLAIN, QUOTED):
            raise ValueError(
                f"table {self.name}: unknown file format {self.file_format!r}"
            )

    @property
    def values(self) -> str:
        """The name of the struct column that holds this table's typed values in parsed records."""
        return f"{self.name}_values"

    def value(self, column_name: str) -> Column:
        """Return a parsed record's typed value for ``column_name``, or null for records of other tables."""
        return col(f"{self.values}.`{column_name}`")


def parse_files(files: DataFrame, layouts: Sequence[FileLayout]) -> DataFrame:
    """Parse files supplied as rows of ``file_name``, ``table_name`` and ``content``."""
    return _parse_records(
        repartition_records(explode_file_records(files, _split_into_records(layouts))),
        layouts,
    )


def parse_selected_files(
    files: ChosenFiles, layouts: Sequence[FileLayout]
) -> DataFrame:
    """Parse selected files of any size from a directory. The file listing must include ``table_name``."""
    return _parse_records(
        explode_split_records(
            files.records(_is_quoted(layouts)), _split_into_records(layouts)
        ),
        layouts,
    )


def get_well_formed_records(
    parsed_df: DataFrame, layout: FileLayout, *leading_columns: str
) -> DataFrame:
    """Return one table's well-formed records as typed columns, preceded by ``leading_columns``."""
    is_valid_for_table = (col("table_name") == layout.name) & isnull("reason")
    return parsed_df.where(is_valid_for_table).select(
        *leading_columns, f"{layout.values}.*"
    )


def get_malformed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that a strict load rejects, with their raw text and error details."""
    return parsed_df.where(isnotnull("reason")).select(
        "file_name",
        "record_no",
        "table_name",
        "reason",
        "column_name",
        "raw_value",
        "record",
    )


def _is_quoted(layouts: Sequence[FileLayout]) -> Column:
    return col("table_name").isin(
        [layout.name for layout in layouts if layout.file_format == QUOTED]
    )


def _split_into_records(layouts: Sequence[FileLayout]) -> Column:
    content = col("content")
    return when(_is_quoted(layouts), delimited.split_quoted_records(content)).otherwise(
        delimited.lines(content)
    )


def _parse_records(records_df: DataFrame, layouts: Sequence[FileLayout]) -> DataFrame:
    # Pass the whole row through a generator at each step so that its columns are evaluated only once and codegen
    # emits a separate method per step. A single method for all steps would be too large for the JVM to compile.
    passthrough_columns = expr("* EXCEPT (table_name)")
    for step_columns in _build_parsing_steps(tuple(layouts)):
        records_df = records_df.select(
            "table_name", inline(array(struct(passthrough_columns, *step_columns)))
        )
    bad_value_position = when(col("reason") == BAD_VALUE, col("unreadable"))
    error_columns = {
        "column_name": get("names", bad_value_position),
        "raw_value": get("fields", bad_value_position),
    }
    return records_df.withColumns(error_columns).drop("fields", "names", "unreadable")


@lru_cache(maxsize=16)
def _build_parsing_steps(layouts: tuple[FileLayout, ...]) -> list[list[Column]]:
    """Build the columns added at each step of parsing a ``record``. Cached because this takes hundreds of JVM calls."""
    is_quoted = _is_quoted(layouts)
    record = col("record")
    fields = when(is_quoted, delimited.split_quoted_fields(record)).otherwise(
        delimited.split_plain_fields(record)
    )
    column_names = coalesce(
        *[
            when(col("table_name") == layout.name, lit(layout.columns.names))
            for layout in layouts
        ]
    )
    bad_value_position = coalesce(*map(_first_unreadable_position, layouts))
    malformed_reason = delimited.get_malformed_reason(
        record, array_size("fields"), size("names"), is_quoted
    )
    reason = malformed_reason.when(record.isNull(), UNREADABLE_FILE).when(
        bad_value_position.isNotNull(), BAD_VALUE
    )
    return [
        [fields.alias("fields"), column_names.alias("names")],
        *[[_typed_values(layout).alias(layout.values)] for layout in layouts],
        [reason.alias("reason"), bad_value_position.alias("unreadable")],
    ]


def _typed_values(layout: FileLayout) -> Column:
    """Convert ``fields`` to a struct matching the layout's schema, or null for records of other tables."""
    values = [
        convert_text(
            get("fields", position), field.dataType, month_first_dates=True
        ).alias(field.name)
        for position, field in enumerate(layout.columns)
    ]
    return when(col("table_name") == layout.name, struct(*values))


def _first_unreadable_position(layout: FileLayout) -> Column:
    """Return the position of the first non-null field that failed type conversion, for this table's records only."""
    first_position = when(isnull(layout.values), lit(None).cast("int"))
    for position, field in enumerate(layout.columns):
        if field.dataType != STRING:
            first_position = first_position.when(
                layout.value(field.name).isNull() & get("fields", position).isNotNull(),
                position,
            )
    return first_position
