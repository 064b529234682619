"""Select which delivered files to load and route them to tables, based on file names only.

The extension must be a lowercase ``.csv``. The rest of the name is matched case-insensitively,
so a file that is resent with different casing isn't loaded twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    lit,
    lower,
    struct,
    try_element_at,
    when,
)

from lakewright.functions.names import CSV_EXTENSION, derive_table_name
from lakewright.runtime.workspace import materialize
from lakewright.sources.strict_csv import FileLayout

LOAD = "load"
UNKNOWN_TABLE = "unknown_table"


def route_files(
    files: DataFrame, ledger: DataFrame, tables: Sequence[FileLayout]
) -> DataFrame:
    """Return each file's ``table_name`` and routing ``decision``, plus the load order and format of files to load."""
    decision = (
        when(~_is_csv(), "wrong_ending")
        .when(col("loaded"), "already_loaded")
        .when(col("file_name") != col("first.file_name"), "repeated_name")
        .when(~is_routed_to(tables), UNKNOWN_TABLE)
        .otherwise(LOAD)
    )
    position = when(col("decision") == LOAD, load_order(tables, col("table_name")))
    file_format = try_element_at(lit([table.file_format for table in tables]), position)
    return (
        _with_table_name(files.select("file_name"))
        .join(
            _group_by_lowercase_name(files, ledger),
            lower("file_name") == col("folded"),
            "left",
        )
        .select("file_name", "table_name", decision.alias("decision"))
        .withColumns({"load_order": position, "file_format": file_format})
    )


def find_unloaded_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ``.csv`` files missing from the ledger, adding ``table_name`` and dropping ``content``.

    File names are deduplicated case-insensitively, keeping the earliest arrival.
    """
    unloaded = _group_by_lowercase_name(files, ledger).where(~col("loaded"))
    return _with_table_name(unloaded.select("first.*"))


def new_files(
    files: DataFrame, ledger: DataFrame, tables: Sequence[FileLayout]
) -> DataFrame:
    """Return the files to load into ``tables``, with their ``table_name``. Only names are shuffled to select them."""
    selected = (
        find_unloaded_files(files, ledger)
        .where(is_routed_to(tables))
        .select("file_name", "table_name")
    )
    return files.join(materialize(selected, "new-files"), "file_name")


def filter_files_for_tables(
    files: DataFrame, tables: Sequence[FileLayout]
) -> DataFrame:
    """Return all ``.csv`` files routed to ``tables``, including those already loaded, with their ``table_name``."""
    return _with_table_name(files).where(_is_csv() & is_routed_to(tables))


def is_routed_to(tables: Sequence[FileLayout]) -> Column:
    """Return a predicate that is true when ``table_name`` matches one of ``tables``."""
    return col("table_name").isin([table.name for table in tables])


def load_order(tables: Sequence[FileLayout], table_name: Column) -> Column:
    """Return the 1-based position of ``table_name`` in ``tables``."""
    return array_position(lit([table.name for table in tables]), table_name).cast("int")


def _group_by_lowercase_name(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return a ``loaded`` flag and the earliest ``.csv`` file (``first``) for each lowercase name (``folded``)."""
    sort_columns = ["arrived_at", "file_name"]
    file = struct(
        *sort_columns,
        *[c for c in files.columns if c not in (*sort_columns, "content")]
    ).alias("file")
    delivered = files.where(_is_csv()).select(lower("file_name").alias("folded"), file)
    loaded_names = ledger.select(lower("filename").alias("folded"))
    grouped = delivered.unionByName(loaded_names, allowMissingColumns=True).groupBy(
        "folded"
    )
    return grouped.agg(
        bool_or(col("file").isNull()).alias("loaded"), F.min("file").alias("first")
    )


def _with_table_name(files: DataFrame) -> DataFrame:
    return files.withColumn("table_name", derive_table_name(col("file_name")))


def _is_csv() -> Column:
    return col("file_name").endswith(CSV_EXTENSION)
