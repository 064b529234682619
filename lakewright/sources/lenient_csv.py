r"""Permissive CSV reader that loads every record, including malformed ones.

Lines end in LF or CRLF. Each non-empty line after the header is a record, and fields map to columns by position.
A field may be enclosed in double quotes, inside which ``\"`` and ``\\`` escape a quote and a backslash.
Empty, missing and unparseable fields become null, and extra fields are dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from lakewright.functions.conversion import convert_text
from lakewright.functions.delimited import split_backslash_fields, lines
from lakewright.operators.columns import with_column_once
from lakewright.operators.records import repartition_records, explode_file_records
from lakewright.sources.files import ChosenFiles, list_files

FIELD_OUTCOMES = ("missing", "empty", "unreadable", "readable")


def read_lenient_csv(
    spark: SparkSession, path: str, schema: StructType, *, with_file_name: bool = False
) -> DataFrame:
    """Read a CSV file, or every file in a directory, using ``schema``. Large files are split across tasks."""
    chunks_df = ChosenFiles(list_files(spark, path)).lines(skip_header=True)
    records_df = chunks_df.select(
        "file_name", explode(lines(col("content"))).alias("record")
    )
    fields_df = with_column_once(
        records_df, "fields", split_backslash_fields(col("record"))
    )
    columns = [
        convert_text(_non_empty_field(position), field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
    return (
        fields_df.select("file_name", *columns)
        if with_file_name
        else fields_df.select(*columns)
    )


def build_parse_quality_report(files: DataFrame, schema: StructType) -> DataFrame:
    """Summarize lenient parsing outcomes for each column of each file in ``files`` (``file_name``, ``content``).

    Returns one row per file and column, with a record count for each of ``FIELD_OUTCOMES``
    and ``long_records``, the number of records in the file that have extra fields.
    """
    records_df = explode_file_records(
        files.select("file_name", "content"),
        lines(col("content")),
        keep_empty_files=True,
    )
    records_df = with_column_once(
        repartition_records(records_df), "fields", split_backslash_fields(col("record"))
    )

    count_exprs = []
    for position, field in enumerate(schema):
        raw_value = get("fields", position)
        non_empty_value = _non_empty_field(position)
        parsed_value = convert_text(non_empty_value, field.dataType)
        count_exprs.append(
            struct(
                lit(field.name),
                count(raw_value),
                count(non_empty_value),
                count(parsed_value),
            )
        )
    file_counts_df = records_df.groupBy("file_name").agg(
        count("record").alias("records"),
        count_if(array_size("fields") > len(schema)).alias("long_records"),
        array(*count_exprs).alias("tallies"),
    )
    column_counts_df = file_counts_df.select(
        "*", inline("tallies").alias("column_name", "present", "filled", "readable")
    )
    return column_counts_df.select(
        "file_name",
        "column_name",
        (col("records") - col("present")).alias("missing"),
        (col("present") - col("filled")).alias("empty"),
        (col("filled") - col("readable")).alias("unreadable"),
        "readable",
        "long_records",
    )


def _non_empty_field(position: int) -> Column:
    """Return the element of ``fields`` at ``position``, or null if it is missing or empty."""
    return expr(f"nullif(get(fields, {position}), '')")
