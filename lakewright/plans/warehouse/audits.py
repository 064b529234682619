"""Audits for what a load does not validate: file headers, duplicate file content, the ledger and existing rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    create_map,
    datediff,
    lag,
    lit,
    lower,
    posexplode,
    replace,
    sha2,
    split,
    struct,
    transform,
    trim,
    unix_date,
)

from lakewright.functions.delimited import get_first_line, has_records
from lakewright.functions.names import derive_table_name
from lakewright.operators.columns import union_all
from lakewright.operators.keys import summarize_foreign_key, summarize_primary_key
from lakewright.operators.skew import salted_join
from lakewright.plans.warehouse.config import TableSpec
from lakewright.plans.warehouse.routing import is_routed_to
from lakewright.runtime.workspace import materialize, materialize_and_measure


def detect_header_drift(
    files: DataFrame, file_type: Column, expected_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the header fields that differ from the ``expected_columns`` for each file's ``file_type``.

    Loads bind fields by position, so a renamed or swapped column would otherwise go unnoticed.
    Quotes, surrounding spaces and case are ignored. Files of other types or without a header are skipped.
    """
    names_by_type = create_map(
        *[
            lit(part)
            for name, columns in expected_columns.items()
            for part in (name, list(columns))
        ]
    )
    header = lower(replace(get_first_line(col("content")), lit('"')))
    actual_names = transform(split(header, ","), lambda name: trim(name))
    headers = files.where(file_type.isin(*expected_columns)).withColumns(
        {"expected_name": names_by_type[file_type], "found_name": actual_names}
    )
    passthrough_columns = [name for name in files.columns if name != "content"]
    fields = headers.select(
        *passthrough_columns, posexplode(arrays_zip("expected_name", "found_name"))
    )
    mismatches = fields.where(
        ~col("col.expected_name").eqNullSafe(col("col.found_name"))
    )
    return mismatches.select(
        *passthrough_columns, (col("pos") + 1).alias("field_no"), "col.*"
    )


def find_resent_files(files: DataFrame) -> DataFrame:
    """Return the files whose content duplicates an earlier file in the same ``feed``, along with the original file.

    Files without records are skipped. The ledger deduplicates by file name, so it only catches duplicates
    flagged ``same_name``. Contents are compared by SHA-256 digest to avoid shuffling the text.
    """
    sort_key = struct("arrived_at", "file_name")
    digests = files.where(has_records(col("content"))).withColumn(
        "digest", sha2("content", 256)
    )
    digests = materialize(digests.drop("content"), "digests")
    digest_groups = digests.groupBy("feed", "digest").agg(
        F.min(sort_key).alias("original"), count("*").alias("deliveries")
    )
    duplicates = salted_join(
        digests, digest_groups.where(col("deliveries") > 1), ["feed", "digest"]
    )
    return duplicates.where(sort_key != col("original")).select(
        "file_name",
        "feed",
        "arrived_at",
        col("original.file_name").alias("original_file"),
        col("original.arrived_at").alias("original_arrived_at"),
        (lower("file_name") == lower("original.file_name")).alias("same_name"),
    )


def audit_ledger(ledger: DataFrame) -> DataFrame:
    """Return the files whose ledger entries are duplicated, name the wrong table or lack a load timestamp."""
    entries = ledger.where(col("filename").isNotNull()).withColumns(
        {
            "file_name": lower("filename"),
            "routed_table": derive_table_name(col("filename")),
        }
    )
    files = entries.groupBy("file_name", "routed_table").agg(
        count("*").alias("entries"),
        count_if(~lower("tablename").eqNullSafe(col("routed_table"))).alias(
            "wrong_table_entries"
        ),
        count_if(col("timeloaded").isNull()).alias("untimed_entries"),
        F.min("timeloaded").alias("first_loaded"),
        F.max("timeloaded").alias("last_loaded"),
    )
    return files.where("entries > 1 OR wrong_table_entries > 0 OR untimed_entries > 0")


def compute_load_freshness(ledger: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Return each table's load frequency and how many days it lags behind the most recently loaded table.

    Each file is attributed to the table that its name routes to, on the date of its earliest ledger entry.
    """
    files = ledger.groupBy(lower("filename").alias("file_name")).agg(
        F.min("timeloaded").cast("date").alias("day")
    )
    files = (
        files.dropna()
        .withColumn("table_name", derive_table_name(col("file_name")))
        .where(is_routed_to(tables))
    )
    previous_day = lag("day").over(Window.partitionBy("table_name").orderBy("day"))
    daily_counts = (
        files.groupBy("table_name", "day")
        .count()
        .withColumn("pause", datediff("day", previous_day) - 1)
    )
    load_stats = daily_counts.groupBy("table_name").agg(
        F.sum("count").alias("files"),
        count("*").alias("load_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("pause").alias("longest_pause_days"),
    )
    load_stats, metrics = materialize_and_measure(
        load_stats, "loads", latest=F.max(unix_date("last_day"))
    )
    return load_stats.withColumn(
        "days_behind", lit(metrics["latest"]).cast("int") - unix_date("last_day")
    )


def audit_integrity(
    stored_tables: Mapping[str, DataFrame], tables: Sequence[TableSpec]
) -> DataFrame:
    """Return one row per primary or foreign key constraint, summarizing its violations in ``stored_tables``.

    Spark enforces neither constraint, so use this to check pre-existing tables and those that other jobs write to.
    """
    primary_keys = {table.name: table.key for table in tables}

    def add_constraint_metadata(
        summary: DataFrame, table: TableSpec, columns: Sequence[str], parent: str | None
    ) -> DataFrame:
        return summary.select(
            lit(table.name).alias("table_name"),
            lit("foreign_key" if parent else "primary_key").alias("constraint_type"),
            lit(",".join(columns)).alias("column_names"),
            lit(parent).cast("string").alias("parent_table"),
            "*",
        )

    summaries = []
    for table in tables:
        table_df = stored_tables[table.name]
        summaries.append(
            add_constraint_metadata(
                summarize_primary_key(table_df, table.key), table, table.key, None
            )
        )
        for column, parent in table.references.items():
            summary = summarize_foreign_key(
                table_df, column, stored_tables[parent], primary_keys[parent][0]
            )
            summaries.append(add_constraint_metadata(summary, table, [column], parent))
    return union_all(summaries)
