"""Helpers for registering and writing external catalog tables."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakewright.operators.columns import conform_to_schema
from lakewright.runtime import filesystem
from lakewright.sinks.folders import validate_write_mode, write_folder
from lakewright.sources.tables import find_parquet


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    *,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Create an external table over ``path`` if it does not exist. ``options`` are passed to the format's reader."""
    options = {**(options or {}), "path": filesystem.qualify_path(spark, path)}
    options_sql = ", ".join(f"{name} {{{name}}}" for name in options)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    # Escape braces in column names and comments, since spark.sql treats them as placeholders.
    columns_ddl = schema.toDDL().replace("{", "{{").replace("}", "}}")
    definition = f"({columns_ddl}) USING {file_format} OPTIONS ({options_sql}) {partition_clause}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition}", **options)


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Sync a table's partition metadata with the partitions in storage."""
    spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def write_table(
    df: DataFrame,
    table: str,
    mode: str,
    *,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    add_columns: bool = False,
) -> None:
    """Write to a table's location, registering the table if it is new.

    A new table is stored at ``path``, or under its database's location by default. An existing table keeps
    its location, partitioning and column types. ``add_columns`` enables schema evolution: new columns are
    added to the table, and columns missing from ``df`` are filled with nulls.
    """
    spark = df.sparkSession
    mode = validate_write_mode(mode, partition_by)
    if spark.catalog.tableExists(table):
        metadata = describe_table(spark, table)
        path = metadata["location"]
        existing_partitioning = metadata.get("partition_columns", [])
        if existing_partitioning != list(partition_by):
            raise ValueError(
                f"{table} is partitioned by {existing_partitioning}, not by {list(partition_by)}"
            )
        if add_columns:
            add_new_columns(spark, table, df.schema)
            df = df.to(spark.table(table).schema)
        df = conform_to_schema(df, spark.table(table).schema)
    else:
        path = path or get_default_location(spark, table)
    write_folder(df, path, mode, partition_by=partition_by)
    register_table(spark, table, path, df.schema, partition_by)
    if partition_by:
        sync_partitions(spark, table)
    spark.catalog.refreshTable(table)


def add_new_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    """Add the columns of ``schema`` that the table is missing. They are null in existing rows."""
    existing_columns = set(spark.table(table).columns)
    new_fields = StructType(
        [field for field in schema if field.name not in existing_columns]
    )
    if new_fields:
        spark.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
        )


def with_stored_columns(df: DataFrame, path: str) -> DataFrame:
    """Add a null column for each column that exists in a Parquet file under ``path`` but not in ``df``."""
    stored_df = find_parquet(df.sparkSession, path, merge_schemas=True)
    missing = (
        []
        if stored_df is None
        else [field for field in stored_df.schema if field.name not in df.columns]
    )
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in missing
    ]
    return df.select("*", *null_columns)


def describe_table(spark: SparkSession, table: str) -> dict:
    """Return the catalog metadata of a table or view, such as its ``type``, ``provider`` and ``location``."""
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").collect()[0][0]
    )


def get_default_location(spark: SparkSession, table: str) -> str:
    """Return a table's default path under its database's location."""
    database, _, name = table.rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{name}"
