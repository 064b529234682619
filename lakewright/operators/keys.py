"""Primary and foreign key checks, implemented as aggregations and joins because Spark doesn't enforce constraints.

Keys from all tables use the same columns, ``table_name`` and ``key_value``, so one plan can validate a whole schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_json,
    when,
)

from lakewright.functions.numbers import zero_if_null

KEY_COLUMNS = ["table_name", "key_value"]


def serialize_key(key_cols: Sequence[Column]) -> Column:
    """Serialize a key as a string, or null if any of its columns is null. Composite keys become JSON arrays."""
    strings = [col.cast("string") for col in key_cols]
    return (
        strings[0]
        if len(strings) == 1
        else when(concat(*strings).isNotNull(), to_json(array(*strings)))
    )


def find_key_violations(new_keys: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return incoming keys that are null, duplicated or already stored. ``new_keys`` must include ``file_name``."""
    key_counts = new_keys.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("new_records"),
        count_distinct("file_name").alias("new_files"),
        F.min("file_name").alias("first_file"),
    )
    return (
        key_counts.join(
            stored_keys.withColumn("already_stored", lit(True)), KEY_COLUMNS, "left"
        )
        .fillna(False, ["already_stored"])
        .where(
            F.col("key_value").isNull()
            | (F.col("new_records") > 1)
            | F.col("already_stored")
        )
    )


def find_missing_references(references: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return foreign keys (``parent``, ``key_value``) with no matching parent key. Null foreign keys are allowed."""
    parents = parent_keys.select(F.col("table_name").alias("parent"), "key_value")
    return references.where(F.col("key_value").isNotNull()).join(
        parents, ["parent", "key_value"], "left_anti"
    )


def summarize_primary_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of the null and duplicate primary keys in a stored table."""
    key_counts = (
        df.groupBy(*key_cols)
        .count()
        .withColumn("key_value", serialize_key(list(map(F.col, key_cols))))
    )
    return _summarize_violations(key_counts, isnull("key_value") | (F.col("count") > 1))


def summarize_foreign_key(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return a one-row summary of the foreign keys in a stored table that have no match in ``parent_df``.

    Foreign keys are counted per value before being matched to parent keys, so skewed values add no extra cost.
    """
    references = df.select(F.col(column).alias("value"), lit(1).alias("refers"))
    keys = parent_df.select(parent_key, lit(0))
    counts = (
        references.union(keys)
        .groupBy("value")
        .agg(F.sum("refers").alias("count"), F.min("refers").alias("lone"))
    )
    counts = counts.withColumn("key_value", serialize_key([F.col("value")]))
    return _summarize_violations(counts, isnotnull("value") & (F.col("lone") == 1))


def _summarize_violations(key_counts: DataFrame, is_violation: Column) -> DataFrame:
    return key_counts.agg(
        zero_if_null(F.sum("count")).alias("rows_checked"),
        zero_if_null(F.sum(when(is_violation, F.col("count")))).alias("violating_rows"),
        count_if(is_violation).alias("violating_values"),
        F.min(when(is_violation, F.col("key_value"))).alias("example_value"),
    )
