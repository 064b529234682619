"""Building blocks for complex array expressions that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative and preserve the element type.

    Each pass doubles the range that an element aggregates, so n elements take O(n log n) steps.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda exponent: F.pow(lit(2), exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing any with the same names. The struct is evaluated once."""
    temp_name = unique_column_name(df, "fields")
    temp_df = df.withColumn(temp_name, struct_col)
    return temp_df.withColumns(
        {
            name: col(temp_name)[name]
            for name in temp_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
