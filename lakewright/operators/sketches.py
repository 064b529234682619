"""Approximate statistics using bounded-memory sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

# 2^14 HyperLogLog registers: at most about 8 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14
# Partial aggregates are first merged into this many buckets, so that no single task has to merge them all.
_MERGE_BUCKETS = 256


def distinct_sketch(value: Column) -> Column:
    """Aggregate a column of any type into a mergeable HyperLogLog sketch of its distinct non-null values."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: exact null and empty-string counts, max length, approximate distinct count."""

    def build_metrics(field: StructField) -> Column:
        length = (
            F.length(field.name)
            if isinstance(field.dataType, StringType)
            else lit(None).cast("int")
        )
        empty_count = (
            count_if(length == 0)
            if isinstance(field.dataType, StringType)
            else lit(None).cast("bigint")
        )
        sketch = distinct_sketch(col(field.name))
        return struct(
            lit(field.name), count(field.name), empty_count, F.max(length), sketch
        )

    aggs = [
        count("*").alias("rows"),
        array(*map(build_metrics, df.schema)).alias("columns"),
    ]
    # Union with an aggregate over zero rows so that the columns of an empty table are still reported.
    partials = (
        df.groupBy(_merge_bucket_id())
        .agg(*aggs)
        .drop("_merger")
        .union(df.limit(0).agg(*aggs))
    )
    stats = partials.select(
        "rows",
        inline("columns").alias(
            "column_name", "values", "empties", "longest", "sketch"
        ),
    )
    return stats.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("values")).alias("null_count"),
        F.sum("empties").alias("empty_count"),
        F.max("longest").alias("max_length"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_values"),
    )


def find_frequent_items(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return a column's frequent values as ``item``, ``estimated_count`` and the exact ``total``.

    Every value with a relative frequency of at least ``support`` is reported, and none below ``support / 2``.
    Count errors are under ``total * support / 2``. Misra-Gries sketches keep memory independent of cardinality.
    """
    # A sketch overestimates by at most 3.5 * total / num_counters, here under total * support / 4.
    num_counters = int(16 / support)
    partials = (
        df.where(col(column).isNotNull())
        .groupBy(_merge_bucket_id())
        .agg(
            expr(f"approx_top_k_accumulate({column}, {num_counters})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark's sketch merge cannot handle empty input.
    merged = partials.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    items = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {int(2 / support)})")), "total"
    )
    frequent_items = items.where(col("count") >= 0.75 * support * col("total"))
    return frequent_items.select("item", col("count").alias("estimated_count"), "total")


def _merge_bucket_id() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_BUCKETS)).alias("_merger")
