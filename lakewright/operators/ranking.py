"""Exact order statistics that avoid shuffling a large group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    create_map,
    explode,
    floor,
    lit,
    row_number,
    struct,
    when,
)

from lakewright.functions.numbers import zero_if_null
from lakewright.operators.sequences import SUM, Sequences
from lakewright.runtime.workspace import checkpoint


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each upstream task sends at most ``n`` rows per key.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= n)


def greatest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the greatest row per key by ``order``. The other columns break ties, and nulls sort lowest."""
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(*rows.columns)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per key with exact, linearly interpolated quantiles of its non-null values.

    ``quantiles`` and ``sums`` are keyed by output column name; the sums cover all rows of the key and
    need no extra pass. Spark's ``percentile`` holds a key's values in one task's memory. This function instead
    counts each distinct value and uses cumulative counts to find the value at a given position.
    """
    sums = sums or {}
    value_counts = rows.groupBy(*keys, col(value_col).alias("_value")).agg(
        count(value_col).alias("_count"),
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
    )
    cumulative_counts = (
        Sequences.of(checkpoint(value_counts), keys, ["_value"])
        .before("_below", SUM, col("_count"))
        .after("_above", SUM, col("_count"))
        .rows
    )
    first_position = zero_if_null("_below")
    last_position = first_position + col("_count") - 1

    def value_at(position: Column) -> Column:
        return F.max(
            when(
                position.between(first_position, last_position),
                col("_value").cast("double"),
            )
        )

    def interpolate_quantile(probability: float) -> Column:
        position = (last_position + zero_if_null("_above")) * probability
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sums],
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
    )


def compute_quantile_boundaries(
    rows: DataFrame, measures: Mapping[str, Column], num_buckets: int
) -> dict[str, dict[int, object]]:
    """Return the minimum value of each non-empty quantile bucket for each numeric measure.

    A value's zero-based bucket is ``floor(num_buckets * rows with a smaller value / all rows)``. At most
    ``num_buckets`` values are collected per measure, enough to bucket every row without a global sort or a join.
    """
    by_name = create_map(
        *[part for name, value in measures.items() for part in (lit(name), value)]
    )
    counts = checkpoint(
        rows.select(explode(by_name).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    cumulative_counts = (
        Sequences.of(counts, ["measure"], ["value"])
        .before("below", SUM, col("count"))
        .rows
    )
    bucket = call_function(
        "div", zero_if_null("below") * num_buckets, lit(max(rows.count(), 1))
    )
    boundaries = {name: {} for name in measures}
    for name, bucket_id, lower_bound in (
        cumulative_counts.groupBy("measure", bucket).agg(F.min("value")).collect()
    ):
        boundaries[name][bucket_id] = lower_bound
    return boundaries
