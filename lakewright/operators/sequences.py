"""Skew-tolerant window calculations over the ordered rows of each key.

A window shuffles all rows of a key to one task, so only regular keys use a plain window here.
Hot keys are range-partitioned into consecutive slices; each slice is windowed independently
and then combined with an aggregate of the preceding or following slices.

In both cases the task count scales with the row count, so memory per task does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    least,
    lit,
    spark_partition_id,
    struct,
)

from lakewright.operators.skew import estimate_group_sizes
from lakewright.runtime.sizes import rows_per_task, num_tasks_for_rows
from lakewright.runtime.workspace import materialize
from lakewright.session import (
    SHUFFLE_PARTITIONS_SETTING,
    setting,
    get_shuffle_partitions,
)

_SLICE = "_slice"
_CARRY = "_carry"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function and a combiner that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within each key."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        sized_by: DataFrame | None = None,
    ) -> Sequences:
        """Detect hot keys and range-partition them into slices.

        Group sizes are sampled from ``df``, or from ``sized_by``, a cheaper DataFrame in which the same
        keys occur at least as often. If ``keys`` is empty, all rows form one sequence.
        """
        if not keys:
            return cls.of(df.withColumn("_all", lit(0)), ["_all"], order)
        return cls._arranged(df, keys, order, df if sized_by is None else sized_by)

    @classmethod
    def merging_ties(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggs: Column
    ) -> Sequences:
        """Like :meth:`of`, but first deduplicate on ``keys`` and ``order``, computing the other columns with ``aggs``.

        Regular keys are deduplicated and windowed in the same task, which saves a shuffle.
        """

        def deduplicate(subset: DataFrame) -> DataFrame:
            return (
                subset.groupBy(*keys, *order).agg(*aggs)
                if aggs
                else subset.select(*keys, *order).distinct()
            )

        return cls._arranged(df, keys, order, df, deduplicate)

    @classmethod
    def _arranged(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Sequences:
        spark = df.sparkSession
        is_hot_key, hot_row_count, regular_row_count = estimate_group_sizes(
            sized_by, keys
        )
        regular_df = df if is_hot_key is None else df.where(~is_hot_key)
        if regular_row_count > rows_per_task(spark):
            # By default Spark sizes tasks by compressed bytes, far less than the memory needed to hash and sort rows.
            regular_df = regular_df.repartition(
                num_tasks_for_rows(spark, regular_row_count), *keys
            )
        elif deduplicate:
            regular_df = regular_df.repartition(*keys)
        whole = deduplicate(regular_df) if deduplicate else regular_df
        if is_hot_key is None:
            return cls(tuple(keys), tuple(order), whole)
        hot_df = (
            deduplicate(df.where(is_hot_key)) if deduplicate else df.where(is_hot_key)
        )
        slices = max(
            num_tasks_for_rows(spark, hot_row_count), get_shuffle_partitions(spark)
        )
        return cls(
            tuple(keys),
            tuple(order),
            whole,
            _assign_range_slices(hot_df, [*keys, *order], slices),
            slices,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return self.per_key(lambda df: df.drop("_all"))

    def per_key(self, summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``summarize`` to all rows. It must process each key independently; regular keys need no shuffle."""
        summary = summarize(self.whole)
        return (
            summary
            if self.sliced is None
            else summary.unionByName(summarize(self.sliced.drop(_SLICE)))
        )

    def where(self, condition: Column) -> Sequences:
        """Filter rows by ``condition``; subsequent operations see only the matching rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def previous(self, name: str, *columns: str) -> Sequences:
        """Add a struct of the previous row's order columns and ``columns`` (lag), null for a key's first row."""
        row = struct(*self.order, *columns)
        return self._add(name, row, MAX, asc, lag(row).over)

    def following(self, name: str, *columns: str) -> Sequences:
        """Add a struct of the next row's order columns and ``columns`` (lead), null for a key's last row."""
        row = struct(*self.order, *columns)
        return self._add(name, row, MIN, desc, lag(row).over)

    def before(self, name: str, agg: MergeableAggregate, value: Column) -> Sequences:
        """Add the aggregate of ``value`` over all preceding rows of the key, null if there are none."""
        return self._add(
            name,
            value,
            agg,
            asc,
            lambda window: agg.aggregate(value).over(_preceding_rows(window)),
        )

    def after(self, name: str, agg: MergeableAggregate, value: Column) -> Sequences:
        """Add the aggregate of ``value`` over all following rows of the key, null if there are none."""
        return self._add(
            name,
            value,
            agg,
            desc,
            lambda window: agg.aggregate(value).over(_preceding_rows(window)),
        )

    def _add(
        self,
        name: str,
        value: Column,
        agg: MergeableAggregate,
        direction: Callable[[str], Column],
        window_fn: Callable[[WindowSpec], Column],
    ) -> Sequences:
        order = [direction(column) for column in self.order]
        whole = self.whole.withColumn(
            name, window_fn(Window.partitionBy(*self.keys).orderBy(*order))
        )
        if self.sliced is None:
            return replace(self, whole=whole)

        # Small enough to broadcast: one row per (hot key, slice) pair, which is fewer than hot keys plus slices.
        slice_id = struct(*self.keys, _SLICE)
        preceding_slices = _preceding_rows(
            Window.partitionBy(*self.keys).orderBy(direction(_SLICE))
        )
        prefix_aggs = (
            self.sliced.groupBy(*self.keys, _SLICE)
            .agg(agg.aggregate(value).alias(_CARRY))
            .select(
                slice_id.alias("_slice_id"),
                agg.aggregate(col(_CARRY)).over(preceding_slices).alias(_CARRY),
            )
        )
        sliced = (
            self.sliced.repartitionById(self.slices, _SLICE)
            .withColumn(
                name, window_fn(Window.partitionBy(_SLICE, *self.keys).orderBy(*order))
            )
            .join(broadcast(prefix_aggs), slice_id == col("_slice_id"))
            .withColumn(name, agg.combine(col(name), col(_CARRY)))
            .drop("_slice_id", _CARRY)
        )
        return replace(self, whole=whole, sliced=sliced)


def with_global_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-based index to distinct rows in ascending order, without a single-partition sort."""
    indexed = Sequences.of(df, [], df.columns).before(index_col, SUM, lit(1)).rows
    return indexed.withColumn(index_col, coalesce(index_col, lit(0)))


def _assign_range_slices(
    df: DataFrame, order: Sequence[str], num_slices: int
) -> DataFrame:
    """Assign slice IDs by range partitioning. Range bounds are sampled, so the IDs are materialized before use."""
    partitioned = df.repartitionByRange(num_slices, *order)
    # The deduplication shuffle takes its partition count from the session config.
    with setting(df.sparkSession, SHUFFLE_PARTITIONS_SETTING, str(num_slices)):
        return materialize(
            partitioned.withColumn(_SLICE, spark_partition_id()), "slices"
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
