"""Finding and splitting groups that are too large for one task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lakewright.runtime.sizes import estimate_size_bytes, fits_broadcast, rows_per_task
from lakewright.session import get_shuffle_partitions

_SAMPLED_ROWS_PER_LARGE_GROUP = 200
# About the least that a row takes in compressed Parquet.
_MIN_BYTES_PER_ROW = 8
# Salts are hashed to tasks, so it takes several for each task to get about the same share.
_SALTS_PER_TASK = 4


class GroupSizes(NamedTuple):
    """A condition that holds for the oversized groups, None if there are none, and the rows in and outside them."""

    large: Column | None = None
    large_rows: int = 0
    ordinary_rows: int = 0


def estimate_group_sizes(
    rows: DataFrame, keys: Sequence[str], *, most_groups: int | None = None
) -> GroupSizes:
    """Find the oversized groups of ``rows``, or only the ``most_groups`` largest. Both counts are 0 if all fit a task.

    Sizes are estimated from a thin sample of the key columns. They only steer where rows
    are processed, so an error costs time and never changes a result.
    """
    limit = rows_per_task(rows.sparkSession)
    if estimate_size_bytes(rows) < limit * _MIN_BYTES_PER_ROW:
        return GroupSizes()
    fraction = min(1.0, _SAMPLED_ROWS_PER_LARGE_GROUP / limit)
    fingerprint = xxhash64(*keys)
    sampled = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(fingerprint.alias("fingerprint"))
    )
    oversized = (
        sampled.rollup("fingerprint").count().where(col("count") > limit * fraction)
    )
    if most_groups is not None:
        oversized = oversized.orderBy(desc("count")).limit(most_groups + 1)
    sizes = {group: round(count / fraction) for group, count in oversized.collect()}
    # A hash is never null, so null marks the rollup's total.
    all_rows = sizes.pop(None, 0)
    large_rows = sum(sizes.values())
    return GroupSizes(
        fingerprint.isin(list(sizes)) if sizes else None,
        large_rows,
        max(all_rows - large_rows, 0),
    )


def build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """A condition on ``keys`` that holds for the oversized groups of ``rows``, or None if there are none.

    At most one group per shuffle partition is picked: any further one is smaller than an average partition.
    """
    return estimate_group_sizes(
        rows, keys, most_groups=get_shuffle_partitions(rows.sparkSession)
    ).large


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sized_by: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join in which the ``facts`` of an oversized key are dealt out over all tasks.

    A ``lookup`` within the broadcast limit needs no shuffle and so no salt. Of a larger one, only the rows of the
    oversized keys are copied, once per salt. The salt follows from the fact and the partition it comes from:
    that scatters even exact copies, and unlike with a random salt, a retried task sends each row where it went before.
    Sizes are sampled from ``facts``, or from ``sized_by`` where a cheaper frame has the same keys as often.
    For wide facts, ``salt_by`` names the few columns that are enough to tell them apart.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    large = (
        None
        if fits_broadcast(lookup)
        else build_hot_key_condition(facts if sized_by is None else sized_by, keys)
    )
    if large is None:
        return facts.join(lookup, list(keys), how)
    salts = _SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    scatter = F.hash(*(salt_by or facts.columns)).cast("bigint") + spark_partition_id()
    salt = pmod(scatter, lit(salts)).cast("int")
    name = "_salt"
    taken = {column.lower() for column in (*facts.columns, *lookup.columns)}
    while name in taken:
        name += "_"
    salted = facts.withColumn(name, when(large, salt).otherwise(0))
    copied = lookup.withColumn(
        name, explode(sequence(lit(0), when(large, salts - 1).otherwise(0)))
    )
    return salted.join(copied, [*keys, name], how).drop(name)
