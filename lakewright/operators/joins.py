"""Join helpers shared across jobs.

None of them forces a broadcast. Spark broadcasts a side only after checking its size
against ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakewright.runtime.sizes import fits_broadcast


def join_role_playing_dimension(
    facts: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    dimension_key: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Inner-join ``facts`` to a role-playing dimension on ``foreign_key`` = ``dimension_key``.

    ``aliases`` maps the dimension columns to keep, including ``dimension_key``, to their names in this role.
    """
    aliased_dimension = dimension.select(
        *[col(source).alias(target) for source, target in aliases.items()]
    )
    return facts.join(
        aliased_dimension, col(foreign_key) == col(aliases[dimension_key])
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``, treating nulls as equal."""
    return _null_safe_join(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose join key does not exist in ``right``, treating nulls as equal."""
    return _null_safe_join(left, right, keys, "left_anti")


def prefilter_by_join_key(
    history: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Drop unmatched ``history`` rows before an inner join with ``incoming``, to avoid shuffling them.

    The filter applies only when ``incoming`` is too large to broadcast but its distinct keys are not.
    """
    keys = incoming.select(key).distinct()
    return (
        history.join(keys, key, "left_semi")
        if not fits_broadcast(incoming) and fits_broadcast(keys)
        else history
    )


def distinct_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the distinct ``incoming`` rows not in the much larger ``existing``. The ``key`` column must be non-null.

    An anti-join would shuffle all existing rows. Only those that share a key with an incoming row can be
    duplicates, and a scan finds them without a shuffle as long as the incoming keys can be broadcast.
    """
    possible_duplicates = existing.join(
        incoming.select(key).distinct(), key, "left_semi"
    )
    combined = incoming.withColumn("_stored", lit(False)).unionByName(
        possible_duplicates.withColumn("_stored", lit(True))
    )
    return (
        combined.groupBy(*incoming.columns)
        .agg(F.max("_stored").alias("_stored"))
        .where("NOT _stored")
        .drop("_stored")
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*[col(key).alias(f"_other_{key}") for key in keys])
    return left.join(
        right_keys, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )
