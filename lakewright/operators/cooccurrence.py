"""Co-occurrence counts, computed as matrix products inside tasks instead of as pairs of rows.

A self-join would emit every pair of a group's members, which is quadratic in the group size.
Instead, Spark collects each group's members, tasks multiply blocks of the group-by-member matrix,
and only the partial counts are shuffled.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakewright.runtime.workspace import materialize

ITEMS_PER_TILE = 2048
_BITMASK_BITS = 62


def find_frequent_pairs(
    memberships: DataFrame, min_support: int, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_support`` groups.

    ``memberships`` must have distinct rows of ``group`` and integer ``item``, and is scanned several times. Returns
    ``item_a`` < ``item_b``, the exact number of groups containing ``both``, and each item's group count in
    ``groups_a`` and ``groups_b``.

    The ``min_support - 1`` largest groups cannot make a pair frequent by themselves, so they are excluded from the
    multiplication. Membership in them is tracked in a bitmask per item, and shared bits are counted afterwards.
    """
    group_sizes = memberships.groupBy("group").count().orderBy(desc("count"), "group")
    largest_groups = [
        row["group"] for row in group_sizes.take(min(min_support - 1, _BITMASK_BITS))
    ]
    group_mask = coalesce(
        *[
            when(col("group") == group, 1 << bit)
            for bit, group in enumerate(largest_groups)
        ],
        lit(0),
    )
    items = memberships.groupBy("item").agg(
        count("*").alias("groups"), bit_or(group_mask).alias("flags")
    )
    items = materialize(items.where(col("groups") >= min_support), "items")

    filtered_memberships = memberships.where(~col("group").isin(largest_groups)).join(
        items, "item", "left_semi"
    )
    pairs = _count_pairs(
        filtered_memberships, tiles=max(ceil(items.count() / items_per_tile), 1)
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            items.toDF(f"item_{side}", f"groups_{side}", f"flags_{side}"),
            f"item_{side}",
        )
    support = col("both") + bit_count(col("flags_a").bitwiseAND(col("flags_b")))
    return pairs.where(support >= min_support).select(
        "item_a", "item_b", support.alias("both"), "groups_a", "groups_b"
    )


def _count_pairs(memberships: DataFrame, tiles: int) -> DataFrame:
    """Count co-occurrences. Items are hashed into tiles, so a task holds only one tile-by-tile block at a time."""
    chunks = memberships.groupBy("group", pmod(xxhash64("item"), lit(tiles))).agg(
        collect_list("item")
    )
    blocks = chunks.toDF("group", "left_tile", "left")
    if tiles == 1:
        blocks = blocks.select(
            col("left_tile").alias("block"), "left", col("left").alias("right")
        )
    else:
        blocks = (
            blocks.join(chunks.toDF("group", "right_tile", "right"), "group")
            .where(col("left_tile") <= col("right_tile"))
            .select(
                (col("left_tile") * tiles + col("right_tile")).alias("block"),
                "left",
                "right",
            )
            .hint("rebalance", "block")
            .sortWithinPartitions("block")
        )

    def multiply_block(block_id: int, table: pa.Table) -> pa.RecordBatch:
        left = table["left"].combine_chunks()
        right = table["right"].combine_chunks()
        left_items, left_codes = np.unique(
            left.flatten().to_numpy(), return_inverse=True
        )
        right_items, right_codes = np.unique(
            right.flatten().to_numpy(), return_inverse=True
        )
        has_item = np.zeros((len(table), len(right_items)), np.uint8)
        has_item[right.value_parent_indices().to_numpy(), right_codes] = 1
        group_indices = left.value_parent_indices().to_numpy()[
            np.argsort(left_codes, kind="stable")
        ]
        groups_by_item = np.split(
            group_indices, np.cumsum(np.bincount(left_codes))[:-1]
        )
        counts = np.stack(
            [has_item[groups].sum(axis=0, dtype=np.int32) for groups in groups_by_item]
        )
        if block_id // tiles == block_id % tiles:
            counts = np.triu(counts, 1)
        nonzero_indices = np.nonzero(counts)
        pairs = np.sort(
            [left_items[nonzero_indices[0]], right_items[nonzero_indices[1]]], axis=0
        ).astype(np.int64)
        return pa.record_batch(
            {"item_a": pairs[0], "item_b": pairs[1], "both": counts[nonzero_indices]}
        )

    def multiply_blocks(batches):
        for batch in batches:
            block_ids, starts, lengths = np.unique(
                batch["block"].to_numpy(), return_index=True, return_counts=True
            )
            for block_id, start, length in zip(block_ids, starts, lengths, strict=True):
                yield multiply_block(
                    block_id, pa.Table.from_batches([batch.slice(start, length)])
                )

    partial_counts = blocks.mapInArrow(
        multiply_blocks, "item_a bigint, item_b bigint, both int"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(F.sum("both").alias("both"))


def compare_members(df: DataFrame) -> DataFrame:
    """Compare members pairwise over their shared groups, given ``group``, string ``member`` and integer ``value``.

    Intended for few members, such as regions, and any number of groups. Members must be unique within a group.
    Returns ``member_a`` < ``member_b``, the number of ``shared`` groups, the number in which each has the lower
    value (``a_lower`` and ``b_lower``), and ``total_lead``, the sum of b's value minus a's.
    """
    groups = df.groupBy("group").agg(
        sort_array(collect_list(struct("member", "value"))).alias("members")
    )
    exploded = groups.select("members", posexplode("members").alias("place", "a"))
    pairs = exploded.select(
        "a", explode(F.slice("members", col("place") + 2, size("members"))).alias("b")
    )
    difference = col("b.value").cast("bigint") - col("a.value")
    return pairs.groupBy(
        col("a.member").alias("member_a"), col("b.member").alias("member_b")
    ).agg(
        count("*").alias("shared"),
        count_if(difference > 0).alias("a_lower"),
        count_if(difference < 0).alias("b_lower"),
        F.sum(difference).alias("total_lead"),
    )
