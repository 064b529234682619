"""Product recommendations: frequently co-purchased pairs and the top products for each customer."""

from datetime import date
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

from lakewright.functions.numbers import safe_ratio
from lakewright.operators.cooccurrence import ITEMS_PER_TILE, find_frequent_pairs
from lakewright.operators.ranking import top_n_per_key
from lakewright.operators.sequences import with_global_index
from lakewright.plans.shop.customers import filter_purchases
from lakewright.runtime.workspace import materialize
from lakewright.session import get_shuffle_partitions

CUSTOMERS_PER_BLOCK = 4096


def find_product_pairs(sales: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Find product pairs with at least ``min_buyers`` buyers in common, and compute their confidence and lift."""
    purchases = materialize(
        _get_distinct_purchases(sales).toDF("group", "item"), "bought"
    )
    num_customers = purchases.select("group").distinct().count()
    pairs = find_frequent_pairs(purchases, min_buyers).toDF(
        "product_a", "product_b", "buyers_both", "buyers_a", "buyers_b"
    )
    a_to_b, b_to_a = (
        safe_ratio(col("buyers_both"), col(buyers_col))
        for buyers_col in ("buyers_a", "buyers_b")
    )
    lift = safe_ratio(a_to_b * num_customers, col("buyers_b"))
    return pairs.withColumns(
        {"confidence_a_to_b": a_to_b, "confidence_b_to_a": b_to_a, "lift": lift}
    )


def recommend_products(
    sales: DataFrame, train_before: date | str, top_n: int = 10
) -> DataFrame:
    """Recommend the ``top_n`` unpurchased products for each buyer, based on purchases before ``train_before``.

    Latent factors are learned by alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008).
    ALS solves for a product using all of its buyers in a single task, so best sellers can cause skew.
    """
    purchases = materialize(
        _get_distinct_purchases(
            sales.where(col("orderdate") < lit(train_before).cast("date"))
        ),
        "bought",
    )
    if purchases.isEmpty():
        return purchases.select(
            "customerkey",
            lit(1).alias("offer_rank"),
            "productkey",
            lit(0.0).alias("score"),
        )

    # ALS requires 32-bit ids, and the keys may exceed that range.
    customer_ids, product_ids = (
        materialize(with_global_index(purchases.select(key).distinct(), "id"), "ids")
        for key in ("customerkey", "productkey")
    )
    ratings = purchases.join(customer_ids.toDF("customerkey", "user"), "customerkey")
    ratings = ratings.join(
        product_ids.toDF("productkey", "item"), "productkey"
    ).withColumn("rating", lit(1.0))
    num_blocks = sales.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        implicitPrefs=True, rank=16, alpha=5.0, regParam=0.5, maxIter=6, seed=7
    ).setNumBlocks(num_blocks)
    model = als.fit(ratings)
    customer_factors = customer_ids.join(model.userFactors, "id").drop("id")
    product_factors = product_ids.join(model.itemFactors, "id").drop("id")
    return select_top_offers(customer_factors, product_factors, purchases, top_n)


def select_top_offers(
    customer_factors: DataFrame,
    product_factors: DataFrame,
    purchases: DataFrame,
    top_n: int,
    products_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return the exact ``top_n`` unpurchased products per customer, ranked by the dot product of their ``features``.

    Each task scores a block of customers against a tile of products by matrix multiplication
    and emits only each customer's ``top_n`` for that tile. Ties go to the smaller product key.
    """
    num_blocks = ceil(customer_factors.count() / CUSTOMERS_PER_BLOCK)
    num_tiles = ceil(product_factors.count() / products_per_tile)
    tile = pmod(F.hash("productkey"), lit(num_tiles)).alias("tile")
    block = pmod(F.hash("customerkey"), lit(num_blocks)).alias("block")
    purchases_by_tile = purchases.groupBy("customerkey", tile).agg(
        collect_list("productkey").alias("owned")
    )
    customer_blocks = customer_factors.select(
        "*", block, explode(sequence(lit(0), lit(num_tiles - 1))).alias("tile")
    )
    customer_blocks = customer_blocks.join(
        purchases_by_tile, ["customerkey", "tile"], "left"
    )
    product_tiles = product_factors.select(
        "*", tile, explode(sequence(lit(0), lit(num_blocks - 1))).alias("block")
    )

    def select_top_in_tile(
        customer_block: pa.Table, product_tile: pa.Table
    ) -> pa.Table:
        row_indices = col_indices = np.empty(0, np.int64)
        scores = np.empty((0, 0))
        product_keys = np.sort(product_tile["productkey"].to_numpy())
        if len(customer_block) and len(product_tile):
            customer_matrix, product_matrix = (
                table["features"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
                for table in (customer_block, product_tile.sort_by("productkey"))
            )
            scores = customer_matrix @ product_matrix.T
            purchased = customer_block["owned"].combine_chunks()
            scores[
                purchased.value_parent_indices().to_numpy(),
                np.searchsorted(product_keys, purchased.flatten().to_numpy()),
            ] = -np.inf
            cutoff_index = max(len(product_keys) - top_n, 0)
            cutoff_scores = np.partition(scores, cutoff_index, axis=1)[
                :, [cutoff_index]
            ]
            above_cutoff = scores > cutoff_scores
            tied = (scores == cutoff_scores) & (cutoff_scores > -np.inf)
            remaining_slots = top_n - above_cutoff.sum(axis=1, keepdims=True)
            row_indices, col_indices = np.nonzero(
                above_cutoff
                | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
            )
        return pa.table(
            {
                "customerkey": customer_block["customerkey"].to_numpy()[row_indices],
                "productkey": product_keys[col_indices],
                "score": scores[row_indices, col_indices].astype(np.float64),
            }
        )

    num_partitions = get_shuffle_partitions(purchases.sparkSession)
    group_keys = ["block", "tile"]
    customer_blocks, product_tiles = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (customer_blocks, product_tiles)
    )
    scored = customer_blocks.cogroup(product_tiles).applyInArrow(
        select_top_in_tile, "customerkey bigint, productkey bigint, score double"
    )
    top_offers = top_n_per_key(
        scored, ["customerkey"], [desc("score"), asc("productkey")], top_n, "offer_rank"
    )
    return top_offers.select("customerkey", "offer_rank", "productkey", "score")


def _get_distinct_purchases(sales: DataFrame) -> DataFrame:
    return (
        filter_purchases(sales, "customerkey", "productkey")
        .select("customerkey", "productkey")
        .distinct()
    )
