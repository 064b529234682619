"""Exact top-k inner product search, using one ball tree per candidate shard."""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from lakewright.llm import ball_tree
from lakewright.runtime.tasks import ship_library
from lakewright.runtime.workspace import materialize, scratch_scope
from lakewright.session import get_shuffle_partitions

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_COGROUP_KEYS = ("block", "shard")
# Each round multiplies the total number of shards searched per query by this factor.
_ROUND_GROWTH_FACTOR = 8


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or not finite."""
    all_finite = forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return when(
        all_finite, transform(vector, lambda value: floor(value.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    shard_rows: int = 16_384,
    block_queries: int = 4096,
    leaf_size: int = 128,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need an id and an integer vector; see :func:`quantize`. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Ties are broken by the smaller id.

    Each task searches one shard of about ``shard_rows`` candidates for a block of about ``block_queries`` queries.
    Both are hash-partitioned by id, so duplicate vectors do not cause skew. Shards are searched in rounds of
    increasing size. Each round prunes by the kth best score from earlier rounds and emits only better matches.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are clamped
    to the 64-bit range. Candidates with duplicate ids are ranked separately; queries are deduplicated by id,
    keeping the greatest vector. Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_library(spark)

    def select_valid_vectors(df: DataFrame, id_alias: str) -> DataFrame:
        vector = col(vector_column).cast("array<bigint>")
        projected = df.select(
            col(id_column).cast("bigint").alias(id_alias), vector.alias("vector")
        )
        return projected.where(isnotnull(id_alias) & forall("vector", isnotnull))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, leaf_size, exclude_own_id)

    with scratch_scope(spark) as materialize_result:
        candidate_df = materialize(
            select_valid_vectors(candidates, "vec_id"), "candidates"
        )
        query_df = (
            select_valid_vectors(queries, "query_id")
            .groupBy("query_id")
            .agg(F.max("vector").alias("vector"))
        )
        query_df = materialize(query_df, "queries")
        num_shards = max(ceil(candidate_df.count() / shard_rows), 1)
        num_blocks = max(ceil(query_df.count() / block_queries), 1)
        candidate_df = candidate_df.withColumn(
            "shard", pmod(xxhash64("vec_id"), lit(num_shards))
        )
        query_df = query_df.withColumn(
            "block", pmod(xxhash64("query_id"), lit(num_blocks))
        )

        top_matches, shards_searched = (
            spark.createDataFrame([], f"{_MATCH_SCHEMA}, rank int").limit(0),
            0,
        )
        while shards_searched < num_shards:
            # Pair block b with shard b + step to spread each round across as many shards as possible.
            steps = range(
                shards_searched,
                min(max(shards_searched * _ROUND_GROWTH_FACTOR, 1), num_shards),
            )
            thresholds = top_matches.where(col("rank") == k).drop("rank")
            round_queries = _with_steps(
                query_df.join(thresholds, "query_id", "left"), steps
            )
            round_queries = round_queries.withColumn(
                "shard", (col("block") + col("step")) % num_shards
            )
            first_block = pmod(col("shard") - col("step"), lit(num_shards))
            round_candidates = _with_steps(candidate_df, steps).where(
                first_block < num_blocks
            )
            round_candidates = round_candidates.withColumn(
                "block",
                explode(sequence(first_block, lit(num_blocks - 1), lit(num_shards))),
            )

            num_partitions = min(num_blocks * len(steps), get_shuffle_partitions(spark))
            left, right = (
                side.repartition(num_partitions, *_COGROUP_KEYS).groupBy(*_COGROUP_KEYS)
                for side in (round_queries, round_candidates)
            )
            matches = (
                left.cogroup(right)
                .applyInArrow(search, _MATCH_SCHEMA)
                .unionByName(top_matches.drop("rank"))
            )
            rank = row_number().over(
                Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
            )
            ranked = matches.select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            ).where(col("rank") <= k)
            shards_searched = steps.stop
            top_matches = (
                materialize if shards_searched < num_shards else materialize_result
            )(ranked, "best-matches")
    return top_matches


def _with_steps(df: DataFrame, steps: range) -> DataFrame:
    return df.withColumn(
        "step", explode(sequence(lit(steps.start), lit(steps.stop - 1)))
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, leaf_size: int, exclude_own_id: bool
) -> pa.Table:
    """Search one shard. ``block`` holds the ``score`` and ``vec_id`` of each query's current kth match, or nulls."""
    query_ids = block["query_id"].to_numpy()
    threshold_scores = block["score"].fill_null(ball_tree.LOWEST_SCORE).to_numpy()
    matches = ball_tree.TopKMatches(
        threshold_scores, block["vec_id"].fill_null(2**63 - 1).to_numpy(), k
    )
    if len(block) and len(shard):
        num_dims = max(
            pc.max(pc.list_value_length(side["vector"])).as_py()
            for side in (block, shard)
        )
        vectors = _to_matrix(shard["vector"], num_dims)
        queries = _to_matrix(block["vector"], num_dims)
        excluded_ids = query_ids if exclude_own_id else None
        ball_tree.search(
            vectors,
            shard["vec_id"].to_numpy(),
            queries,
            excluded_ids,
            matches,
            leaf_size,
        )
    match_query_ids = np.repeat(query_ids, matches.found.sum(axis=1))
    return pa.table(
        {
            "query_id": match_query_ids,
            "vec_id": matches.ids[matches.found],
            "score": matches.scores[matches.found],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
