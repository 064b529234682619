"""Test top-k search against a brute-force reference that scores every pair."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from lakewright.llm import ball_tree, queries, sql
from lakewright.llm.top_k import quantize, top_k_search
from tests.llm.support import run_corpus_sql, with_extra_columns
from tests.support import to_multiset, make_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(
    query_rows, corpus_rows, k: int, exclude_own_id: bool = True
) -> Counter:
    def get_valid_rows(rows) -> list:
        return sorted(
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        )

    def clamped_dot_product(left, right) -> int:
        return max(min(sum(x * y for x, y in zip(left, right)), 2**63 - 1), -(2**63))

    result = Counter()
    candidates = get_valid_rows(corpus_rows)
    for query_id, query in dict(get_valid_rows(query_rows)).items():
        scored = [
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_own_id
        ]
        result.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )
    return result


@pytest.mark.parametrize(
    ("shard_rows", "block_queries"), [(1000, 1000), (30, 25), (200, 4)]
)
def test_ties_and_duplicate_vectors_across_shard_and_block_sizes(
    spark, shard_rows, block_queries
):
    vectors = np.random.default_rng(0).integers(-3, 4, (600, 5))
    vectors[::3] = [3, 3, -3, 0, 2]
    rows = list(enumerate(vectors.tolist(), -100))
    input_dfs = make_df(spark, VECTORS_SCHEMA, rows[::10]), make_df(
        spark, VECTORS_SCHEMA, rows
    )
    result = top_k_search(
        *input_dfs, 7, shard_rows=shard_rows, block_queries=block_queries, leaf_size=4
    )
    assert to_multiset(result) == reference_top_k(rows[::10], rows, 7)


@pytest.mark.parametrize(("k", "exclude_own_id"), [(3, True), (50, False)])
def test_edge_case_rows_match_reference(spark, k, exclude_own_id):
    rows = [
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
        (4, [0, 0]),
        (5, [2]),
        (6, [1] * 3000),
        (7, [-1, 2]),
    ]
    rows += [(7, [-1, 2]), (7, [4, 4]), (8, [2**31 + 1, 1]), (9, [2**31 + 1, 2])]
    rows += [(10, [2**62]), (2**63 - 1, [-(2**62)])]
    df = with_extra_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "score", "query_id", "shard"
    )
    result = top_k_search(
        df, df, k, exclude_own_id=exclude_own_id, shard_rows=3, leaf_size=1
    )
    assert to_multiset(result) == reference_top_k(rows, rows, k, exclude_own_id)


def test_empty_queries_or_corpus_return_no_matches(spark):
    non_empty_df = make_df(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert not to_multiset(top_k_search(non_empty_df, empty_df, 2)) and not to_multiset(
        top_k_search(empty_df, non_empty_df, 2)
    )


def test_bounds_prune_candidates_and_score_thresholds_prune_more():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1000, 1000, (32, 8)).repeat(128, axis=0) + rng.integers(
        -9, 9, (4096, 8)
    )
    ids = np.arange(4096)
    query_vectors = vectors[::64]

    def count_scored_pairs(min_scores: np.ndarray) -> int:
        return ball_tree.search(
            vectors,
            ids,
            query_vectors,
            None,
            ball_tree.TopKMatches(min_scores, np.full(64, 4096), 5),
            16,
        )

    baseline_count = count_scored_pairs(np.full(64, ball_tree.LOWEST_SCORE))
    assert (
        count_scored_pairs((query_vectors @ vectors.T).max(axis=1))
        < baseline_count
        < 64 * 4096 / 4
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.001, 0.0], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = make_df(spark, "place int, embedding array<float>", enumerate(rows))
    result = sorted(df.select("place", quantize(col("embedding"), 64)).collect())
    assert [vector for _, vector in result] == [[32, -1, 0], [], None, None, None, None]


def test_query_matches_sql(spark, sample):
    assert to_multiset(queries.nearest_vectors(spark, sample)) == Counter(
        run_corpus_sql(sample, sql.NEAREST_VECTORS)
    )
