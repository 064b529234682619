"""Tests that source mixing follows the Poisson distribution and the target shares."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from lakewright.llm import queries
from lakewright.llm.mixing import (
    fixed_weights,
    mix_sources,
    compute_repetition_rates,
    tempered_weights,
)
from lakewright.session import setting
from tests.llm.support import documents
from tests.support import to_multiset

SIZES = {"web": 6000, "books": 1000, None: 500, "rare": 2, "unwanted": 498}
WEIGHTS = {"web": 3, "books": 3, None: 1, "rare": 3, "absent": 5}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return documents(
        spark, [(doc_id, "ten bytes.", source) for doc_id, source in enumerate(sources)]
    )


@pytest.fixture(scope="module")
def mixed(corpus) -> list:
    return mix_sources(corpus, fixed_weights(WEIGHTS)).collect()


def poisson_quantile(mean: float, probability: float) -> int:
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_copy_counts_match_poisson_quantile_of_hash(corpus, mixed):
    copy_counts = Counter(row.doc_id for row in mixed)
    for doc_id, source, hash_value in corpus.select(
        "doc_id", "source", xxhash64(lit(0), "doc_id")
    ).collect():
        rate = WEIGHTS.get(source, 0) / 10 * 8000 / SIZES[source]
        assert copy_counts[doc_id] == (
            rate and poisson_quantile(rate, hash_value % 2**64 / 2**64)
        )
    assert {(row.doc_id, row.copy_no) for row in mixed} == {
        (doc_id, i) for doc_id in copy_counts for i in range(copy_counts[doc_id])
    }


def test_output_slices_match_target_shares(mixed):
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert len(mixed) == pytest.approx(8000, rel=0.04)
    for rows in (mixed, mixed[:2000], mixed[-2000:]):
        shares = {
            source: num_rows / len(rows)
            for source, num_rows in Counter(row.source for row in rows).items()
        }
        assert shares == pytest.approx(
            {"web": 0.3, "books": 0.3, None: 0.1, "rare": 0.3}, abs=0.035
        )


@pytest.mark.usefixtures("tiny_tasks")
def test_output_is_deterministic_per_seed(spark, corpus, mixed):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            mix_sources(corpus.repartition(5), fixed_weights(WEIGHTS)).collect()
            == mixed
        )
    assert to_multiset(
        mix_sources(corpus, fixed_weights(WEIGHTS), seed=1), "doc_id"
    ) != Counter(row[:1] for row in mixed)


def test_repetition_rates_use_byte_counts(spark):
    docs_df = documents(
        spark, [(1, "x" * 90, "a"), (2, None, "a"), (3, "é" * 5, None), (4, "", "void")]
    )
    rates = {
        row.source: row[1:]
        for row in compute_repetition_rates(
            docs_df, tempered_weights(0.5), epochs=2
        ).collect()
    }
    assert rates == {
        "a": pytest.approx((90, 0.75, 5 / 3)),
        None: pytest.approx((10, 0.25, 5)),
        "void": (0, 0, 0),
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "no id", "a"),
        (3, "x" * 500_000, "a"),
        *[(4, "twice", "a")] * 2,
    ]
    docs_df = documents(
        spark,
        rows,
        "copy_no",
        "repetition_rate",
        "cdf",
        "size",
        "copies",
        "a.b",
        "row",
        "count",
        "twin",
    )
    result_df = mix_sources(docs_df, tempered_weights(1), epochs=20)
    assert set(result_df.columns) == {*docs_df.columns, "target_share", "shuffle_key"}
    sampled_counts = to_multiset(
        result_df, "doc_id", "text", "source", "cdf", "size", "copies", "`a.b`"
    )
    assert sampled_counts.keys() == {(*row, *["extra"] * 4) for row in rows}
    assert to_multiset(result_df, "row", "count", "twin").keys() == {("extra",) * 3}
    assert to_multiset(
        result_df.where("copy_no = 0"), "doc_id", "text", "source"
    ) == Counter(rows)
    assert not to_multiset(mix_sources(docs_df, fixed_weights({"a": 0})))
    assert not to_multiset(mix_sources(documents(spark, []), tempered_weights(0.5)))


@pytest.mark.usefixtures("tiny_tasks")
def test_many_duplicate_rows_do_not_skew_shares_or_partitions(spark):
    duplicates = [(0, "ten bytes.", "repeated"), (None, "ten bytes.", "unnamed")] * 2000
    docs_df = documents(
        spark,
        [*duplicates, *[(doc_id, "ten bytes.", "plain") for doc_id in range(1, 2001)]],
    )
    result_df = mix_sources(docs_df, tempered_weights(0))
    sampled_rows = result_df.collect()
    source_counts = Counter(row.source for row in sampled_rows)
    assert source_counts == pytest.approx(
        {"repeated": 2000, "unnamed": 2000, "plain": 2000}, rel=0.08
    )
    partition_sizes = to_multiset(result_df.select(spark_partition_id())).values()
    assert max(partition_sizes) < 1.25 * min(partition_sizes)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            mix_sources(docs_df.repartition(5), tempered_weights(0)).collect()
            == sampled_rows
        )


def test_query_returns_complete_documents(spark, sample):
    docs_df = queries.read_corpus_table(spark, sample, "documents")
    sampled_counts = to_multiset(queries.source_mix(spark, sample), *docs_df.columns)
    input_counts = to_multiset(docs_df)
    assert (
        sampled_counts.keys() < input_counts.keys()
        and sampled_counts.total() == pytest.approx(input_counts.total(), rel=0.3)
    )
