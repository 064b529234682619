"""Tests that skew-aware operators match standard windows and joins and split oversized groups across partitions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from lakewright.operators.joins import prefilter_by_join_key
from lakewright.operators.ranking import (
    compute_quantile_boundaries,
    exact_quantiles,
    greatest_rows,
    top_n_per_key,
)
from lakewright.operators.sequences import MAX, SUM, Sequences, with_global_index
from lakewright.operators.skew import build_hot_key_condition, salted_join
from lakewright.runtime.sizes import ROWS_PER_TASK_SETTING
from lakewright.session import setting
from tests.support import to_multiset, make_df, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys (one of them null) and many small groups."""
    rng = random.Random(0)
    keys = rng.choices(["hot"] * 20 + [None] * 10 + [f"k{i}" for i in range(30)], k=300)
    rows = [
        (key, step, rng.choice([None, -3, 0, 1, 1, 8, 40]))
        for step, key in enumerate(keys)
    ]
    return make_df(spark, "key string, step int, value int", rows)


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("any_task_size")
def test_sequences_match_window_functions(skewed):
    value = col("value")
    actual_df = (
        Sequences.of(skewed, ["key"], ["step"])
        .previous("previous", "value")
        .following("following")
        .before("sum_before", SUM, value)
        .after("max_after", MAX, value)
        .rows
    )
    window = Window.partitionBy("key").orderBy("step")
    expected_df = skewed.select(
        "*",
        lag(struct("step", "value")).over(window),
        lead(struct("step")).over(window),
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.max(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.usefixtures("any_task_size")
def test_tied_rows_are_aggregated_before_ordering(skewed):
    tied_df = skewed.withColumn("step", floor(col("step") / 10))
    step_count = count("*").alias("steps")
    merged = Sequences.merging_ties(tied_df, ["key"], ["step"], step_count).before(
        "before", SUM, col("steps")
    )
    window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = (
        tied_df.groupBy("key", "step")
        .agg(step_count)
        .withColumn("before", F.sum("steps").over(window))
    )
    assert to_multiset(merged.rows) == to_multiset(expected_df)


def test_small_groups_are_merged_sorted_and_aggregated_with_one_shuffle(skewed):
    sequences = Sequences.merging_ties(skewed, ["key"], ["value"]).previous("previous")
    summary_df = sequences.per_key(lambda df: df.groupBy("key", "previous").count())
    assert get_physical_plan(summary_df).count("Exchange") == 1


@pytest.mark.usefixtures("any_task_size")
def test_global_index_is_consecutive_in_sort_order(skewed):
    assert to_multiset(
        with_global_index(skewed.select((col("step") * 3).alias("value")), "number")
    ) == Counter((3 * i, i) for i in range(300))


@pytest.mark.usefixtures("any_task_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    labels = [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d"), ("x", "e")]
    lookup_df = make_df(spark, "key string, label string", labels)
    assert to_multiset(salted_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "rows_left"), [("1", 1000), ("1000", 100), ("1000000", 1000)]
)
def test_history_is_prefiltered_when_only_new_keys_fit_broadcast_threshold(
    spark, broadcast_limit, rows_left
):
    history_df = spark.range(1000)
    new_df = spark.range(100).withColumn("note", col("id").cast("string"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        filtered_df = prefilter_by_join_key(history_df, new_df, "id")
        assert filtered_df.count() == rows_left
        assert to_multiset(filtered_df.join(new_df, "id")) == to_multiset(
            history_df.join(new_df, "id")
        )


def test_salted_join_rejects_join_types_that_would_duplicate_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full")


def test_hot_key_is_distributed_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    df = spark.range(90_000, numPartitions=24).select(key, "id")
    lookup_df = df.select("key").distinct().withColumn("label", lit("x"))
    with (
        setting(spark, ROWS_PER_TASK_SETTING, "5000"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        assert df.where(build_hot_key_condition(df, ["key"])).count() == 30_000
        assert max_partition_rows(df.join(lookup_df, "key")) > 30_000
        assert max_partition_rows(salted_join(df, lookup_df, ["key"])) < 22_000
        duplicates_df = df.select("key")
        assert (
            max_partition_rows(salted_join(duplicates_df, lookup_df, ["key"])) < 22_000
        )
        lagged_df = Sequences.of(df, ["key"], ["id"]).previous("previous").rows
        assert (
            max_partition_rows(
                lagged_df.where((col("key") == -1) & col("previous").isNotNull())
            )
            < 8_000
        )


@pytest.mark.parametrize("arranged", [Sequences.of, Sequences.merging_ties])
@pytest.mark.parametrize(
    "rows_per_key", [4, 10**9], ids=["ordinary_keys", "one_oversized_key"]
)
def test_partition_size_stays_bounded_for_large_inputs(spark, arranged, rows_per_key):
    df = spark.range(48_000).withColumn("key", floor(col("id") / rows_per_key))
    with setting(spark, ROWS_PER_TASK_SETTING, "2000"):
        actual_df = arranged(df, ["key"], ["id"]).previous("previous").rows
        assert max_partition_rows(actual_df.where(isnotnull("previous"))) < 3000
        expected = Counter(
            (i, i - 1 if i % rows_per_key else None) for i in range(48_000)
        )
        assert to_multiset(actual_df, "id", "previous.id") == expected


@pytest.mark.usefixtures("any_task_size")
def test_exact_quantiles(skewed):
    values_by_key = {}
    for key, _, value in skewed.collect():
        values_by_key.setdefault(key, []).append(value)
    actual = exact_quantiles(
        skewed, ["key"], "value", {"median": 0.5, "p90": 0.9}, sums={"rows": lit(1)}
    ).collect()
    assert len(actual) == len(values_by_key)
    for key, row_count, *quantiles in actual:
        non_null = [value for value in values_by_key[key] if value is not None]
        assert row_count == len(values_by_key[key])
        assert quantiles == (
            pytest.approx(np.quantile(non_null, [0.5, 0.9]))
            if non_null
            else [None, None]
        )


@pytest.mark.usefixtures("any_task_size")
def test_compute_quantile_boundaries(spark):
    df = make_df(
        spark, "value int", [(value,) for value in [1, 1, 1, 1, 1, 2, 3, 4, 4, 9]]
    )
    assert compute_quantile_boundaries(
        df, {"up": col("value"), "down": -col("value")}, 5
    ) == {
        "up": {0: 1, 2: 2, 3: 3, 4: 9},
        "down": {0: -9, 1: -3, 2: -2},
    }


def test_top_n_limit_is_applied_before_shuffle(skewed):
    top_df = top_n_per_key(
        skewed.where("key = 'hot'").repartition(4), ["key"], [desc("step")], 2, "rank"
    )
    assert "Partial" in next(
        line
        for line in reversed(get_physical_plan(top_df).splitlines())
        if "WindowGroupLimit" in line
    )
    steps = sorted(row.step for row in skewed.collect() if row.key == "hot")
    assert to_multiset(top_df, "rank", "step") == Counter(
        [(1, steps[-1]), (2, steps[-2])]
    )


def test_greatest_rows_does_not_mix_columns_across_versions(spark):
    rows = [
        (1, 5, None, "z"),
        (1, 5, "a", None),
        (1, None, "z", "z"),
        (2, None, None, None),
    ]
    versions_df = make_df(spark, "id int, sent int, a string, b string", rows)
    assert to_multiset(greatest_rows(versions_df, ["id"], ["sent"])) == Counter(
        [rows[1], rows[3]]
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_salted_join_avoids_salt_column_name_collisions(spark):
    facts_df = make_df(spark, "key int, _salt string", [(1, "fact")] * 50)
    lookup_df = make_df(spark, "key int, _SALT_ string", [(1, "lookup")])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert to_multiset(salted_join(facts_df, lookup_df, ["key"])) == {
            (1, "fact", "lookup"): 50
        }
