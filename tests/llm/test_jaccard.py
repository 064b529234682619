"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm import jaccard, queries
from lakewright.llm.incidence import count_overlaps
from lakewright.llm.jaccard import drop_near_duplicates, jaccard_components
from lakewright.runtime.sizes import ROWS_PER_TASK_SETTING
from lakewright.session import setting
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, documents, generate_prose
from tests.support import to_multiset, get_sample_data_dir

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def reference_components(rows, percent: int = 80, width: int = 5) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            {" ".join(words[start : start + width]) for start in starts}
        )
    components, degrees = [{index} for index in range(len(rows))], Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        sizes = len(left), len(right)
        overlap = len(left & right) if 100 * min(sizes) >= percent * max(sizes) else 0
        if overlap and 100 * overlap >= percent * (sum(sizes) - overlap):
            degrees.update([i, j])
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                components = [
                    merged if index in merged else component
                    for index, component in enumerate(components)
                ]
    component_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (rows[index][0], len(shingle_sets[index]), component_ids[index], degrees[index])
        for index in range(len(rows))
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 1)] = rng.choices(
            ["new", f"w{rng.random()}"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    words = generate_prose(1, 400).split()
    passage = generate_prose(2, 100)
    long_text = generate_prose(3, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "b a",
        "A\tb ",
        "É",
        "é",
        "x " * 5,
        "x " * 4,
        "x " * 900,
    ]
    texts += [long_text, apply_random_edits(long_text, 100, rng)]
    # 40, 50 and 39 shingles: the first two are exactly at the similarity threshold, the last two just below it.
    texts += [" ".join(generate_prose(4, 54).split()[:size]) for size in (44, 54, 43)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        apply_random_edits(generate_prose(5, 120), rng.randint(0, 5), rng)
        for _ in range(150)
    ]
    texts += [f"{passage} {generate_prose(100 + size, size)}" for size in range(60)]
    texts += [generate_prose(6, 30)] * 100
    rng.shuffle(texts)
    return [
        *enumerate(texts, -20),
        (None, generate_prose(6, 30)),
        (None, "alone"),
        *[(900, "twice")] * 2,
        (900, generate_prose(5, 120)),
    ]


def test_components_match_reference_on_edge_cases(spark):
    rows = make_edge_case_corpus()
    assert to_multiset(
        jaccard_components(documents(spark, rows, "size", "digest", "component_id"))
    ) == reference_components(rows)


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (55, 2)])
def test_handles_skewed_shingles_and_groups_exceeding_block_size(spark, percent, width):
    rows = make_edge_case_corpus()
    with setting(spark, ROWS_PER_TASK_SETTING, "70"), setting(
        spark, BROADCAST_SETTING, "-1"
    ):
        actual = to_multiset(
            jaccard_components(
                documents(spark, rows),
                threshold=percent / 100,
                width=width,
                block_rows=16,
            )
        )
    assert actual == reference_components(rows, percent, width)


def test_components_are_unchanged_without_link_counts(spark):
    rows = make_edge_case_corpus()
    with setting(spark, BROADCAST_SETTING, "-1"):
        actual = to_multiset(
            jaccard_components(documents(spark, rows), count_links=False, block_rows=4)
        )
    assert actual == Counter(row[:-1] for row in reference_components(rows).elements())


def test_large_component_scales_linearly_without_link_counts(spark, monkeypatch):
    tile_row_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(tiles, bound):
        tile_row_counts.append(tiles.count())
        return original_multiply(tiles, bound)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    text = generate_prose(7, 100)
    rows = [(doc_id, f"{text} w{doc_id}") for doc_id in range(2000)]
    result_df = jaccard_components(
        documents(spark, rows), count_links=False, block_rows=50
    )
    assert to_multiset(result_df, "component_id") == {(0,): len(rows)}
    # Counting links would replicate each row across 40 tiles.
    assert sum(tile_row_counts) == 2 * len(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")], [(1, "nothing"), (2, "shared")]]
)
def test_handles_corpus_without_similar_pairs(spark, rows):
    assert to_multiset(
        jaccard_components(documents(spark, rows))
    ) == reference_components(rows)


def test_count_overlaps_sums_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 9000)) < rng.choice([0.01, 0.6], 9000)
        for num_rows in (70, 90)
    )
    blocks = [
        pa.array([np.flatnonzero(row) for row in matrix]) for matrix in (left, right)
    ]
    assert (count_overlaps(*blocks) == left.astype(int) @ right.T).all()


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_prose(0, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (4, "other"),
        (5, None),
        (6, None),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, "first", "component_id"))
    assert to_multiset(deduped_df, "doc_id", "first", "component_id") == {
        (doc_id, "extra", "extra"): 1 for doc_id in (2, 4, 5, 6)
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_one_document_per_component_with_null_and_duplicate_ids(
    spark, broadcast_limit
):
    text_a, text_b, null_id_text = (generate_prose(seed, 100) for seed in range(3))
    expected = [
        (1, text_a),
        (2, text_b),
        (None, null_id_text),
        (None, "alone"),
        (None, None),
        (None, ""),
        (7, "hot"),
    ]
    duplicates = [
        (2, f"{text_a} more"),
        (None, text_b),
        (None, null_id_text),
        *[(7, "hot")] * 200,
        *[(8, "HOT")] * 200,
    ]
    docs_df = documents(spark, expected + duplicates, "row_key", "count")
    with setting(spark, ROWS_PER_TASK_SETTING, "70"), setting(
        spark, BROADCAST_SETTING, broadcast_limit
    ):
        deduped_df = drop_near_duplicates(docs_df)
        assert deduped_df.dtypes == docs_df.dtypes and to_multiset(
            deduped_df, "doc_id", "text"
        ) == Counter(expected)


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    deduped_df = drop_near_duplicates(
        documents(
            spark, [(doc_id, generate_prose(doc_id % 20, 60)) for doc_id in range(30)]
        )
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(20))
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_query_finds_all_similar_pairs(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = reference_components(
        run_corpus_sql(data_dir, "SELECT doc_id, text FROM documents")
    )
    assert to_multiset(queries.near_duplicate_components(spark, data_dir)) == expected
