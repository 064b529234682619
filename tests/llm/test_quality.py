"""Test quality metrics against a pure Python reference, and filter results against labels."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from lakewright.llm import queries
from lakewright.llm.quality import Threshold, with_quality_metrics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_prose,
    uses_python_workers,
)
from tests.support import to_multiset, get_physical_plan, get_sample_data_dir

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_prose(0, 100_000),
        "ha " * 100_000,
        "line\n" * 50_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "#", "😀", "\n", "a\n", "\r", "\xa0"], k=size))
        for size in range(200)
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    metrics_df = with_quality_metrics(
        documents(spark, rows, "Kept", "n_words", "fields", "a.b")
    )
    expected = Counter(
        (doc_id, *reference_counts(text), "extra", "extra") for doc_id, text in rows
    )
    assert (
        to_multiset(metrics_df, "doc_id", *COUNT_COLUMNS, "fields", "`a.b`") == expected
    )
    assert with_quality_metrics(documents(spark, [])).collect() == []


def test_each_rule_rejects_independently(spark):
    text = generate_prose(0, 170)
    words, lines = text.split(), text.split("\n")
    cases = {
        "": generate_prose(0, 50),
        "words": generate_prose(0, 49),
        "mean_word_length": " ".join(
            word * 3 if len(word) > 4 else word for word in words
        ),
        "symbols_per_word": text.replace(".", "##."),
        "letterless_word_share": " ".join([text, *map(str, range(1000, 1060))]),
        "stop_word_share": " ".join(f"{word}x" for word in words),
        "repeated_word_share": " ".join(words + words[:80]),
        "duplicate_line_share": text + "\nmenu" * 14,
        "bullet_line_share": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_share": text.replace(".", "… "),
    }
    results = sorted(
        with_quality_metrics(documents(spark, enumerate(cases.values()))).collect()
    )
    assert [(",".join(row.failed_rules), row.kept) for row in results] == [
        (name, not name) for name in cases
    ]


def test_stop_word_count_ignores_case_and_trailing_punctuation(spark):
    assert (
        with_quality_metrics(documents(spark, [(1, "The theory, and, FÜR of.")]))
        .first()
        .n_stop_words
        == 4
    )


def test_thresholds_and_language_are_configurable(spark):
    docs = documents(
        spark, [(1, " ".join(f"{word}x" for word in generate_prose(0, 60).split()))]
    )
    assert with_quality_metrics(docs.withColumn("lang", lit("fi"))).first().kept
    assert with_quality_metrics(docs, []).first().kept
    assert with_quality_metrics(
        docs, [Threshold("words", maximum=59)], language_column=None
    ).first().failed_rules == ["words"]
    with pytest.raises(ValueError):
        with_quality_metrics(docs, [Threshold("charm")])


def test_rules_run_as_projection_and_are_not_recomputed_by_filter(spark, sample):
    metrics_df = with_quality_metrics(
        queries.read_corpus_table(spark, sample, "documents")
    )
    assert not uses_python_workers(metrics_df) and not re.search(
        "Exchange|Generate", get_physical_plan(metrics_df)
    )
    for df in (metrics_df, metrics_df.where("kept").select("doc_id")):
        assert get_physical_plan(df).partition("FileScan")[0].count("array_join") == 1


def test_query_matches_labels(spark):
    data_dir = get_sample_data_dir("sf0.01")
    result = queries.quality_verdicts(spark, data_dir)
    assert not uses_python_workers(result)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    labels_sql = (
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)"
    )
    for doc_id, text, quality in run_corpus_sql(data_dir, labels_sql):
        row = rows_by_id[doc_id]
        assert row[1:6] == reference_counts(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert quality is None or row.kept == (quality == 1 and not row.base_failed)
