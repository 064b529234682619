"""Tests that each pipeline stage's output feeds the next. The email address in the texts is synthetic."""

from collections import Counter

import corpus_pipeline
from lakewright.llm import queries
from lakewright.runtime.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_prose,
)
from tests.support import to_multiset


def test_pipeline_stages_end_to_end(spark, tmp_path):
    clean_rows = [
        (
            doc_id,
            f"{generate_prose(doc_id, 80)} a@b.example",
            "web" if doc_id % 4 else None,
        )
        for doc_id in range(100, 140)
    ]
    clean_rows.append((140, generate_prose(0, 30_000), "books"))
    duplicates = [
        clean_rows[0],
        (200, clean_rows[1][1], "web"),
        (201, f"Intro {clean_rows[2][1]}", "web"),
    ]
    docs_df = documents(
        spark,
        [*clean_rows, *duplicates, *enumerate(EDGE_CASE_TEXTS)],
        "kept",
        "copy_no",
        "document",
        "spans",
        "a.b",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path)), name))
    _, filtered_df, deduped_df, masked_df, mixed_df, packed_df = stage_dfs

    assert all(
        df.dtypes == docs_df.dtypes
        for df in (filtered_df, deduped_df, masked_df, mixed_df)
    )
    assert to_multiset(filtered_df, "doc_id", "text", "source") == Counter(
        clean_rows + duplicates
    )
    assert to_multiset(deduped_df, "doc_id", "text", "source") == Counter(clean_rows)
    masked_texts = {
        doc_id: text.replace("a@b.example", "[EMAIL]") for doc_id, text, _ in clean_rows
    }
    assert to_multiset(masked_df, "doc_id", "text", "n_chars") == {
        (doc_id, text, len(text)): 1 for doc_id, text in masked_texts.items()
    }
    sampled_counts = to_multiset(mixed_df)
    assert (
        sampled_counts.keys() < to_multiset(masked_df).keys()
        and max(sampled_counts.values()) > 1
    )

    token_counts = Counter()
    for chunk in packed_df.collect():
        token_counts[chunk.doc_id] += chunk.length
    doc_lengths = {
        doc_id: len(reference_token_ids(queries.TRAINING_VOCABULARY, text)) + 1
        for doc_id, text in masked_texts.items()
    }
    assert token_counts == {
        row[0]: count * doc_lengths[row[0]] for row, count in sampled_counts.items()
    }
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == to_multiset(
        packed_df
    )


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
