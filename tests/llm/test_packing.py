"""Tests for sequence packing, using a naive best-fit reference and document reconstruction."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm import queries
from lakewright.llm.encoder import resolve_tokenizer_path
from lakewright.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    reference_token_ids,
    generate_prose,
    unpack_ids,
)
from tests.support import to_multiset, get_physical_plan

VOCABULARY = queries.TRAINING_VOCABULARY


def sequence_sizes(chunks) -> list[int]:
    """Return the sorted token counts of the sequences, asserting that each is contiguous from offset 0."""
    token_counts = Counter()
    for sequence_id, offset, length in sorted(chunks):
        assert offset == token_counts[sequence_id] and length > 0
        token_counts[sequence_id] += length
    return sorted(token_counts.values())


@settings(deadline=None, database=None)
@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    window, lengths = case
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (size for size in bin_sizes if size + length <= window), default=0
        )
        if best_fit:
            bin_sizes.remove(best_fit)
        bin_sizes.append(best_fit + length)
    sequence_ids, offsets = best_fit_decreasing(np.array(lengths, np.int64), window)
    assert sequence_sizes(zip(sequence_ids, offsets, lengths, strict=True)) == sorted(
        bin_sizes
    )


def test_edge_case_tokens_are_packed_exactly_once(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "a " * 63),
        (21, "a " * 64),
        (22, generate_prose(0, 20_000)),
    ]
    rows += [(30, "the same")] * 3 + [(40 + i, generate_prose(i, i)) for i in range(60)]
    docs_df = documents(spark, rows, "row_id", "offset", "ids").repartition(3)
    chunks = pack_documents(
        docs_df,
        resolve_tokenizer_path(VOCABULARY),
        end_id=2,
        window=64,
        pool_bytes=3000,
    ).collect()

    assert (
        max(
            sequence_sizes(
                (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
            )
        )
        == 64
    )
    reconstructed = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = reconstructed[chunk.doc_id, chunk.row_id]
        assert chunk.start == len(token_ids) and chunk.length == min(
            64, chunk.doc_tokens - chunk.start
        )
        token_ids += unpack_ids(chunk.ids)
    expected = Counter(
        (doc_id, *reference_token_ids(VOCABULARY, text), 2) for doc_id, text in rows
    )
    assert (
        Counter(
            (doc_id, *token_ids) for (doc_id, _), token_ids in reconstructed.items()
        )
        == expected
    )


def test_sequences_are_assembled_longest_chunk_first_and_padded(spark):
    docs_df = documents(spark, [(1, "b"), (2, "a a a"), (3, "c " * 6)]).coalesce(1)
    packed_df = pack_documents(
        docs_df, resolve_tokenizer_path(VOCABULARY), end_id=2, window=7
    )
    a, b, c = reference_token_ids(VOCABULARY, "a b c")
    sequences = sorted(assemble_sequences(packed_df, pad_id=300, window=7).collect())
    assert [
        (unpack_ids(packed_ids), doc_ids, lengths)
        for _, packed_ids, doc_ids, lengths in sequences
    ] == [
        ([c, c, c, c, c, c, 2], [3], [7]),
        ([a, a, a, 2, b, 2, 300], [2, 1], [4, 2]),
    ]


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(doc_id, "equally long") for doc_id in range(30)]
    input_dfs = [
        documents(spark, input_rows).coalesce(1)
        for input_rows in (rows, rows[::-1], [])
    ]
    forward, backward, empty = (
        to_multiset(pack_documents(df, resolve_tokenizer_path(VOCABULARY), end_id=2))
        for df in input_dfs
    )
    assert forward == backward and not empty


def test_query_packs_efficiently_without_shuffle(spark, sample):
    result_df = queries.packed_sequences(spark, sample)
    assert "Exchange" not in get_physical_plan(result_df)
    chunks = result_df.collect()
    doc_rows = run_corpus_sql(sample, "SELECT doc_id, text FROM documents")
    token_ids = {
        doc_id: np.array([*reference_token_ids(VOCABULARY, text), 2], "<u4")
        for doc_id, text in doc_rows
    }
    assert all(
        zlib.crc32(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        == chunk.ids_crc32
        for chunk in chunks
    )
    sizes = sequence_sizes(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    assert sum(sizes) == sum(map(len, token_ids.values())) and max(sizes) <= 4096
    assert len(sizes) <= sum(sizes) // 4096 + 2
