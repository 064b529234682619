"""Test Huffman codes against a brute-force search, and token files with round trips."""

import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm import queries
from lakewright.llm.arrays import lengths_to_offsets
from lakewright.llm.encoder import resolve_tokenizer_path
from lakewright.llm.huffman import CanonicalCode, compute_code_lengths
from lakewright.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    reference_token_ids,
    generate_prose,
    unpack_ids,
)

VOCABULARY = queries.TRAINING_VOCABULARY


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_length):
    candidates = product(range(1, max_length + 1), repeat=len(counts))
    valid_lengths = [
        lengths
        for lengths in candidates
        if sum(2.0**-length for length in lengths) <= 1
    ]
    actual = tuple(compute_code_lengths(np.array(counts), max_length).tolist())
    assert (
        actual in valid_lengths
        and np.dot(actual, counts) == np.dot(valid_lengths, counts).min()
    )


def test_codes_are_canonical():
    data, _ = CanonicalCode(np.array([2, 1, 0, 3, 3], np.uint8)).encode(
        np.array([1, 0, 3, 4]), np.array([0, 4])
    )
    assert data.tolist() == [0b0_10_110_11, 0b1_0000000]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.integers(0, 39), min_size=1, max_size=90), min_size=1, max_size=6
    ),
    st.integers(6, 20),
)
def test_codes_round_trip_with_skewed_frequencies(sequences, max_length):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), max_length))
    ids = np.concatenate(sequences)
    lengths = np.array([len(sequence) for sequence in sequences])
    data, bit_offsets = code.encode(ids, lengths_to_offsets(lengths))
    assert code.lengths.max() == max_length
    assert (
        code.decode(
            data.tobytes(), bit_offsets[lengths_to_offsets(lengths)[:-1]], lengths
        ).tolist()
        == ids.tolist()
    )


def test_too_many_symbols_for_max_code_length_raises():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, int), 3)


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-(2**62), "far below"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
    ]
    rows += [
        (21, generate_prose(0, 20_000)),
        *[(2**60 + i, generate_prose(i, 40)) for i in range(40)],
    ]
    output_dir = tmp_path / "with blank"
    docs = documents(spark, rows[::-1], "tokens", "ids", "file_no")
    write_token_files(
        docs,
        resolve_tokenizer_path(VOCABULARY),
        str(output_dir),
        end_id=2,
        block_tokens=16,
        file_tokens=1000,
    )

    ids = [[*reference_token_ids(VOCABULARY, text), 2] for _, text in rows]
    expected = list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )
    actual = read_token_files(spark, str(output_dir)).collect()
    assert [
        (*row[:3], unpack_ids(row.ids))
        for row in sorted(actual, key=lambda row: row.start)
    ] == expected

    paths = sorted(output_dir.glob("*.tokens"))
    token_stream = sum(ids, [])
    assert len(paths) > 2
    first_file = TokenFile(pa.OSFile(str(paths[0])))
    for start, stop in [(0, 1), (5, 5), (3, 300), (1234, 1250), (40_000, 40_001)]:
        assert first_file.ids(start, stop).tolist() == token_stream[start:stop]
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(paths[0].read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(
            docs, resolve_tokenizer_path(VOCABULARY), str(output_dir), end_id=2
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_with_at_most_one_distinct_token_round_trips(spark, tmp_path, rows):
    write_token_files(
        documents(spark, rows),
        resolve_tokenizer_path(VOCABULARY),
        str(tmp_path),
        end_id=2,
    )
    assert [
        unpack_ids(row.ids) for row in read_token_files(spark, str(tmp_path)).collect()
    ] == [[2]] * len(rows)


def test_query_returns_offset_length_and_checksum_per_document(spark, sample):
    expected, start = [], 0
    for doc_id, text in run_corpus_sql(
        sample, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = np.array([*reference_token_ids(VOCABULARY, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, sample).collect()))
        == expected
    )


def test_rows_with_duplicate_doc_ids_are_split_across_files(spark, tmp_path):
    rows = [
        (doc_id, generate_prose(seed, 10))
        for doc_id in (None, 5)
        for seed in range(600)
    ] + [(9, generate_prose(0, 10))] * 600
    results = []
    for num_partitions in (1, 5):
        output_dir, docs = str(tmp_path / str(num_partitions)), documents(
            spark, rows
        ).repartition(num_partitions)
        write_token_files(
            docs,
            resolve_tokenizer_path(VOCABULARY),
            output_dir,
            end_id=2,
            file_tokens=2000,
        )
        assert (
            max(
                entry.documents
                for entry in spark.read.parquet(f"{output_dir}/manifest").collect()
            )
            < 200
        )
        results.append(
            sorted(
                read_token_files(spark, output_dir).collect(), key=lambda row: row.start
            )
        )
    assert results[0] == results[1]
    assert [row.doc_id for row in results[0]] == [doc_id for doc_id, _ in rows]
    decoded = Counter((row.doc_id, *unpack_ids(row.ids)) for row in results[0])
    assert decoded == Counter(
        (doc_id, *reference_token_ids(VOCABULARY, text), 2) for doc_id, text in rows
    )
