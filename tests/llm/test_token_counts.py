"""Test that splitting text into fragments, batching and caching do not change tokenization."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from lakewright.llm import queries
from lakewright.llm.arrays import estimate_byte_sizes, rebatch_by_bytes
from lakewright.llm.encoder import Encoder, resolve_tokenizer_path
from lakewright.llm.piece_counter import PieceCounter
from lakewright.llm.token_counts import with_token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    reference_token_ids,
    generate_prose,
)
from tests.support import to_multiset, get_physical_plan

VOCABULARY = queries.COUNTING_VOCABULARY
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *"aZs19 ,.'|<>!\n\r\t\x0b\x1c\x85\xa0é\u0301\u0338\u180e\u2003\u3000Σß漢😀",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(
    scope="module", params=[queries.COUNTING_VOCABULARY, queries.TRAINING_VOCABULARY]
)
def cramped(request) -> tuple[str, Encoder]:
    """Return a vocabulary name and an encoder with batch and cache limits small enough to overflow often."""
    return request.param, Encoder(
        Tokenizer.from_file(resolve_tokenizer_path(request.param)),
        batch_bytes=40,
        memo_bytes=2000,
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_unsplit_encoding(cramped, texts):
    vocabulary, encoder = cramped
    expected = [reference_token_ids(vocabulary, text) for text in texts]
    ids, lengths = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in [*token_ids, 2]
    ]
    assert (
        (lengths - 1).tolist()
        == encoder.lengths(pa.array(texts, pa.string())).tolist()
        == list(map(len, expected))
    )


def test_long_text_is_tokenized_in_short_fragments(cramped, monkeypatch):
    vocabulary, encoder = cramped
    seen_fragments = []
    call_tokenizer = encoder._call_tokenizer
    monkeypatch.setattr(
        encoder,
        "_call_tokenizer",
        lambda fragments: seen_fragments.extend(fragments.to_pylist())
        or call_tokenizer(fragments),
    )
    text = generate_prose(1, 2000)
    assert encoder.lengths(pa.array([text])).tolist() == [
        len(reference_token_ids(vocabulary, text))
    ]
    assert 0 < max(map(len, seen_fragments)) <= 10


def test_text_is_not_split_for_boundary_sensitive_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "one,two\nthree4"
    assert Encoder(tokenizer).encode(pa.array([text]), 2)[0].tolist() == [
        *tokenizer.encode(text).ids,
        2,
    ]


def test_rebatch_by_bytes_ignores_input_batch_boundaries():
    input_batch = pa.record_batch(
        {
            "text": [
                "x" * size for size in np.random.default_rng(0).integers(0, 400, 200)
            ]
        }
    )
    batches = list(rebatch_by_bytes([input_batch], "text", 1000))
    assert batches == list(
        rebatch_by_bytes(
            [input_batch[start : start + 7] for start in range(0, 200, 7)], "text", 1000
        )
    )
    assert pa.concat_batches(batches) == input_batch
    sizes_per_batch = [estimate_byte_sizes(batch["text"]) for batch in batches[:-1]]
    assert all(
        row_sizes[:-1].sum() < 1000 <= row_sizes.sum() for row_sizes in sizes_per_batch
    )


def test_edge_case_rows_are_counted_and_preserved(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, generate_prose(2, 60_000)),
    ]
    counts_df = with_token_counts(
        documents(spark, rows, "N_Tokens", "a.b"), resolve_tokenizer_path(VOCABULARY)
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(VOCABULARY, text)),
            "extra",
        )
        for doc_id, text in rows
    ]
    assert to_multiset(counts_df, "doc_id", "n_bytes", "n_tokens", "`a.b`") == Counter(
        expected
    )
    assert (
        with_token_counts(
            documents(spark, []), resolve_tokenizer_path(VOCABULARY)
        ).collect()
        == []
    )


@pytest.fixture(scope="module")
def pieces() -> tuple[SentencePieceProcessor, PieceCounter]:
    """Return a SentencePiece model and a counter that splits at every safe boundary."""
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    return model, PieceCounter(model, fragment_bytes=1)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*FRAGMENTS, "a b", "\u2581", "<s>"])).map("".join),
        max_size=5,
    )
)
def test_sentencepiece_counts_match_unsplit_encoding(pieces, texts):
    model, counter = pieces
    assert counter.lengths(pa.array(texts, pa.string())).tolist() == [
        len(model.encode(text or "")) for text in texts
    ]


def test_edge_case_rows_are_counted_with_sentencepiece(spark, pieces):
    model, counter = pieces
    assert list(counter.fragments(b"one two  three four")) == [
        b"one",
        b"two  three",
        b"four",
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (51, generate_prose(2, 250_000)),
        (52, "after a long one"),
    ]
    counts_df = with_token_counts(
        documents(spark, rows).coalesce(1), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    assert to_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(model.encode(text or ""))) for doc_id, text in rows
    )


def test_token_counting_does_not_shuffle(spark, sample):
    docs = queries.read_corpus_table(spark, sample, "documents")
    assert "Exchange" not in get_physical_plan(
        with_token_counts(docs, resolve_tokenizer_path(VOCABULARY))
    )


def test_query_counts_tokens_for_every_document(spark, sample):
    result = queries.token_counts(spark, sample)
    rows = run_corpus_sql(sample, "SELECT doc_id, text FROM documents")
    counts = [
        (doc_id, len(text.encode()), len(reference_token_ids(VOCABULARY, text)))
        for doc_id, text in rows
    ]
    assert to_multiset(result) == Counter((*row, row[-1] > 512) for row in counts)
