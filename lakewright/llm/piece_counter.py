"""Token counting with a SentencePiece model, in batches of a few megabytes."""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from lakewright.llm.arrays import balanced_slices, estimate_byte_sizes

_BATCH_BYTES = 1 << 20
_FRAGMENT_BYTES = 4 << 10
# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_SPACE_BETWEEN_WORDS = re.compile(rb"(?<=[!-~]) (?=[!-~])")


@lru_cache(maxsize=2)
def load_piece_counter(path: str) -> "PieceCounter":
    """Load a counter for a model file, cached per process. The file must have the same path on every node."""
    return PieceCounter(SentencePieceProcessor(model_file=path))


class PieceCounter:
    """Counts the tokens in full texts, excluding BOS and EOS tokens. Nulls are treated as empty.

    Long texts are split at a single space between ASCII words, which the model restores as the next fragment's prefix.
    Splitting is disabled if the model adds no prefix space or has pieces that span words.
    """

    def __init__(
        self, model: SentencePieceProcessor, fragment_bytes: int = _FRAGMENT_BYTES
    ):
        self._model = model
        self._fragment_bytes = fragment_bytes
        spans_words = any(
            _SPACE_MARKER in model.id_to_piece(piece_id).lstrip(_SPACE_MARKER)
            for piece_id in range(len(model))
        )
        self._may_cut = not spans_words and model.encode("a b") == model.encode(
            "a"
        ) + model.encode("b")

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        lengths = np.zeros(len(texts), np.int64)
        for rows in balanced_slices(estimate_byte_sizes(texts), _BATCH_BYTES):
            contents = texts[rows].cast(pa.large_binary()).fill_null(b"").to_pylist()
            split_texts = pa.array(
                [list(self.fragments(content)) for content in contents],
                pa.list_(pa.large_binary()),
            )
            fragments = split_texts.flatten()
            row_indices = rows.start + split_texts.value_parent_indices().to_numpy()
            for batch_slice in balanced_slices(
                estimate_byte_sizes(fragments), _BATCH_BYTES
            ):
                encoded = self._model.encode(
                    fragments[batch_slice].to_pylist(), num_threads=1
                )
                np.add.at(lengths, row_indices[batch_slice], list(map(len, encoded)))
        return lengths

    def fragments(self, text: bytes) -> Iterator[bytes]:
        """Split a text into fragments without changing its total token count."""
        start = 0
        while self._may_cut and (
            separator := _SPACE_BETWEEN_WORDS.search(text, start + self._fragment_bytes)
        ):
            yield text[start : separator.start()]
            start = separator.end()
        yield text[start:]
