"""Encode texts with a ``tokenizers`` vocabulary, in batches of a few megabytes.

Texts are split at guaranteed token boundaries. This bounds the batch size regardless of text length, and since
the resulting fragments repeat, they are cached so that each is tokenized only once per worker.
"""

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakewright.llm.arrays import (
    balanced_slices,
    estimate_byte_sizes,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)

BATCH_BYTES = 4 << 20
_CACHE_BYTES = 64 << 20
# The tokenizer uses a few hundred times its input size in memory.
_BYTES_PER_CALL = 16 << 10

# The last two UTF-8 bytes of each non-ASCII whitespace character; older Unicode versions also include U+180E.
_UNICODE_SPACE_SUFFIXES = [
    chr(code).encode()[-2:]
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or code == 0x180E
]
_SAFE_BETWEEN, _ENDS_WIDE_SPACE = 1, 2
# Covers every kind of split point, in contexts where splitting could change a tokenizer's output.
_PROBE_TEXT = "It's a1b, 12345.6x  we'll\n\n go-on!\n(Zoë) e\u0301 \u0301ΟΔΟΣ ΟΣ\t\u00a0 末 \r\nx_y? z;\r\n 7 \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> "Encoder":
    """Load an encoder, cached per process. The vocabulary file must have the same path on every node."""
    # Spark already runs a task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(path))


class Encoder:
    """Produces exactly the same ids as tokenizing whole texts, without adding special tokens, padding or truncation.

    A span with no safe boundary is encoded unsplit. Splitting is disabled entirely if it would change the tokenizer's
    output, for example because it adds a prefix space. Null texts are treated as empty.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        batch_bytes: int = BATCH_BYTES,
        memo_bytes: int = _CACHE_BYTES,
    ):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._tokenizer = tokenizer
        self._batch_bytes = batch_bytes
        self._memo_bytes = memo_bytes
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._byte_pairs = _classify_byte_pairs(tokenizer)
        if self._minds_cuts():
            self._byte_pairs[:] = 0

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        lengths = np.zeros(len(texts), np.int64)
        for rows, counts, _, _ in self._batches(texts):
            lengths[rows] += counts
        return lengths

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the number of ids per text."""
        ids = [np.empty(0, np.uint32)]
        lengths = np.zeros(len(texts), np.int64)
        for rows, counts, distinct_ids, fragment_indices in self._batches(texts):
            lengths[rows] += counts
            ids.append(distinct_ids.take(fragment_indices).flatten().to_numpy())
        ids = np.concatenate(ids)
        return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1

    def _batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, pa.ListArray, pa.Array]]:
        """Yield each batch's row slice, per-text token counts, token ids per distinct fragment and fragment indices."""
        for rows in balanced_slices(estimate_byte_sizes(texts), self._batch_bytes):
            data, text_offsets = unpack_binary(texts[rows])
            split_mask = self._safe_cuts(data)
            split_mask[text_offsets] = True
            start = 0
            while start < len(data):
                stop = (
                    start + self._batch_bytes
                    if len(data) - start > 1.5 * self._batch_bytes
                    else len(data)
                )
                stop += int(split_mask[stop:].argmax())
                fragment_offsets = start + np.flatnonzero(split_mask[start : stop + 1])
                fragments = pack_binary(
                    data, fragment_offsets, pa.large_binary()
                ).dictionary_encode()
                ids = self._ids_of(fragments.dictionary)
                token_offsets = lengths_to_offsets(
                    ids.value_lengths().take(fragments.indices).to_numpy()
                )
                counts = np.diff(
                    token_offsets[
                        np.searchsorted(
                            fragment_offsets, text_offsets.clip(start, stop)
                        )
                    ]
                )
                yield rows, counts, ids, fragments.indices
                start = stop

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of safe split points over all byte offsets, including the end offset."""
        pair_classes = self._byte_pairs[data[:-1].astype(np.uint16) << 8 | data[1:]]
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = pair_classes == _SAFE_BETWEEN
        split_mask[2:] &= pair_classes != _ENDS_WIDE_SPACE
        return split_mask

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        """Return token ids for distinct fragments. A full cache evicts its newer half, which holds rarer fragments."""
        match_indices = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._known) + np.arange(len(miss_indices))

        misses = fragments.take(miss_indices)
        new_ids = [
            self._call_tokenizer(misses[chunk])
            for chunk in balanced_slices(estimate_byte_sizes(misses), _BYTES_PER_CALL)
        ]
        cached = pa.concat_arrays([self._known, misses])
        cached_ids = pa.concat_arrays([self._known_ids, *new_ids])
        ids = cached_ids.take(cache_indices)
        while len(cached) and cached.nbytes + cached_ids.nbytes > self._memo_bytes:
            cached, cached_ids = (
                cached[: len(cached) // 2],
                cached_ids[: len(cached) // 2],
            )
        self._known, self._known_ids = cached, cached_ids
        return ids

    def _call_tokenizer(self, fragments: pa.Array) -> pa.ListArray:
        texts = [
            fragment.decode(errors="replace")
            for fragment in fragments.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._known_ids.type)

    def _minds_cuts(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.rstrip or token.single_word or token.normalized
            for token in added_tokens
        ):
            return True

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        data = np.frombuffer(_PROBE_TEXT.encode(), np.uint8)
        fragments = np.split(data, np.flatnonzero(self._safe_cuts(data)))
        return pre_tokenize(_PROBE_TEXT) != [
            word
            for fragment in fragments
            for word in pre_tokenize(fragment.tobytes().decode())
        ]


def _classify_byte_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """Build a byte-pair lookup table of safe split points.

    A split is safe where whitespace begins or a run of ASCII letters or digits ends, except inside an added token.
    """
    letters, digits, punctuation = (
        list(text.encode())
        for text in (string.ascii_letters, string.digits, string.punctuation)
    )
    pair_classes = np.zeros((256, 256), np.uint8)
    pair_classes[0x21:, list(b" \t\n\r")] = _SAFE_BETWEEN
    pair_classes[np.ix_(letters, digits + punctuation)] = _SAFE_BETWEEN
    pair_classes[np.ix_(digits, letters + punctuation)] = _SAFE_BETWEEN
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        pair_classes[token_bytes[:-1], token_bytes[1:]] = 0
    for first, second in _UNICODE_SPACE_SUFFIXES:
        pair_classes[first, second] = _ENDS_WIDE_SPACE
    return pair_classes.ravel()
