"""Canonical, length-limited Huffman codes for token ids."""

from functools import cached_property

import numpy as np

from lakewright.llm.arrays import lengths_to_offsets

# A code, shifted by up to seven bits, must fit in a 32-bit word.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each id's code length in an optimal prefix code limited to ``max_bits``, or 0 for unused ids.

    Uses package-merge (Larmore and Hirschberg, 1990). When counts are tied, the smaller id gets the longer code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    packages = np.empty(0, np.int64)
    is_leaf_by_level = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        is_leaf_by_level.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(is_leaf_by_level):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths. Codes are ordered by length, then id, and written MSB first."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids_by_code = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Number of maximum-length bit patterns that have each code as a prefix.
        self._patterns = 1 << (self._bits - lengths[self._ids_by_code].astype(np.int64))

    def encode(
        self, ids: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded bytes and the bit offset of each id, followed by the end offset.

        Each text must be non-empty and starts on a byte boundary.
        """
        ids = ids.astype(np.intp)
        widths = self.lengths[ids]
        widths[text_offsets[1:] - 1] += (
            -np.add.reduceat(widths, text_offsets[:-1], dtype=np.uint8) & 7
        )
        offsets = lengths_to_offsets(widths)

        # Group codes by the 32-bit word they start in; the low 32 bits of each group carry into the next word.
        offsets_in_word = offsets[:-1].astype(np.uint8) & 31
        word_starts = np.flatnonzero(
            np.concatenate([[True], offsets_in_word[1:] < offsets_in_word[:-1]])
        )
        packed = np.bitwise_or.reduceat(
            self._left_aligned[ids] >> offsets_in_word, word_starts
        )
        words = np.append(packed >> 32, np.uint64(0))
        words[1:] |= packed & 0xFFFFFFFF
        return words.astype(">u4").view(np.uint8)[: offsets[-1] // 8], offsets

    def decode(
        self, data: bytes, bit_offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that start at ``bit_offsets`` and hold ``counts`` ids, and return the concatenated ids.

        Decoding is vectorized across blocks, with one table lookup per block per step.
        """
        id_table, width_table = self._tables
        word_at_byte = np.ndarray(len(data), ">u4", data + bytes(3), strides=1).astype(
            np.uint32
        )
        order = np.argsort(-counts, kind="stable")
        positions = bit_offsets[order].astype(np.int64)
        output_offsets = lengths_to_offsets(counts)[order]
        ids = np.empty(counts.sum(), "<u4")
        active_counts = np.searchsorted(
            -counts[order], -np.arange(counts.max(initial=0))
        )
        for step, num_active in enumerate(active_counts.tolist()):
            cursors = positions[:num_active]
            patterns = (
                word_at_byte[cursors >> 3] >> (32 - self._bits - (cursors & 7))
            ) & ((1 << self._bits) - 1)
            ids[step:][output_offsets[:num_active]] = id_table[patterns]
            cursors += width_table[patterns]
        return ids

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids_by_code] = lengths_to_offsets(self._patterns)[:-1].astype(
            np.uint64
        ) << (64 - self._bits)
        return codes

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        ids = np.repeat(self._ids_by_code, self._patterns)
        return ids.astype(np.min_scalar_type(len(self.lengths))), self.lengths[ids]
