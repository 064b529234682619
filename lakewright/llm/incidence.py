"""Blocks of the sparse incidence matrix, with one row per distinct shingle set and one column per shingle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lakewright.llm.arrays import (
    balanced_slices,
    lengths_to_offsets,
    lengths_to_local_indices,
)

BLOCK_SCHEMA = "block int, digests array<bigint>, sizes array<int>, counts array<int>, columns array<bigint>"

_PAIRS_PER_BATCH = 1 << 20
_DENSE_COLUMNS_PER_BATCH = 2048
# Enumerating one row pair costs about as much as this many operations in a dense matrix product.
_DENSE_SPEEDUP = 256


@dataclass(frozen=True)
class SparseRows:
    """Complete or partial matrix rows in a CSR-like layout.

    A row is identified by the digest and size of its full shingle set. ``columns`` holds the entries in row-major
    order, and ``counts`` holds the number of entries per row.
    """

    digests: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> SparseRows:
        """Build one complete row per text, using the 64-bit hashes of its shingles as column ids."""
        weights = np.array(
            [xxh3_64_intdigest(b"", seed=position) | 1 for position in range(width)],
            np.uint64,
        )
        contents = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        shingle_sets = [_hash_shingles(content, weights) for content in contents]
        digests = np.fromiter(
            map(xxh3_64_intdigest, shingle_sets), np.uint64, len(shingle_sets)
        ).view(np.int64)
        sizes = np.fromiter(map(len, shingle_sets), np.int32, len(shingle_sets))
        return cls(digests, sizes, sizes, np.concatenate(shingle_sets))

    @classmethod
    def of_blocks(cls, blocks: pa.Table) -> SparseRows:
        """Load the records that :meth:`deal` produced for one block. A row may be split into several fragments."""
        return cls(
            *[
                pc.list_flatten(blocks[name]).to_numpy()
                for name in ("digests", "sizes", "counts", "columns")
            ]
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def frequencies(self) -> np.ndarray:
        """Return the frequency of each entry's column within these rows."""
        order = np.argsort(self.columns)
        run_lengths = np.diff(find_run_starts(self.columns[order]), append=len(order))
        frequencies = np.empty(len(order), np.float32)
        frequencies[order] = np.repeat(run_lengths.astype(np.float32), run_lengths)
        return frequencies

    def take(self, row_indices: np.ndarray) -> SparseRows:
        counts = self.counts[row_indices]
        entry_indices = np.repeat(
            lengths_to_offsets(self.counts)[row_indices]
            - lengths_to_offsets(counts)[:-1],
            counts,
        )
        entry_indices += np.arange(len(entry_indices))
        return SparseRows(
            self.digests[row_indices],
            self.sizes[row_indices],
            counts,
            self.columns[entry_indices],
        )

    def keeping(self, entry_mask: np.ndarray, columns: np.ndarray) -> SparseRows:
        """Filter entries by ``entry_mask`` and replace their column ids with ``columns``."""
        counts = np.bincount(self.owners()[entry_mask], minlength=len(self.counts))
        return SparseRows(self.digests, self.sizes, counts, columns)

    def distinct(self) -> SparseRows:
        """Deduplicate by digest and size, assuming that fragments of the same row are identical."""
        order = np.lexsort((self.sizes, self.digests))
        return self.take(
            np.sort(order[find_run_starts(self.digests[order], self.sizes[order])])
        )

    def merged(self) -> SparseRows:
        """Concatenate the fragments that belong to the same row."""
        fragments = self.take(np.lexsort((self.sizes, self.digests)))
        starts = find_run_starts(fragments.digests, fragments.sizes)
        counts = np.add.reduceat(fragments.counts, starts)
        return SparseRows(
            fragments.digests[starts],
            fragments.sizes[starts],
            counts,
            fragments.columns,
        )

    def deal(self, block_ids: np.ndarray) -> pa.RecordBatch:
        """Partition entries by their ``block_ids``, returning one ``BLOCK_SCHEMA`` record per block."""
        block_ids = block_ids.astype(np.min_scalar_type(block_ids.max(initial=0)))
        order = np.argsort(block_ids, kind="stable")
        block_ids = block_ids[order]
        row_indices = self.owners()[order]
        fragment_starts = find_run_starts(block_ids, row_indices)
        block_starts = find_run_starts(block_ids[fragment_starts])
        entry_offsets = np.append(fragment_starts, len(order))
        fragment_offsets = np.append(block_starts, len(fragment_starts))
        return pa.record_batch(
            {
                "block": block_ids[fragment_starts[block_starts]].astype(np.int32),
                "digests": pa.ListArray.from_arrays(
                    fragment_offsets, self.digests[row_indices[fragment_starts]]
                ),
                "sizes": pa.ListArray.from_arrays(
                    fragment_offsets, self.sizes[row_indices[fragment_starts]]
                ),
                "counts": pa.ListArray.from_arrays(
                    fragment_offsets, np.diff(entry_offsets).astype(np.int32)
                ),
                "columns": pa.ListArray.from_arrays(
                    entry_offsets[fragment_offsets], self.columns[order]
                ),
            }
        )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the columns shared by each pair of rows, i.e. the matrix product ``left @ right.T``.

    Sparse columns are counted by enumerating their row pairs. The rest are multiplied as dense panels.
    """
    sides = (left, right)
    shape = (len(left), len(right))
    entries = [side.flatten().to_numpy() for side in sides]
    unique_columns, column_indices = np.unique(
        np.concatenate(entries), return_inverse=True
    )
    columns = np.split(column_indices, [len(entries[0])])
    rows = [
        np.repeat(np.arange(len(side)), side.value_lengths().to_numpy())
        for side in sides
    ]
    frequencies = [
        np.bincount(side_columns, minlength=len(unique_columns))
        for side_columns in columns
    ]
    pair_counts = frequencies[0] * frequencies[1]
    is_dense = pair_counts * _DENSE_SPEEDUP >= shape[0] * shape[1]
    product = np.zeros(shape, np.int64)

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    num_dense_columns = int(is_dense.sum())
    for start in range(0, num_dense_columns, _DENSE_COLUMNS_PER_BATCH):
        width = min(_DENSE_COLUMNS_PER_BATCH, num_dense_columns - start)
        panels = [
            _build_dense_panel(
                rows[side], dense_indices[columns[side]] - start, (shape[side], width)
            )
            for side in (0, 1)
        ]
        product += (panels[0] @ panels[1].T).astype(np.int64)

    sparse_mask = ((pair_counts > 0) & ~is_dense)[columns[0]]
    left_rows = rows[0][sparse_mask]
    left_columns = columns[0][sparse_mask]
    right_rows = rows[1][np.argsort(columns[1])]
    right_starts = lengths_to_offsets(frequencies[1])
    for batch in balanced_slices(frequencies[1][left_columns], _PAIRS_PER_BATCH):
        match_counts = frequencies[1][left_columns[batch]]
        matched_rows = right_rows[
            np.repeat(right_starts[left_columns[batch]], match_counts)
            + lengths_to_local_indices(match_counts)
        ]
        np.add.at(
            product.reshape(-1),
            np.repeat(left_rows[batch], match_counts) * shape[1] + matched_rows,
            1,
        )
    return product


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < shape[1])
    panel = np.zeros(shape, np.float32)
    panel[rows[in_bounds], columns[in_bounds]] = 1
    return panel


def _hash_shingles(text: bytes, weights: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct shingle hashes. On bytes, ``lower`` and ``split`` only handle ASCII."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.sort(np.correlate(word_hashes, weights[: len(words)]).view(np.int64))
    return shingles[find_run_starts(shingles)]
