"""Helpers for size-bounded Arrow batches and for storing variable-length values as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead, so that a batch of empty strings is bounded too.
_ROW_OVERHEAD_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_local_indices(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each length: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def balanced_slices(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Return consecutive slices of about ``target_weight`` each; any excess is less than the slice's last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // target_weight, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    ]


def estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the memory footprint of each string or binary value in bytes."""
    return (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row at which ``column`` reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(estimate_byte_sizes(batch[column]))
        start = 0
        while (
            stop := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending = []
            remaining_bytes = target_bytes
            start = stop
        if start < len(batch):
            pending.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def unpack_binary(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack string or binary values into a flat ``dtype`` array and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def pack_binary(
    items: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType | None = None
) -> pa.Array:
    """Wrap the slices of ``items`` between ``offsets`` as binary values, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        arrow_type or pa.binary()
    )
