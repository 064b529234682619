"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024)."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from lakewright.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    lengths_to_local_indices,
    rebatch_by_bytes,
)
from lakewright.llm.encoder import load_encoder
from lakewright.runtime.sizes import estimate_size_bytes
from lakewright.runtime.tasks import returning_memory, ship_library

POOL_BYTES = 16 << 20
# Coalesce input partitions to about this size, since every task leaves its last sequence partially filled.
_MIN_TASK_BYTES = 4 << 20
_MAX_TASKS = 2**31 - 1
# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33

_CHUNK_SCHEMA = "row_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 4096,
    pool_bytes: int = POOL_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``window`` tokens.

    Only documents longer than a window are split, into full windows and a remainder. Chunks are placed longest first,
    each in the fullest sequence that can hold it. Packing runs within each partition, in pools of ``pool_bytes`` of
    text, so no tokens are shuffled. A pool fills over a thousand sequences; larger pools would give negligible savings.

    Returns one row per chunk: ``doc_id``; ``row_id``, which distinguishes rows with the same id; ``start`` and
    ``length`` within the document's ``doc_tokens`` tokens; ``sequence_id`` (unique, not consecutive) and the ``offset``
    within that sequence; and the token ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text yields only ``end_id``. Rows with a null or duplicate id are packed like any other. Chunks of
    equal length are ordered by a hash of the id, so task retries produce the same packing. Other columns are ignored,
    and empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    ship_library(docs.sparkSession)

    @returning_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for pool in rebatch_by_bytes(batches, "text", pool_bytes):
            ids, doc_tokens = load_encoder(tokenizer_path).encode(pool["text"], end_id)
            doc_indices, starts, lengths = split_into_windows(doc_tokens, window)
            sequences, offsets = best_fit_decreasing(lengths, window)
            base_sequence_id = (
                pool["row_id"][0].as_py() >> _ROW_BITS << _ROW_BITS
            ) + num_sequences
            num_sequences += int(sequences.max()) + 1
            yield pa.record_batch(
                {
                    "doc_id": pool["doc_id"].take(doc_indices),
                    "row_id": pool["row_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "sequence_id": base_sequence_id + sequences,
                    "offset": offsets,
                    "ids": pack_binary(
                        ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = docs.select(
        col(id_column).alias("doc_id"), col(text_column).cast("string").alias("text")
    )
    num_partitions = min(
        max(estimate_size_bytes(docs) // _MIN_TASK_BYTES, 1), _MAX_TASKS
    )
    sorted_texts = texts.coalesce(num_partitions).sortWithinPartitions(
        xxhash64("doc_id"), "doc_id", "text"
    )
    indexed_texts = sorted_texts.withColumn("row_id", monotonically_increasing_id())
    return indexed_texts.mapInArrow(
        pack_partition, f"doc_id {texts.dtypes[0][1]}, {_CHUNK_SCHEMA}"
    )


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, window: int = 4096
) -> DataFrame:
    """Return one training row per ``sequence_id``, with ``ids`` padded to ``window`` and the ordered ``doc_ids`` and
    ``lengths`` of its chunks for building attention masks. Each group holds at most ``window`` tokens.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = call_function(
        "rpad", ids, lit(4 * window), lit(pad_id.to_bytes(4, "little"))
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    output_columns = {
        "ids": padded_ids,
        "doc_ids": col("pieces.doc_id"),
        "lengths": col("pieces.length"),
    }
    return sequences.withColumns(output_columns).drop("pieces")


def split_into_windows(
    doc_tokens: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start offset and length of each chunk of at most ``window`` tokens."""
    chunk_counts = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), chunk_counts)
    starts = lengths_to_local_indices(chunk_counts) * window
    return doc_indices, starts, np.minimum(doc_tokens[doc_indices] - starts, window)


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the chunks and return each chunk's zero-based sequence index and offset within that sequence."""
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = CapacitySegmentTree(window)
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for chunk, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        sequence, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences = max(num_sequences, sequence + 1)
        sequences[chunk], offsets[chunk] = sequence, window - capacity
        if capacity > length:
            open_sequences.add(sequence, capacity - length)
    return sequences, offsets


class CapacitySegmentTree:
    """A segment tree of partially filled sequences, with one leaf per remaining capacity.

    Each node stores the maximum remaining capacity of any sequence in its subtree, or 0 if there is none.
    """

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence: int, capacity: int) -> None:
        self._by_room[capacity].append(sequence)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return it with its remaining capacity, or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        capacity = node - self._first_leaf
        sequence = self._by_room[capacity].pop()
        if not self._by_room[capacity]:
            self._set_leaf(capacity, 0)
        return sequence, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._first_leaf + capacity
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2
