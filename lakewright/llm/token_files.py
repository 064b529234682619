"""Read and write token ids as Huffman-coded binary files.

An output directory contains ``part-<number>.tokens`` files in ascending document id order, plus a Parquet
``manifest`` that Spark commits last. Each file is self-contained and has these sections, all little-endian:

- the encoded token ids, with each document starting on a byte boundary;
- the code length of every token id in the vocabulary, one byte each;
- one record per document: its id, a flag for whether the id is non-null, and its token count;
- one checkpoint per block: the bit offset of every ``block_tokens``-th token in each document;
- a footer with the section sizes.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from lakewright.llm import arrays
from lakewright.llm.encoder import BATCH_BYTES, load_encoder
from lakewright.llm.huffman import CanonicalCode, compute_code_lengths
from lakewright.runtime import filesystem, tasks
from lakewright.runtime.workspace import materialize, scratch_scope
from lakewright.session import get_shuffle_partitions

_MANIFEST_SCHEMA = "file_no int, documents bigint, tokens bigint"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<i8")])
# Encoded size in bytes, vocabulary size, document count, block count, tokens per block, and magic bytes.
_FOOTER = struct.Struct("<5q8s")
_MAGIC = b"LWTOKEN1"
# The token digest breaks ties on doc_id. The serial only allows a file boundary to fall between identical rows.
_SORT_COLUMNS = ("doc_id", "digest", "serial")

_MIN_FILE_TOKENS = 1 << 18
_SAMPLES_PER_FILE = 16
_ENCODE_BATCH_BYTES = 256 << 10
_DECODE_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    *,
    end_id: int,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    file_tokens: int = 1 << 28,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each full text, append ``end_id``, and write the tokens to a new ``folder`` by ascending document id.

    All files share one Huffman code built from corpus-wide token frequencies; only one count per token id is
    collected from the executors. Texts are tokenized once and encoded before the shuffle, so the sort moves only
    compressed bytes. Each file holds about ``file_tokens`` tokens, or fewer if needed to keep all tasks busy.

    A null or empty text produces only ``end_id``. Rows with a null id sort first. Rows with duplicate ids are all
    written, ordered by a hash of their tokens, and are split across files like any other rows regardless of skew.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tasks.ship_library(spark)
    folder = filesystem.ensure_empty_folder(spark, folder)
    vocab_size = max(load_encoder(tokenizer_path).vocabulary_size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, "text", BATCH_BYTES):
            ids, lengths = load_encoder(tokenizer_path).encode(batch["text"], end_id)
            ids = arrays.pack_binary(
                ids.astype(id_dtype), arrays.lengths_to_offsets(lengths)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "tokens": lengths, "ids": ids}
            )

    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"), col(text_column).alias("text")
    )
    with scratch_scope(spark):
        tokenized = texts.mapInArrow(
            tokenize, "doc_id bigint, tokens bigint, ids binary"
        )
        tokenized = tokenized.withColumns(
            {"digest": xxhash64("ids"), "serial": monotonically_increasing_id()}
        )
        tokenized = materialize(tokenized, "token-ids", compression="zstd")
        frequencies = _count_ids(tokenized, id_dtype, vocab_size)
        code_lengths = compute_code_lengths(frequencies, max_code_bits)
        tokens_per_partition = max(
            int(frequencies.sum()) // get_shuffle_partitions(spark), _MIN_FILE_TOKENS
        )
        file_boundaries = _sample_file_boundaries(
            tokenized, min(tokens_per_partition, file_tokens)
        )
        encoded = _huffman_encode(
            tokenized, id_dtype, code_lengths, file_boundaries, block_tokens
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first := next(batches, None)) is not None:
                file_no = first["file_no"][:1]
                doc_lengths = _write_file(
                    _path(folder, file_no[0].as_py()),
                    chain([first], batches),
                    code_lengths,
                    block_tokens,
                )
                yield pa.record_batch(
                    {
                        "file_no": file_no,
                        "documents": [len(doc_lengths)],
                        "tokens": [doc_lengths.sum()],
                    }
                )

        partitioned = encoded.repartitionById(
            len(file_boundaries) + 1, "file_no"
        ).sortWithinPartitions("doc_id", "digest", "code")
        partitioned.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens``, and the
    decoded ``ids`` as little-endian unsigned 32-bit integers.
    """
    tasks.ship_library(spark)
    folder = filesystem.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with tasks.open_file(_path(folder, entry["file_no"])) as file:
                yield from TokenFile(file).batches(entry["start"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    start = F.sum("tokens").over(Window.orderBy("file_no")) - col("tokens")
    files = manifest.select("file_no", start.alias("start")).repartitionById(
        max(manifest.count(), 1), "file_no"
    )
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for one token file, usable in a Spark task or a training loop."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        encoded_size, vocab_size, n_documents, n_blocks, block_tokens, _ = (
            _FOOTER.unpack(footer)
        )
        metadata = file.read_at(file.size() - encoded_size, encoded_size)
        self._file = file
        self.code = CanonicalCode(np.frombuffer(metadata, np.uint8, vocab_size))
        self.documents = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, n_documents, vocab_size
        )
        self.document_starts = arrays.lengths_to_offsets(self.documents["tokens"])
        checkpoints = np.frombuffer(
            metadata, "<i8", n_blocks, vocab_size + self.documents.nbytes
        )
        self._checkpoints = np.append(checkpoints, 8 * encoded_size)
        self._block_starts = np.append(
            _compute_block_layout(self.document_starts, block_tokens)[0],
            self.document_starts[-1],
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        first_block = np.searchsorted(self._block_starts, start, "right") - 1
        blocks = slice(first_block, np.searchsorted(self._block_starts, stop) + 1)
        bit_offsets = self._checkpoints[blocks]
        token_offsets = self._block_starts[blocks]
        first_byte = int(bit_offsets[0]) // 8
        data = self._file.read_at(
            (int(bit_offsets[-1]) + 7) // 8 - first_byte, first_byte
        )
        return self.code.decode(
            data, bit_offsets[:-1] - 8 * first_byte, np.diff(token_offsets)
        )[start - token_offsets[0] : stop - token_offsets[0]]

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield record batches for :func:`read_token_files`. ``base_offset`` is the token count of all earlier files."""
        for rows in arrays.balanced_slices(
            self.documents["tokens"], _DECODE_BATCH_TOKENS
        ):
            documents = self.documents[rows]
            starts = self.document_starts[rows.start : rows.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": base_offset + starts[:-1],
                    "n_tokens": np.diff(starts),
                    "ids": arrays.pack_binary(
                        self.ids(starts[0], starts[-1]), starts - starts[0]
                    ),
                }
            )


def _path(folder: str, file_no: int) -> str:
    return f"{folder}/part-{file_no:06d}.tokens"


def _count_ids(tokenized: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in arrays.rebatch_by_bytes(batches, "ids", BATCH_BYTES):
            counts += np.bincount(
                arrays.unpack_binary(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition_ids, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _extract_sort_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the ``_SORT_COLUMNS`` as NumPy records that match Spark's sort order, with null ids first."""
    fields = [
        rows["doc_id"].is_valid(),
        *[rows[name].fill_null(0) for name in _SORT_COLUMNS],
    ]
    return np.rec.fromarrays([np.asarray(field) for field in fields])


def _sample_file_boundaries(tokenized: DataFrame, file_tokens: int) -> np.ndarray:
    """Estimate the sort keys at which new files start, using a length-weighted sample of a few documents per file."""
    sample_interval = max(file_tokens // _SAMPLES_PER_FILE, 1)
    sample = tokenized.where(
        pmod(xxhash64("serial"), lit(sample_interval)) < col("tokens")
    )
    sample = sample.select(*_SORT_COLUMNS, "tokens").toArrow()
    keys = _extract_sort_keys(sample)
    order = np.argsort(keys)
    file_slices = arrays.balanced_slices(
        np.maximum(sample["tokens"].to_numpy()[order], sample_interval), file_tokens
    )
    return keys[order[[file_slice.start for file_slice in file_slices[1:]]]]


def _compute_block_layout(
    document_starts: np.ndarray, block_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting token offset of each block and the number of blocks per document."""
    block_counts = -(-np.diff(document_starts) // block_tokens)
    return (
        np.repeat(document_starts[:-1], block_counts)
        + arrays.lengths_to_local_indices(block_counts) * block_tokens,
        block_counts,
    )


def _huffman_encode(
    tokenized: DataFrame,
    id_dtype: np.dtype,
    code_lengths: np.ndarray,
    file_boundaries: np.ndarray,
    block_tokens: int,
) -> DataFrame:
    """Assign each document to a file and encode it as ``code``, with ``checkpoints`` as bit offsets into ``code``."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(code_lengths)
        for batch in arrays.rebatch_by_bytes(batches, "ids", _ENCODE_BATCH_BYTES):
            ids, starts = arrays.unpack_binary(batch["ids"], id_dtype)
            data, bit_offsets = code.encode(ids, starts)
            block_starts, block_counts = _compute_block_layout(starts, block_tokens)
            checkpoints = bit_offsets[block_starts] - np.repeat(
                bit_offsets[starts[:-1]], block_counts
            )
            yield pa.record_batch(
                {
                    "file_no": np.searchsorted(
                        file_boundaries, _extract_sort_keys(batch), "right"
                    ).astype(np.int32),
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "tokens": batch["tokens"],
                    "code": arrays.pack_binary(data, bit_offsets[starts] // 8),
                    "checkpoints": pa.ListArray.from_arrays(
                        arrays.lengths_to_offsets(block_counts), checkpoints
                    ),
                }
            )

    return tokenized.mapInArrow(
        encode_partition,
        "file_no int, doc_id bigint, digest bigint, tokens bigint, code binary, checkpoints array<bigint>",
    )


def _write_file(
    path: str,
    batches: Iterable[pa.RecordBatch],
    code_lengths: np.ndarray,
    block_tokens: int,
) -> np.ndarray:
    """Write one token file and return the token count of each document in it."""
    documents, checkpoints, encoded_size = [], [], 0
    with tasks.create_file(path) as stream:
        for batch in batches:
            data, offsets = arrays.unpack_binary(batch["code"])
            stream.write(data)
            doc_bit_offsets = np.repeat(
                8 * (encoded_size + offsets[:-1]),
                batch["checkpoints"].value_lengths().to_numpy(),
            )
            checkpoints.append(
                doc_bit_offsets + batch["checkpoints"].flatten().to_numpy()
            )
            fields = [
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
                batch["tokens"],
            ]
            documents.append(
                np.rec.fromarrays(
                    [np.asarray(field) for field in fields], _DOCUMENT_DTYPE
                )
            )
            encoded_size += len(data)
        documents, checkpoints = np.concatenate(documents), np.concatenate(
            checkpoints
        ).astype("<i8")
        footer = _FOOTER.pack(
            encoded_size,
            len(code_lengths),
            len(documents),
            len(checkpoints),
            block_tokens,
            _MAGIC,
        )
        stream.write(
            b"".join(
                [
                    code_lengths.tobytes(),
                    documents.tobytes(),
                    checkpoints.tobytes(),
                    footer,
                ]
            )
        )
    return documents["tokens"]
