"""Executor-side functions for byte ranges of text files, given as rows of ``path``, ``size``, ``start``, ``stop``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lakewright.runtime.tasks import open_file

SPLIT_COLUMNS = "piece_start bigint, content binary"
# Each array holds two values: the first assumes the range starts outside quotes, the second inside.
RANGE_STATS_COLUMNS = (
    "quotes bigint, last_record_end array<bigint>, records_ended array<bigint>"
)

_LF, _CR, _QUOTE = b'\n\r"'
_BATCH_BYTES = 8 << 20
_LOOK_AHEAD_BYTES = 16 << 10


def read(
    batches: Iterator[pa.RecordBatch], skip_header: bool, ignore_errors: bool
) -> Iterator[pa.RecordBatch]:
    """Add the lines starting in each range as ``content``. With ``ignore_errors``, failed reads give null content."""
    for batch in batches:
        starts, contents, buffered_bytes = [], [], 0
        for num_read, byte_range in enumerate(
            batch.select(["path", "size", "start", "stop"]).to_pylist(), 1
        ):
            try:
                start, content = _read_lines(**byte_range, skip_header=skip_header)
            except OSError:
                if not ignore_errors:
                    raise
                start, content = byte_range["start"], None
            starts.append(start)
            contents.append(content)
            buffered_bytes += len(content or b"")
            if buffered_bytes >= _BATCH_BYTES or num_read == len(batch):
                output = batch[num_read - len(starts) : num_read].append_column(
                    "piece_start", pa.array(starts, pa.int64())
                )
                yield output.append_column("content", pa.array(contents, pa.binary()))
                starts, contents, buffered_bytes = [], [], 0


def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each range's quote count (for ``quoted`` files), last record boundary and number of records ending in it."""
    for batch in batches:
        ranges = batch.select(["path", "start", "stop", "quoted"]).to_pylist()
        quote_counts, last_ends, record_counts = zip(
            *[_find_record_ends(**row) for row in ranges], strict=True
        )
        batch = batch.append_column("quotes", pa.array(quote_counts, pa.int64()))
        batch = batch.append_column(
            "last_record_end", pa.array(last_ends, pa.list_(pa.int64()))
        )
        yield batch.append_column(
            "records_ended", pa.array(record_counts, pa.list_(pa.int64()))
        )


def _read_lines(
    path: str, size: int, start: int, stop: int, skip_header: bool
) -> tuple[int, bytes]:
    with open_file(path) as file:
        if file.size() != size:
            raise OSError(f"{path} has changed since it was listed")
        data_start = _find_header_end(file) if skip_header else 0
        start, stop = (
            max(_find_line_start(file, offset), data_start) for offset in (start, stop)
        )
        return start, file.read_at(stop - start, start)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first line starting at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        chunk = file.read_at(_LOOK_AHEAD_BYTES, offset - 1)
        if _LF in chunk:
            return offset + chunk.index(_LF)
        offset += len(chunk)
    return min(offset, file.size())


def _find_header_end(file: pa.NativeFile) -> int:
    offset = 0
    while (chunk := file.read_at(2, offset)).startswith((b"\n", b"\r\n")):
        offset += chunk.index(_LF) + 1
    return _find_line_start(file, offset + 1)


def _find_record_ends(
    path: str, start: int, stop: int, quoted: bool
) -> tuple[int, list, list]:
    """Return a range's quote count, plus its last record boundary and record count for each initial quote state.

    An unreadable range reports no records; the error surfaces later, when its content is read.
    """
    # The two bytes before an LF determine whether its line is empty.
    lookback = min(start, 2)
    try:
        with open_file(path) as file:
            data = np.frombuffer(
                b"\n" * (2 - lookback)
                + file.read_at(stop - start + lookback, start - lookback),
                np.uint8,
            )
    except OSError:
        return 0, [None, None], [0, 0]
    line_ends = np.flatnonzero(data[2:] == _LF)
    quote_offsets = np.flatnonzero(data[2:] == _QUOTE) if quoted else []
    is_empty = (data[line_ends + 1] == _LF) | (data[line_ends + 1] == _CR) & (
        data[line_ends] == _LF
    )
    unquoted_masks = [
        np.searchsorted(quote_offsets, line_ends) % 2 == starts_in_quotes
        for starts_in_quotes in (0, 1)
    ]
    last_ends = [
        start + int(line_ends[mask][-1]) + 1 if mask.any() else None
        for mask in unquoted_masks
    ]
    return (
        len(quote_offsets),
        last_ends,
        [int((mask & ~is_empty).sum()) for mask in unquoted_masks],
    )
