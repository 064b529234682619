"""The seekable Zstandard format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard tool can read these files sequentially. The seek table allows random access to individual frames.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from lakewright.llm.arrays import lengths_to_offsets

# Magic numbers for the skippable frame and the footer, as defined by the format specification.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM_FLAG = 0x80


def write_frames(stream: BinaryIO, payloads: Iterable[bytes], level: int = 3) -> None:
    """Write each payload as a checksummed frame, then append the seek table."""
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    entries = []
    for payload in payloads:
        frame = compressor.compress(payload)
        stream.write(frame)
        entries.append(_ENTRY.pack(len(frame), len(payload)))
    seek_table = b"".join(entries) + _FOOTER.pack(len(entries), 0, _FOOTER_MAGIC)
    stream.write(_TABLE_HEADER.pack(_TABLE_MAGIC, len(seek_table)) + seek_table)


class FrameReader:
    """Random-access reader for the frames of a seekable file."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        n_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, footer_offset))
            if footer_offset > 0
            else (0, 0, 0)
        )
        if magic != _FOOTER_MAGIC:
            raise ValueError("the file does not end in a seek table")
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        seek_table = file.read_at(
            4 * n_fields * n_frames, footer_offset - 4 * n_fields * n_frames
        )
        self._file = file
        self._offsets = lengths_to_offsets(
            np.frombuffer(seek_table, "<u4")[::n_fields]
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def read(self, frame_index: int) -> bytes:
        """Read and decompress one frame. Raises an error if the frame is corrupt."""
        start, end = self._offsets[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
