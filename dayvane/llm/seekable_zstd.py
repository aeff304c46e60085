"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from dayvane.llm.arrays import lengths_to_offsets

# Magic numbers for the seek table's header and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_PAIR, _PAIR_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class FrameWriter:
    """Writes frames to a stream. Call :meth:`finish` afterwards to write the seek table."""

    def __init__(self, sink: BinaryIO, level: int = 3):
        self._sink, self._entries = sink, []
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)

    def write(self, content: bytes) -> int:
        """Write ``content`` as a compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries.append(struct.pack(_PAIR, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(_FOOTER, len(self._entries), 0, SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._sink.write(
            struct.pack(_PAIR, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Provides random access to individual frames without reading the others."""

    def __init__(self, source: BinaryIO):
        source.seek(-_FOOTER_BYTES, 2)
        n_frames, descriptor, magic = struct.unpack(_FOOTER, source.read(_FOOTER_BYTES))
        if magic != SEEKABLE_MAGIC or descriptor:
            raise ValueError("the file does not end with a plain seek table")
        source.seek(-_FOOTER_BYTES - n_frames * _PAIR_BYTES, 2)
        compressed_sizes = np.frombuffer(source.read(n_frames * _PAIR_BYTES), "<u4")[
            ::2
        ]
        self._source = source
        self._bounds = lengths_to_offsets(compressed_sizes).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, frame_idx: int) -> bytes:
        start, end = self._bounds[frame_idx : frame_idx + 2]
        self._source.seek(start)
        return self._decompressor.decompress(self._source.read(end - start))
