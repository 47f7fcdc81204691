"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table stores frame sizes for random access in a skippable frame, so any Zstandard decoder can
still read the file sequentially.
"""

from itertools import accumulate
from struct import calcsize, iter_unpack, pack, unpack

import pyarrow as pa
import zstandard

from bilanlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The format's magic numbers and struct layouts, all little-endian.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"  # skippable magic, seek table size
_ENTRY_FORMAT = "<II"  # compressed size, decompressed size
_FOOTER_FORMAT = "<IBI"  # number of frames, descriptor, seekable magic


class FrameWriter:
    """Buffers records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int):
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._entries.append(pack(_ENTRY_FORMAT, len(frame), len(self._pending)))
        self._pending = bytearray()


class FrameReader:
    """Reads individual frames using the seek table. Raises on a truncated or corrupt file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        table_end = source.size() - calcsize(_FOOTER_FORMAT)
        if table_end < calcsize(_HEADER_FORMAT):
            raise ValueError("The file is too short to hold a seek table")
        num_frames, descriptor, magic = unpack(
            _FOOTER_FORMAT, source.read_at(calcsize(_FOOTER_FORMAT), table_end)
        )
        if magic != _SEEKABLE_MAGIC or descriptor:
            raise ValueError("The file does not end in a plain seek table")
        seek_table = source.read_at(
            num_frames * calcsize(_ENTRY_FORMAT),
            table_end - num_frames * calcsize(_ENTRY_FORMAT),
        )
        self._starts = [
            0,
            *accumulate(size for size, _ in iter_unpack(_ENTRY_FORMAT, seek_table)),
        ]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start = self._starts[index]
        end = self._starts[index + 1]
        return zstandard.decompress(self._source.read_at(end - start, start))
