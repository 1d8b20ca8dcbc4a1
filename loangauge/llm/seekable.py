"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and little-endian struct layouts of the seek table.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HEADER_FORMAT = "<II"  # magic, size excluding the header
ENTRY_FORMAT = "<II"  # compressed size, decompressed size
FOOTER_FORMAT = "<IBI"  # frame count, descriptor, magic


class SeekableWriter:
    """Appends records to a file, flushing each frame once it reaches ``frame_bytes``. Records never span frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            FOOTER_FORMAT, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(struct.pack(ENTRY_FORMAT, len(frame), len(self._pending)))
        self._pending.clear()


class SeekableReader:
    """Reads individual frames from a file finalised by ``SeekableWriter``. Rejects files without a valid seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(0, 2)
        table_end = file.tell() - struct.calcsize(FOOTER_FORMAT)
        num_frames, descriptor, magic = struct.unpack(
            FOOTER_FORMAT, self._read(table_end, struct.calcsize(FOOTER_FORMAT))
        )
        if magic != SEEKABLE_MAGIC or descriptor:
            raise ValueError(
                "The file does not end in a seek table; it may have been cut short"
            )
        table_size = num_frames * struct.calcsize(ENTRY_FORMAT)
        entries = struct.iter_unpack(
            ENTRY_FORMAT, self._read(table_end - table_size, table_size)
        )
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Decompress one frame, verify its checksum and return its content."""
        start, end = self._starts[index : index + 2]
        return zstandard.decompress(self._read(start, end - start))

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise ValueError("The file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(size)
