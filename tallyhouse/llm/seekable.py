"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

Any Zstandard tool decompresses such a file to the concatenated contents of its frames. A skippable
metadata frame, which these tools ignore, sits between the data frames and the seek table.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tallyhouse.llm.files import ReadAheadBuffer
from tallyhouse.llm.words import lengths_to_offsets

# Magic numbers and struct layouts of the format. All integers are little-endian.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_METADATA_CHECKSUM = struct.Struct("<I")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Writes compressed frames to a stream. Call ``finish`` to complete the file."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self.size = 0

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as one frame."""
        self._put(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata frame and the seek table."""
        metadata = _METADATA_CHECKSUM.pack(_checksum(metadata)) + metadata
        self._put(
            _SKIPPABLE_HEADER.pack(_METADATA_MAGIC, len(metadata)) + metadata, b""
        )
        n_frames = len(self._entries) // _SEEK_TABLE_ENTRY.size
        seek_table = self._entries + _FOOTER.pack(
            n_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _SKIPPABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _put(self, frame: bytes, content: bytes) -> None:
        self.size += self._stream.write(frame)
        self._entries += _SEEK_TABLE_ENTRY.pack(
            len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Reads individual frames by index. Reading corrupt data raises ``ValueError``.

    ``note`` holds the file's metadata, and ``bounds`` the frame offsets in the decompressed content.
    """

    def __init__(self, file: pa.NativeFile):
        table_end = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(table_end, 0)).rjust(_FOOTER.size)
        n_frames, descriptor, magic = _FOOTER.unpack(footer)
        table_start = table_end - n_frames * _SEEK_TABLE_ENTRY.size
        is_valid_footer = (descriptor, magic) == (_CHECKSUM_FLAG, _FOOTER_MAGIC)
        if not is_valid_footer or not 0 < table_start < table_end:
            raise ValueError("the file does not end in a seek table")
        entries = np.frombuffer(
            file.read_at(table_end - table_start, table_start), "<u4"
        )
        compressed_sizes, decompressed_sizes, self._checksums = entries.reshape(
            n_frames, 3
        ).T
        self._offsets = lengths_to_offsets(compressed_sizes).tolist()
        if self._offsets[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise ValueError("the seek table does not fit the file")
        self._file = ReadAheadBuffer(file)
        self._decompressor = zstandard.ZstdDecompressor()
        self.bounds = lengths_to_offsets(decompressed_sizes[:-1])

        metadata_payload = self._stored(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        self.note = metadata_payload[_METADATA_CHECKSUM.size :]
        if not metadata_payload.startswith(
            _METADATA_CHECKSUM.pack(_checksum(self.note))
        ):
            raise ValueError("the note fails its checksum")

    def read(self, number: int) -> bytes:
        """Decompress one frame, verify its checksum and return its content."""
        try:
            content = self._decompressor.decompress(self._stored(number))
        except zstandard.ZstdError as exc:
            raise ValueError(f"frame {number} is damaged") from exc
        if _checksum(content) != self._checksums[number]:
            raise ValueError(f"frame {number} is damaged")
        return content

    def _stored(self, number: int) -> bytes:
        start, end = self._offsets[number : number + 2]
        return self._file.read_at(start, end - start)
