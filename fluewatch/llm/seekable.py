"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from fluewatch.llm.batches import lengths_to_offsets

# The format's magic numbers, and the flag indicating that seek table entries include checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file fails an integrity check."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def __len__(self) -> int:
        return len(self._entries) // _ENTRY.size

    def add(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))

    def finish(self) -> None:
        seek_table = self._entries + _FOOTER.pack(
            len(self), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class FrameReader:
    """Loads the seek table and reads frames on demand. `starts` holds the frames' decompressed offsets."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._decompressor = zstandard.ZstdDecompressor()
        size = file.size()
        if size < _HEADER.size + _FOOTER.size:
            raise CorruptFileError(f"{name} is too short for a seek table")
        n_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, size - _FOOTER.size)
        )
        table_start = size - _FOOTER.size - n_frames * _ENTRY.size
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or table_start < _HEADER.size:
            raise CorruptFileError(f"{name} does not end in a seek table")
        seek_table = np.frombuffer(
            file.read_at(n_frames * _ENTRY.size, table_start), "<u4"
        ).reshape(-1, 3)
        self._offsets = lengths_to_offsets(seek_table[:, 0])
        self.starts = lengths_to_offsets(seek_table[:, 1])
        self._checksums = seek_table[:, 2]
        if self._offsets[-1] != table_start - _HEADER.size:
            raise CorruptFileError(f"the frames of {name} do not add up to its size")

    def read(self, frame_index: int) -> bytes:
        start, stop = self._offsets[frame_index : frame_index + 2].tolist()
        try:
            content = self._decompressor.decompress(
                self._file.read_at(stop - start, start)
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} of {self._name} cannot be decompressed"
            ) from error
        if (
            len(content) != self.starts[frame_index + 1] - self.starts[frame_index]
            or _checksum(content) != self._checksums[frame_index]
        ):
            raise CorruptFileError(
                f"frame {frame_index} of {self._name} fails its checksum"
            )
        return content
