"""Parsing of individual WARC records (ISO 28500), uncompressed or stored as one gzip member each."""

import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

_HEADER_PATTERN = re.compile(
    rb"WARC/\d+\.\d+\r\n(?:[!-9;-~]++:.*\r\n(?:[ \t].*\r\n)*+)++\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\n(?i:content-length):\s*([0-9]{1,18})[ \t]*\r\n"
)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_PLAIN_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class WarcRecord(NamedTuple):
    """A parsed WARC record. `successor` is the file offset just after the record."""

    header: bytes
    block: bytes
    successor: int

    @property
    def fields(self) -> dict[str, str]:
        """The unfolded header values, keyed by lowercase field name."""
        lines = _LINE_FOLD_PATTERN.sub(" ", self.header.decode(errors="replace")).split(
            "\r\n"
        )[1:-2]
        return {
            name.lower(): value.strip(" \t")
            for line in lines
            for name, _, value in [line.partition(":")]
        }


class WarcArchive:
    """A random-access reader that can attempt to parse a record at any offset of an open file."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def magic_offsets(self, start: int, stop: int) -> Iterator[int]:
        """Return the offsets in [start, stop) that match the record magic bytes. May include false positives."""
        magic = _GZIP_MAGIC if self._is_gzip else _PLAIN_MAGIC
        self._file.seek(start)
        content = self._file.read(stop - start + len(magic) - 1)
        return (
            start + match.start() for match in re.finditer(re.escape(magic), content)
        )

    def record_at(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """Return the record at `offset`, or None if it is invalid, incomplete or has a header over 16 MB.

        With `with_block=False`, memory use is bounded regardless of decompressed size. This matters
        because the offset may point into an arbitrary page payload.
        """
        self._file.seek(offset)
        try:
            return (
                self._gzip_record(with_block)
                if self._is_gzip
                else self._plain_record(offset, with_block)
            )
        except zlib.error:
            return None

    def _plain_record(self, offset: int, with_block: bool) -> WarcRecord | None:
        if (
            parsed := _read_header(iter(partial(self._file.read, _READ_BYTES), b""))
        ) is None:
            return None
        header, length, _ = parsed
        block_end = offset + len(header) + length
        read_size = length if with_block else 0
        if block_end + len(_BLANK_LINE) > self._size:
            return None
        self._file.seek(block_end - read_size)
        block = self._file.read(read_size)
        return (
            WarcRecord(header, block, self._file.tell())
            if self._file.read(len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def _gzip_record(self, with_block: bool) -> WarcRecord | None:
        decompressor = zlib.decompressobj(wbits=31)

        def decompress_chunks() -> Iterator[bytes]:
            while not decompressor.eof and (
                compressed := decompressor.unconsumed_tail
                or self._file.read(_READ_BYTES)
            ):
                yield decompressor.decompress(compressed, _READ_BYTES)

        if (parsed := _read_header(chunks := decompress_chunks())) is None:
            return None
        header, length, first_chunk = parsed
        buffer = bytearray()
        n_remaining = length + len(_BLANK_LINE)
        for chunk in chain([first_chunk], chunks):
            if (n_remaining := n_remaining - len(chunk)) < 0:
                return None
            buffer += chunk
            if not with_block:
                del buffer[: -len(_BLANK_LINE)]
        if n_remaining or not decompressor.eof or not buffer.endswith(_BLANK_LINE):
            return None
        del buffer[-len(_BLANK_LINE) :]
        return WarcRecord(
            header, bytes(buffer), self._file.tell() - len(decompressor.unused_data)
        )


def _read_header(chunks: Iterator[bytes]) -> tuple[bytes, int, bytes] | None:
    """Return the leading WARC header, its block length and any bytes read past it, or None if it is invalid."""
    buffer = bytearray()
    for chunk in chunks:
        search_start = max(len(buffer) - len(_BLANK_LINE), 0)
        buffer += chunk
        if buffer.find(_BLANK_LINE, search_start) >= 0:
            header = _HEADER_PATTERN.match(buffer)
            length = header and _CONTENT_LENGTH_PATTERN.search(buffer, 0, header.end())
            return (
                (bytes(header[0]), int(length[1]), bytes(buffer[header.end() :]))
                if length
                else None
            )
        if len(buffer) >= _MAX_HEADER_BYTES or not _PLAIN_MAGIC.startswith(
            buffer[: len(_PLAIN_MAGIC)]
        ):
            break
    return None
