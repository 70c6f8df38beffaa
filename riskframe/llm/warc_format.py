"""Read individual WARC records (ISO 28500) at known offsets in an uncompressed or per-record gzipped file."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**24

_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_LINES = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n)*+")
_INITIAL_READ_BYTES = 2**10
_GZIP_READ_BYTES = 2**14


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, the next record's offset, and the block if read."""

    fields: dict[str, str]
    successor: int
    block: bytes = b""

    @property
    def payload(self) -> bytes:
        """The content block, excluding any HTTP header."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(RECORD_END)[2] if is_http else self.block


class Archive:
    """A random-access reader for an open WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._magic = _GZIP_MAGIC if self._read(0, 3) == _GZIP_MAGIC else _WARC_MAGIC

    def magic_offsets(self, start: int, end: int) -> Iterator[int]:
        """Return the offsets of the magic bytes in a range. May include false positives inside payloads."""
        data = self._read(start, end - start + len(self._magic) - 1)
        return (
            start + match.start() for match in re.finditer(re.escape(self._magic), data)
        )

    def record_at(self, offset: int, with_block: bool = True) -> Record | None:
        """Read the record at ``offset``, or return None if no well-formed record starts there."""
        return (
            self._gzip_record(offset)
            if self._magic == _GZIP_MAGIC
            else self._plain_record(offset, with_block)
        )

    def _read(self, offset: int, length: int) -> bytes:
        return (
            self._file.read_at(min(length, self.size - offset), offset)
            if offset < self.size
            else b""
        )

    def _plain_record(self, offset: int, with_block: bool) -> Record | None:
        read_size = _INITIAL_READ_BYTES
        while len(
            data := self._read(offset, read_size)
        ) == read_size < MAX_HEADER_BYTES and _is_truncated_header(data):
            read_size *= 4
        if not (header := _parse_header(data)):
            return None
        fields, header_length, block_length = header
        block_end = offset + header_length + block_length
        if self._read(block_end, len(RECORD_END)) != RECORD_END:
            return None
        block = self._read(offset + header_length, block_length) if with_block else b""
        return Record(fields, block_end + len(RECORD_END), block)

    def _gzip_record(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        while not decompressor.eof and (
            compressed := self._read(offset, _GZIP_READ_BYTES)
        ):
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            offset += len(compressed) - len(decompressor.unused_data)
        if not decompressor.eof or not (header := _parse_header(content)):
            return None
        fields, header_length, block_length = header
        block = content[header_length:][:block_length]
        trailer = content[header_length + block_length :]
        return Record(fields, offset, bytes(block)) if trailer == RECORD_END else None


def _is_truncated_header(data: bytes) -> bool:
    match = _HEADER_LINES.match(data)
    return bool(match) and b"\n" not in data[match.end() :]


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Parse the leading header into (fields, header length, block length), or return None if it is invalid."""
    match = _HEADER_LINES.match(data)
    if not match or not data.startswith(b"\r\n", match.end()):
        return None
    unfolded = re.sub(r"\r\n[ \t]+", " ", match[0].decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:-1])
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = fields.get("content-length", "")
    return (
        (fields, match.end() + 2, int(length))
        if re.fullmatch(r"[0-9]{1,18}", length)
        else None
    )
