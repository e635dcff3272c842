"""Read records from a gzipped WARC file starting at any byte offset, without an index."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13

# Maximum size of a stored (uncompressed) DEFLATE block, after which a new block header is required.
_MAX_STORED_BLOCK_BYTES = 0xFFFF


class CorruptArchiveError(ValueError):
    """Raised when there is no valid record at an expected offset."""


@dataclass
class Record:
    """A WARC record whose gzip member spans bytes `offset` to `end` of its file."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and body. If the block is not an HTTP message, the entire block is the body."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return _split_message(self.block)
        return {}, self.block


def read_records_in_range(
    file: pa.NativeFile, start: int, stop: int, name: str
) -> Iterator[Record]:
    """Yield, in full, the records that start in ``[start, stop)``. Adjacent ranges yield each record exactly once.

    The gzip magic bytes can occur by chance, so a candidate must decompress to a WARC header and a block of the
    declared length. They also occur in nested archives that were stored uncompressed as a record's payload, so a
    candidate must begin a contiguous run of valid members that is longer than any stored block or reaches end of file.
    """
    reader = _ArchiveReader(file, name)
    offset = (
        next(filter(reader.leads_on, reader.candidates(start, stop)), None)
        if start
        else 0
    )
    if offset is None:
        return
    while offset < min(stop, reader.size):
        record = reader.record_at(offset)
        yield record
        offset = record.end
    # The next range would silently skip records that are closely followed by corruption, so raise here.
    if not reader.leads_on(offset):
        raise CorruptArchiveError(f"{name} is damaged after byte {offset}")


class _ArchiveReader:
    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self.size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def candidates(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, min(stop, self.size), _READ_BYTES):
            data = self._file.read_at(
                min(_READ_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1, chunk_start
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def leads_on(self, offset: int) -> bool:
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self.size)
        try:
            while offset < lookahead_end:
                offset = self.record_at(offset).end
        except CorruptArchiveError:
            return False
        return True

    def record_at(self, offset: int) -> Record:
        corruption_error = CorruptArchiveError(
            f"{self._name} has no gzip member with one WARC record at byte {offset}"
        )
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            data = self._read(end)
            end += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error as error:
                raise corruption_error from error
            if not data or not _WARC_MAGIC.startswith(content[: len(_WARC_MAGIC)]):
                raise corruption_error
        headers, body = _split_message(bytes(content))
        content_length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not content_length.isdecimal()
            or body[int(content_length) :] != _BLANK_LINE
        ):
            raise corruption_error
        return Record(
            offset,
            end - len(decompressor.unused_data),
            headers,
            body[: int(content_length)],
        )

    def _read(self, offset: int) -> bytes:
        if not 0 <= offset - self._buffer_start < len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + _INFLATE_BYTES
        ]


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body. The start line is discarded."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}, body
