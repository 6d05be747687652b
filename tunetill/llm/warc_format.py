"""Encode and lazily read WARC records (ISO 28500), uncompressed or gzipped per record."""

import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

CRLF = b"\r\n"
BLANK_LINE = CRLF + CRLF

# Some servers end HTTP header lines with a bare line feed, and crawlers store them as sent.
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the conventional "sl" extra field: compressed and uncompressed member lengths.
_SKIP_PREFIX = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_SKIP_HEADER_BYTES = len(_SKIP_PREFIX) + 8
_TRAILER_BYTES = 8
_HEADER_READ, _BLOCK_READ = 1024, 1 << 16
_MAX_HEADER_BYTES = 1 << 20


class MalformedWarcError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


@dataclass(frozen=True)
class Record:
    """A record's byte offset and its headers, keyed by lowercase name.

    ``read_block`` reads the content block. Call it at most once, before reading the next record.
    """

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_head(first_line: str, headers: Iterable[tuple[str, str | None]]) -> bytes:
    """Encode a WARC or HTTP header and its blank line, omitting null fields and escaping CR/LF."""
    fields = [f"{name}: {value}" for name, value in headers if value is not None]
    lines = [field.replace("\r", "%0D").replace("\n", "%0A") for field in fields]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Encode a record, adding ``Content-Length`` and percent-encoding CR/LF in header values."""
    head = encode_head(
        "WARC/1.1", [*headers.items(), ("Content-Length", str(len(block)))]
    )
    record = b"".join([head, block, BLANK_LINE])
    if not compress:
        return record
    deflater = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=-zlib.MAX_WBITS)
    body = deflater.compress(record) + deflater.flush()
    lengths = struct.pack(
        "<II", _SKIP_HEADER_BYTES + len(body) + _TRAILER_BYTES, len(record)
    )
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    return b"".join([_SKIP_PREFIX, lengths, body, trailer])


def read_records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records that begin in a byte range. ``start`` must be a record boundary.

    Unread blocks are skipped with a seek. Only a gzip member without a stored length has to be
    decompressed to find its end, and that output is discarded.
    """
    offset = start
    while offset < end:
        file.seek(offset)
        prefix = file.read(_HEADER_READ)
        reader = (
            _GzipMemberReader
            if prefix.startswith(_GZIP_MAGIC)
            else _UncompressedRecordReader
        )(file, offset, prefix)
        version, headers = parse_head(reader.read_head())
        length = headers.get("content-length", "")
        if not version.startswith("WARC/") or not length.isdecimal():
            raise MalformedWarcError(f"No WARC record at byte {offset}")
        reader.block_length = int(length)
        yield Record(offset, headers, reader.read_block)
        offset = reader.end()
    if offset > end:
        raise MalformedWarcError("The last record is cut short")


def parse_head(head: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header's first line and fields. Repeated fields keep the last value."""
    unfolded = head.replace(CRLF, b"\n").replace(b"\n ", b" ").replace(b"\n\t", b" ")
    first_line, *lines = unfolded.decode(errors="replace").split("\n")
    fields = (line.partition(":") for line in lines)
    return first_line, {
        name.strip().lower(): value.strip(" \t") for name, _, value in fields
    }


def parse_http(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP message into status, headers and body. The status is None for requests."""
    separator = _HTTP_HEAD_END.search(block)
    head, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    first_line, headers = parse_head(head)
    code = first_line.partition(" ")[2][:3]
    status = int(code) if first_line.startswith("HTTP/") and code.isdecimal() else None
    return status, headers, body


class _UncompressedRecordReader:
    """Reader for a single uncompressed record."""

    def __init__(self, file: BinaryIO, offset: int, prefix: bytes):
        self.file = file
        self.offset = offset
        self.buffer = prefix
        self.head_length = self.block_length = 0

    def read_head(self) -> bytes:
        while BLANK_LINE not in self.buffer:
            chunk = self._more(max(_HEADER_READ, len(self.buffer)))
            if not chunk or len(self.buffer) > _MAX_HEADER_BYTES:
                raise MalformedWarcError(
                    f"The header at byte {self.offset} does not end"
                )
            self.buffer += chunk
        head, _, self.buffer = self.buffer.partition(BLANK_LINE)
        self.head_length = len(head) + len(BLANK_LINE)
        return head

    def read_block(self) -> bytes:
        chunks = [self.buffer]
        remaining = self.block_length - len(self.buffer)
        while remaining > 0:
            chunks.append(self._more(remaining))
            if not chunks[-1]:
                raise MalformedWarcError(
                    f"The record at byte {self.offset} is cut short"
                )
            remaining -= len(chunks[-1])
        return b"".join(chunks)[: self.block_length]

    def end(self) -> int:
        return self.offset + self.head_length + self.block_length + len(BLANK_LINE)

    def _more(self, size: int) -> bytes:
        return self.file.read(size)


class _GzipMemberReader(_UncompressedRecordReader):
    """Reader for a single gzipped record, decompressed on demand."""

    def __init__(self, file: BinaryIO, offset: int, prefix: bytes):
        super().__init__(file, offset, b"")
        self.inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self.pending = prefix
        self.inflated, self.skip_to = 0, None
        if prefix.startswith(_SKIP_PREFIX) and len(prefix) >= _SKIP_HEADER_BYTES:
            self.skip_to = (
                offset + struct.unpack_from("<I", prefix, len(_SKIP_PREFIX))[0]
            )

    def read_block(self) -> bytes:
        # Decompress to the end of the member so that zlib verifies its checksum.
        self.skip_to = None
        return super().read_block()

    def end(self) -> int:
        if self.skip_to and self.skip_to > self.offset:
            return self.skip_to
        while self._more(_BLOCK_READ):
            pass
        if self.offset + self.inflated != super().end():
            raise MalformedWarcError(
                f"The gzip member at byte {self.offset} is not exactly one record"
            )
        return self.file.tell() - len(self.inflater.unused_data)

    def _more(self, size: int) -> bytes:
        output = b""
        while not output and not self.inflater.eof:
            compressed = self.pending or self.file.read(min(size, _BLOCK_READ))
            output = self.inflater.decompress(compressed, size)
            self.pending = self.inflater.unconsumed_tail
            if not compressed and not output:
                raise MalformedWarcError(
                    f"The gzip member at byte {self.offset} is cut short"
                )
        self.inflated += len(output)
        return output
