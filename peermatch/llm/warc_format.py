"""Encode and parse WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 16 * 1024
MAX_HEADER_BYTES = 16 * 1024 * 1024


class Record(NamedTuple):
    """A parsed record, or an `error`, at a byte `offset` in an archive. Field names are lowercased."""

    offset: int
    fields: Mapping[str, str]
    payload: bytes | None = None
    payload_digest: str | None = None
    error: str | None = None


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding its content length and block digest and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_sha1(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    compressor = zlib.compressobj(level, wbits=GZIP_WINDOW)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
        )
        + compressor.flush()
    )


def labelled_sha1(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A digest mismatch yields an error record. Each contiguous byte range that cannot be decompressed
    or parsed also yields one error record, and reading resumes at the next valid gzip member.
    """
    reader = _GzipMemberReader(stream)
    in_corrupt_range = False
    while (offset := reader.start_next()) is not None:
        try:
            fields, block = _parse_record(reader)
        except (ValueError, OverflowError, zlib.error) as error:
            if not in_corrupt_range:
                yield Record(offset, {}, error=str(error))
            in_corrupt_range = True
            reader.find_start_after(offset)
            continue
        in_corrupt_range = False
        try:
            yield Record(offset, fields, *_verify_payload(fields, block))
        except ValueError as error:
            yield Record(offset, fields, error=str(error))


class _GzipMemberReader:
    """Streaming decompressor for concatenated gzip members."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._unread = b""
        self._member = zlib.decompressobj(GZIP_WINDOW)

    def start_next(self) -> int | None:
        """Start the next member and return its offset, or None at the end of the archive."""
        self._unread = self._unread or self._stream.read(READ_BYTES)
        self._member = zlib.decompressobj(GZIP_WINDOW)
        return self._stream.tell() - len(self._unread) if self._unread else None

    def read(self, n_bytes: int) -> bytes:
        """Read `n_bytes` from the current member, or fewer if it ends. Never decompresses more than requested."""
        chunks = []
        while n_bytes > 0 and not self._member.eof:
            compressed = self._unread or self._stream.read(READ_BYTES)
            chunk = self._member.decompress(compressed, n_bytes)
            if not compressed and not chunk:
                raise ValueError("the archive ends within a record")
            self._unread = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            chunks.append(chunk)
            n_bytes -= len(chunk)
        return b"".join(chunks)

    def find_start_after(self, offset: int) -> None:
        self._stream.seek(offset + 1)
        buffer = b""
        while (start := buffer.find(GZIP_MAGIC)) < 0 and (
            chunk := self._stream.read(READ_BYTES)
        ):
            buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
        self._unread = buffer[start:] if start >= 0 else b""


def _parse_record(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    buffer = reader.read(1024)
    if not buffer.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    while BLANK_LINE not in buffer:
        if len(buffer) > MAX_HEADER_BYTES or not (chunk := reader.read(len(buffer))):
            raise ValueError("the header has no end")
        buffer += chunk
    header, _, block = buffer.partition(BLANK_LINE)
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines[1:])
    }
    length = int(fields.get("content-length", -1))
    # Request one extra byte to detect trailing data in the gzip member.
    block += reader.read(length + len(BLANK_LINE) + 1 - len(block))
    if length < 0 or block[length:] != BLANK_LINE:
        raise ValueError("the block does not have the stated length")
    return fields, block[:length]


def _verify_payload(
    fields: Mapping[str, str], block: bytes
) -> tuple[bytes | None, str | None]:
    """Return the verified payload and its hex digest. For a revisit, return None and the referenced payload's digest."""
    _verify_digest(block, fields.get("warc-block-digest"), "block")
    declared_digest = fields.get("warc-payload-digest")
    if fields.get("warc-type") == "revisit":
        return None, declared_digest and _parse_labelled_digest(declared_digest)[1]
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    return payload, _verify_digest(payload, declared_digest, "payload")


def _verify_digest(data: bytes, declared_digest: str | None, section_name: str) -> str:
    algorithm, expected = (
        _parse_labelled_digest(declared_digest) if declared_digest else ("sha1", None)
    )
    actual = hashlib.new(algorithm, data).hexdigest()
    if expected not in (None, actual):
        raise ValueError(f"the {section_name} does not match its digest")
    return actual


def _parse_labelled_digest(labelled_digest: str) -> tuple[str, str]:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise ValueError(f"unknown digest algorithm {algorithm[:20]!r}")
    value = value.rstrip("=")
    is_hex = len(value) == 2 * hashlib.new(algorithm).digest_size
    return algorithm, (
        value
        if is_hex
        else base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    )
