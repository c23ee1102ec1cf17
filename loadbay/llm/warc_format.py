"""Low-level WARC format (ISO 28500) support: serialize records and scan possibly corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import pickle
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from tempfile import SpooledTemporaryFile
from typing import NamedTuple
from urllib.parse import quote

from loadbay.llm.common.byte_streams import ByteStream

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = rb"WARC/[01]\.[0-9]{1,2}\r\n"
_HEADER_PATTERN = re.compile(
    _VERSION_LINE + rb"((?:[!-9;-~]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)++)\r\n"
)
_RESYNC_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_CORRUPT_MEMBER_ERROR = "corrupt member"

_READ_CHUNK_BYTES = 16 << 10
# Larger records are quarantined, which bounds memory use for a decompression bomb or an incorrect length.
# The limit applies per record; a member may contain any number of records.
MAX_MEMBER_BYTES = 1 << 30
# A member's records are buffered until its checksum is verified, and spill to a temporary file above this size.
_HELD_BYTES = 32 << 20


class WarcRecord(NamedTuple):
    """A valid record with lowercase field names. If gzipped, ``start`` and ``end`` are its member's offsets."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """An unreadable byte range and the first validation check it failed."""

    start: int
    end: int
    fault: str


class _WarcFormatError(Exception):
    """Raised when validation fails. The message identifies the failed check."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its block digest and content length.

    Fields set to None are omitted, and control characters in the header are percent-encoded.
    """
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *[
            f"{name}: {value}"
            for name, value in {**fields, **integrity_fields}.items()
            if value is not None
        ],
    ]
    header = "\r\n".join(
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def scan_archive(
    chunks: Iterable[bytes], *, in_member: bool = False
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the valid records and corrupt ranges of a gzipped or plain archive, releasing consumed bytes.

    After a validation failure, the scan resynchronizes by trying each later gzip header and version line until
    it finds a valid record. The search begins one byte into the corrupt range, because an incorrect length may
    extend into intact records.
    """
    stream = ByteStream(chunks)
    position = 0
    gap_start = 0
    error = None
    while magic := stream.read(position, len(_GZIP_MAGIC)):
        stream.release(position)
        try:
            if magic == _GZIP_MAGIC and not in_member:
                items, end, next_error = _read_member(stream, position)
            else:
                record = _read_record(stream, position)
                items, end, next_error = [record], record.end, None
        except _WarcFormatError as exc:
            if error is None:
                gap_start, error = position, str(exc)
            position = stream.skip_to(
                _RESYNC_PATTERN, position + 1, _MAX_START_MARKER_BYTES
            )
            continue
        if error is not None:
            yield CorruptRange(gap_start, position, error)
        yield from items
        gap_start = position
        position = end
        error = next_error
    if error is not None:
        yield CorruptRange(gap_start, position, error)


class _GzipMember:
    """Incremental reader for one gzip member. zlib verifies its CRC and size.

    ``position`` is the offset in the compressed stream, and ``n_bytes`` counts the bytes decompressed so far.
    """

    def __init__(self, stream: ByteStream, start: int):
        self._stream = stream
        self._inflater = zlib.decompressobj(wbits=31)
        self.position = start
        self.n_bytes = 0
        self.fault = None

    def pieces(self) -> Iterator[bytes]:
        """Yield decompressed chunks until the member ends or an error is recorded in ``fault``."""
        chunk_size = _READ_CHUNK_BYTES
        while not self._inflater.eof and (
            chunk := self._stream.read(self.position, chunk_size)
        ):
            checkpoint = self._inflater.copy()
            try:
                yield self._inflate(chunk)
            except zlib.error:
                if chunk_size == 1:
                    self.fault = _CORRUPT_MEMBER_ERROR
                    return
                # zlib returns no output for a chunk that fails, so retry that chunk byte by byte.
                self._inflater, chunk_size = checkpoint, 1
        self.fault = None if self._inflater.eof else "truncated member"

    def skip_to(self, end: int) -> int:
        """Advance to just before decompressed offset ``end`` and return the compressed position.

        The content must be known to decompress. Stopping one byte short keeps zlib from reading into corrupt data.
        """
        while (remaining_bytes := end - 1 - self.n_bytes) > 0:
            self._inflate(
                self._stream.read(self.position, _READ_CHUNK_BYTES), remaining_bytes
            )
        return self.position

    def _inflate(self, chunk: bytes, max_length: int = 0) -> bytes:
        decompressed = self._inflater.decompress(chunk, max_length)
        self.position += len(chunk) - len(
            self._inflater.unused_data or self._inflater.unconsumed_tail
        )
        self.n_bytes += len(decompressed)
        return decompressed


def _read_member(
    stream: ByteStream, start: int
) -> tuple[Iterator[WarcRecord | CorruptRange], int, str | None]:
    """Read a gzip member and return its contents, the offset to resume from, and its gzip error, if any.

    A member with both valid records and corrupt data is also reported as a gap. If the member itself is corrupt,
    only records with a block digest are kept. If it consists of a single record, that record is dropped, because
    the failed checksum applies to it alone.
    """
    member = _GzipMember(stream, start)
    trailing_reader = _GzipMember(stream, start)
    record_buffer = SpooledTemporaryFile(_HELD_BYTES)
    n_records, valid_end, verified_end, content_error = 0, 0, 0, None

    def iter_decompressed_chunks() -> Iterator[bytes]:
        for chunk in member.pieces():
            yield chunk
            if member.position - trailing_reader.position > _HELD_BYTES:
                stream.release(
                    trailing_reader.skip_to(
                        max(valid_end, member.n_bytes - MAX_MEMBER_BYTES)
                    )
                )

    def iter_results() -> Iterator[WarcRecord | CorruptRange]:
        with record_buffer:
            record_buffer.seek(0)
            for fields, block in (pickle.load(record_buffer) for _ in range(n_records)):
                if member.fault != _CORRUPT_MEMBER_ERROR or _parse_block_digest(fields):
                    yield WarcRecord(start, member.position, fields, block)
        if content_error and not member.fault:
            yield CorruptRange(start, member.position, content_error)

    for item in scan_archive(iter_decompressed_chunks(), in_member=True):
        if isinstance(item, CorruptRange):
            is_oversized = item.end - item.start > MAX_MEMBER_BYTES
            content_error = content_error or (
                "oversized member" if is_oversized else item.fault
            )
            continue
        pickle.dump((item.fields, item.block), record_buffer)
        n_records, valid_end = n_records + 1, item.end
        verified_end = item.end if _parse_block_digest(item.fields) else verified_end

    if member.fault == _CORRUPT_MEMBER_ERROR:
        valid_end = (
            0
            if n_records == 1 and valid_end == member.n_bytes and not content_error
            else verified_end
        )
    if not valid_end and (error := member.fault or content_error):
        record_buffer.close()
        raise _WarcFormatError(error)
    return (
        iter_results(),
        trailing_reader.skip_to(valid_end) if member.fault else member.position,
        member.fault,
    )


def _read_header(stream: ByteStream, start: int) -> re.Match[bytes]:
    """Read and match the version line and header fields, up to the terminating blank line."""
    n_bytes = _READ_CHUNK_BYTES
    buffer = stream.read(start, _READ_CHUNK_BYTES)
    is_record = re.match(_VERSION_LINE, buffer)
    while (
        is_record
        and _BLANK_LINE not in buffer
        and len(buffer) == n_bytes < MAX_MEMBER_BYTES
    ):
        n_bytes *= 2
        buffer = stream.read(start, n_bytes)
    header = _HEADER_PATTERN.match(buffer)
    if header is None:
        raise _WarcFormatError("bad header")
    return header


def _read_record(stream: ByteStream, start: int) -> WarcRecord:
    header = _read_header(stream, start)
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    field_pairs = [
        (name.lower(), value.strip(" \t"))
        for name, _, value in (line.partition(":") for line in lines)
    ]
    fields = dict(field_pairs)
    # A truncated header merges with the next record's header, which duplicates the mandatory fields.
    if sorted(name for name, _ in field_pairs if name in _MANDATORY_FIELDS) != sorted(
        _MANDATORY_FIELDS
    ):
        raise _WarcFormatError("bad header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _WarcFormatError("bad length")
    block_start = start + header.end()
    length = int(fields["content-length"])
    if (
        length > MAX_MEMBER_BYTES
        or stream.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE
    ):
        raise _WarcFormatError("bad length")
    block = stream.read(block_start, length)
    if (expected_digest := _parse_block_digest(fields)) and not _matches_digest(
        block, *expected_digest
    ):
        raise _WarcFormatError("digest mismatch")
    return WarcRecord(start, block_start + length + len(_BLANK_LINE), fields, block)


def _parse_block_digest(fields: Mapping[str, str]) -> tuple[str, str] | None:
    """Return the block digest's algorithm and value, or None if it is missing or the algorithm is unsupported."""
    algorithm, _, value = (
        fields.get("warc-block-digest", "").lower().replace("-", "").partition(":")
    )
    return (algorithm, value) if algorithm in _DIGEST_ALGORITHMS else None


def _matches_digest(block: bytes, algorithm: str, value: str) -> bool:
    """Return whether the block matches a hex- or base32-encoded digest."""
    digest = hashlib.new(algorithm, block, usedforsecurity=False).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
