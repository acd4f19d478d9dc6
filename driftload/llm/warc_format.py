"""Low-level WARC I/O: serialize records and recover valid records from corrupt files."""

import base64
import copy
import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_FIELD = re.compile(r"[A-Za-z0-9_.-]+:")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_CONTROL_BYTE = re.compile(rb"[\x00-\x08\x0e-\x1f]")

# Chunk sizes in bytes: _STEP for reading and searching, _STRIDE for decompressed output.
_STEP, _STRIDE = 16 << 10, 1 << 20


class Record(NamedTuple):
    """A WARC record with its start offset, or that of its gzip member. Field names are lowercase."""

    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A corrupt byte range and the reason for its first validation failure."""

    start: int
    end: int
    reason: str


class ScannedExtent(NamedTuple):
    """The span of a file covered by the records and gaps from one range scan."""

    start: int
    end: int


class _CorruptRecordError(Exception):
    """Raised when a record fails validation."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC 1.1 record with its length and block digest, optionally as a gzip member."""
    fields = {**fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = [
        "WARC/1.1",
        *(f"{k}: {v}" for k, v in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    if not compress:
        return record
    compressor = zlib.compressobj(3, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def salvage(file: BinaryIO) -> Iterator[Record | Gap]:
    """Yield all valid records in a seekable file, and the gaps between them.

    After a validation failure, each subsequent gzip header and version line is tried until one
    starts a valid record. Only about one record is in memory at a time.
    """
    return _recover_records(_RandomAccessFile(file))


def recover_records_in_range(
    file: BinaryIO, start: int, stop: int | None
) -> Iterator[Record | Gap | ScannedExtent]:
    """Yield the records that start in a byte range and the gaps after them, then the extent scanned.

    The first record is located with the same search used for corruption recovery, so it may be
    nested in another record's payload. In that case, two of the file's extents overlap. If none
    overlap, the combined ranges match the output of :func:`salvage` exactly. If ``stop`` is None,
    the range extends to the end of the file.
    """
    source = _RandomAccessFile(file)
    stop = source.size if stop is None else min(stop, source.size)
    first_offset = _find_first_valid_offset(source, start, stop) if start else 0
    end = source.size
    if first_offset is None:
        return
    for item in _recover_records(source, first_offset):
        if isinstance(item, Record) and item.offset >= stop:
            end = item.offset
            break
        yield item
    yield ScannedExtent(first_offset, end)


class _RandomAccessFile:
    """Offset-based reader for a seekable binary file."""

    starts, failures = _START_MARKER, (_CorruptRecordError, zlib.error)

    def __init__(self, file: BinaryIO):
        self._file, self.size = file, file.seek(0, 2)

    def read(self, offset: int, size: int) -> bytes:
        self._file.seek(min(offset, self.size))
        return self._file.read(size)

    peek = read

    def forget(self, offset: int) -> None:
        """Signal that bytes before ``offset`` will not be read again. A no-op for this reader."""


class _GzipMemberReader:
    """Offset-based reader that decompresses a gzip member, verifying its checksum at the end."""

    starts, failures = _VERSION_LINE, _CorruptRecordError

    def __init__(self, file: _RandomAccessFile, offset: int):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._held, self._held_from = bytearray(), 0
        self.end = offset

    def read(self, offset: int, size: int) -> bytes:
        offset -= self._held_from
        while len(self._held) < offset + size and not self._inflater.eof:
            compressed = self._file.read(self.end, _STEP)
            if not compressed:
                raise zlib.error("the file ends inside a member")
            self._held += self._inflater.decompress(compressed, _STRIDE)
            unconsumed = self._inflater.unused_data or self._inflater.unconsumed_tail
            self.end += len(compressed) - len(unconsumed)
        return bytes(self._held[offset : offset + size])

    def peek(self, offset: int, size: int) -> bytes:
        """Like :meth:`read`, but skip to a distant offset without buffering the bytes before it."""
        position = self._held_from + len(self._held)
        if offset <= position + _STRIDE:
            return self.read(offset, size)
        lookahead = copy.copy(self)
        lookahead._inflater, lookahead._held, lookahead._held_from = (
            self._inflater.copy(),
            bytearray(),
            position,
        )
        while (position := position + _STRIDE) < offset and lookahead.read(position, 1):
            lookahead.forget(position)
        return lookahead.read(offset, size)

    def forget(self, offset: int) -> None:
        """Discard buffered bytes before ``offset``. They must not be read again."""
        del self._held[: offset - self._held_from]
        self._held_from = offset


def _find_first_valid_offset(
    source: _RandomAccessFile, offset: int, stop: int
) -> int | None:
    while (offset := _find_next_start(source, offset, stop)) < stop:
        try:
            next(_read_record_or_member(source, offset))
            return offset
        except source.failures:
            offset += 1
    return None


def _recover_records(
    source: _RandomAccessFile | _GzipMemberReader, offset: int = 0
) -> Iterator[Record | Gap]:
    gap = None
    while source.read(offset, 1):
        try:
            for item, end in _read_record_or_member(source, offset):
                if gap:
                    yield gap._replace(end=offset)
                gap = None
                yield item
        except source.failures as error:
            reason = (
                str(error)
                if isinstance(error, _CorruptRecordError)
                else "damaged gzip member"
            )
            gap = gap or Gap(offset, offset, reason)
            end = _find_next_start(source, offset + 1)
        offset = end
        source.forget(offset)
    if gap:
        yield gap._replace(end=offset)


def _read_record_or_member(
    source: _RandomAccessFile | _GzipMemberReader, offset: int
) -> Iterator[tuple[Record | Gap, int]]:
    """Yield ``(item, end)`` pairs from the uncompressed record or gzip member at ``offset``.

    The last pair carries the final end offset. A member's last record, usually its only one, is not
    yielded until the checksum is verified.
    """
    if (
        isinstance(source, _GzipMemberReader)
        or source.read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC
    ):
        yield _parse_record(source, offset)
        return
    member = _GzipMemberReader(source, offset)
    pending_record = None
    reason = None
    for item in _recover_records(member):
        if isinstance(item, Gap):
            reason = reason or item.reason
            continue
        if pending_record:
            yield pending_record, member.end
        pending_record = item._replace(offset=offset)
    if not pending_record:
        raise _CorruptRecordError(reason or "empty gzip member")
    yield pending_record, member.end
    if reason:
        yield Gap(offset, member.end, reason), member.end


def _parse_record(
    source: _RandomAccessFile | _GzipMemberReader, offset: int
) -> tuple[Record, int]:
    read_size = 2048
    if not _VERSION_LINE.match(header := source.read(offset, read_size)):
        raise _CorruptRecordError("no version line")
    while _BLANK_LINE not in header and len(header) == read_size:
        if _CONTROL_BYTE.search(header):
            raise _CorruptRecordError("truncated header")
        header = source.read(offset, read_size := 8 * read_size)
    header = header.partition(_BLANK_LINE)[0]
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    parts = [line.partition(":") for line in lines]
    fields = {name.lower(): value.strip() for name, _, value in parts}
    if not all(map(_FIELD.match, lines)) or not _MANDATORY_FIELDS <= fields.keys():
        raise _CorruptRecordError("malformed header")
    # A truncated header runs into the next record's header, which duplicates mandatory fields.
    if sum(name.lower() in _MANDATORY_FIELDS for name, _, _ in parts) > len(
        _MANDATORY_FIELDS
    ):
        raise _CorruptRecordError("truncated header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    block_start = offset + len(header) + len(_BLANK_LINE)
    block_length = int(fields["content-length"])
    if source.peek(block_start + block_length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    record = Record(offset, fields, source.read(block_start, block_length))
    if "warc-block-digest" in fields:
        _verify_digest(fields["warc-block-digest"], record.block)
    elif fields["warc-type"] != "revisit":
        _verify_digest(fields.get("warc-payload-digest", ""), record.payload)
    return record, block_start + block_length + len(_BLANK_LINE)


def _verify_digest(declared_digest: str, data: bytes) -> None:
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encodings = digest.hex(), base64.b32encode(digest).decode().lower().rstrip("=")
        if value.rstrip("=") not in encodings:
            raise _CorruptRecordError("digest mismatch")


def _find_next_start(
    source: _RandomAccessFile | _GzipMemberReader, offset: int, stop: float = math.inf
) -> int:
    """Return the offset of the next candidate member or record, or where the data or search ends."""
    while offset < stop:
        chunk = source.read(offset, _STEP + _MAX_START_MARKER_BYTES)
        if match := source.starts.search(chunk):
            return offset + match.start()
        if len(chunk) <= _STEP:
            return offset + len(chunk)
        offset += _STEP
        source.forget(offset)
    return offset
