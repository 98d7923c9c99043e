"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 24

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


class Record(NamedTuple):
    """A parsed record and the byte offset of its gzip member. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes
    error: str | None = None


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(
    headers: Mapping[str, str | None], block: bytes, level: int = 6
) -> bytes:
    """Serialize a record as a gzip member, omitting null headers and percent-encoding control characters in the rest."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {_escape_control_chars(value)}"
        for name, value in headers.items()
        if value is not None
    ]
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    parts = (
        "\r\n".join(["WARC/1.1", *lines]).encode(),
        _BLANK_LINE,
        block,
        _BLANK_LINE,
    )
    return b"".join([*map(compressor.compress, parts), compressor.flush()])


def read_records(stream: BinaryIO, strict: bool = True) -> Iterator[Record]:
    """Yield the records of a seekable archive in order, holding one in memory at a time.

    A corrupt record raises `WarcError`. With `strict=False`, an empty record with `error` set is yielded instead,
    and reading resumes at the next valid record.
    """
    offset, is_resyncing = 0, False
    pending = stream.read(READ_BYTES)
    while pending:
        member = _GzipMemberReader(stream, pending)
        try:
            record = _read_record(member, offset)
        except WarcError as error:
            if strict:
                raise WarcError(f"record at byte {offset}: {error}") from error
            if not is_resyncing or member.holds_record:
                yield Record(offset, {}, {}, b"", str(error))
            offset, is_resyncing = _seek_next_member(stream, offset + 1), True
            pending = stream.read(READ_BYTES)
        else:
            yield record
            offset, is_resyncing = stream.tell() - len(member.unused), False
            pending = member.unused or stream.read(READ_BYTES)


class _GzipMemberReader:
    """Reads a single gzip member, decompressing it on demand."""

    def __init__(self, stream: BinaryIO, pending: bytes):
        self._stream, self._pending = stream, pending
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._inflated = bytearray()
        self.holds_record = False

    @property
    def unused(self) -> bytes:
        """Bytes read from the stream past the end of the member."""
        return self._inflater.unused_data

    def read(self, size: int) -> bytes:
        """Return the next `size` decompressed bytes, or fewer at the end of the member."""
        while len(self._inflated) < size and self._inflate():
            pass
        content = bytes(self._inflated[:size])
        del self._inflated[:size]
        return content

    def read_header(self) -> bytes:
        while (end := self._inflated.find(_BLANK_LINE)) < 0:
            if len(self._inflated) > MAX_HEADER_BYTES or not self._inflate():
                raise WarcError("the header does not end")
        self.holds_record = self._inflated.startswith(b"WARC/")
        return self.read(end + len(_BLANK_LINE))

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._pending or self._stream.read(READ_BYTES)
        try:
            decompressed = self._inflater.decompress(compressed, 16 * READ_BYTES)
        except zlib.error as error:
            raise WarcError(f"bad gzip data: {error}") from error
        if not compressed and not decompressed:
            raise WarcError("the archive ends inside a record")
        self._inflated += decompressed
        self._pending = self._inflater.unconsumed_tail
        return True


def _read_record(member: _GzipMemberReader, offset: int) -> Record:
    headers = _parse_headers(member.read_header())
    content_length = headers.get("content-length", "")
    if not member.holds_record or not re.fullmatch("[0-9]{1,18}", content_length):
        raise WarcError("no WARC header with a Content-Length")
    block = member.read(int(content_length))
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise WarcError("the gzip member does not end where Content-Length says")
    _verify_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_header, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_headers = _parse_headers(raw_header)
        payload = b"".join(body)
    # Skip revisit, truncated and segmented records: their digest covers a payload they do not fully contain.
    if headers.get("warc-type") != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(offset, headers, http_headers, payload)


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in fields
        if colon
    }


def _verify_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    if field not in headers:
        return
    algorithm, _, expected_digest = headers[field].partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"{field} uses the unknown algorithm {algorithm!r}")
    digest = hashlib.new(algorithm, content).digest()
    if expected_digest.upper().rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    ):
        raise WarcError(f"{field} does not match the content")


def _seek_next_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the first gzip magic number at or after `offset`, or to EOF, and return the new position."""
    while True:
        stream.seek(offset)
        chunk = stream.read(READ_BYTES)
        magic_idx = chunk.find(_GZIP_MAGIC)
        if magic_idx >= 0 or len(chunk) < READ_BYTES:
            return stream.seek(offset + (magic_idx if magic_idx >= 0 else len(chunk)))
        offset += READ_BYTES - len(_GZIP_MAGIC) + 1


def _escape_control_chars(value: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), value)
