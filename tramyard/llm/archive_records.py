"""Read legacy ARC records, and read and write WARC 1.1 records."""

import base64
import hashlib
import io
import ipaddress
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa

# ARC record header patterns, by version. Old crawlers left spaces in URLs and media types.
_ARC_HEADER_PREFIX = (
    r"(?P<url>.+?) (?P<ip_address>\S+) (?P<date>\d{8,14}) (?P<content_type>.*?) "
)
_ARC_HEADER_PATTERNS = {
    b"1": re.compile(rf"{_ARC_HEADER_PREFIX}(?P<length>\d{{1,18}})\r?\n", re.ASCII),
    b"2": re.compile(
        rf"{_ARC_HEADER_PREFIX}(?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) "
        r"(?P<filename>\S+) (?P<length>\d{1,18})\r?\n",
        re.ASCII,
    ),
}
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_VISIBLE_ASCII = bytes(range(ord("!"), ord("~") + 1))
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 20
_GZIP_CHUNK_BYTES = 1 << 16

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    """An ARC record: its header `fields`, and its content split into HTTP head and payload."""

    offset: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes

    @property
    def is_truncated(self) -> bool:
        return len(self.http_head) + len(self.payload) < int(self.fields["length"])

    @property
    def record_type(self) -> str:
        if self.http_head or self.fields["url"].startswith("dns:"):
            return "response"
        return "warcinfo" if self.fields["url"].startswith("filedesc:") else "resource"

    @property
    def target_uri(self) -> str:
        return quote(self.fields["url"], _VISIBLE_ASCII, "latin-1")

    @property
    def ip_address(self) -> str | None:
        """The server's IP address, or None if the header has an invalid or placeholder value."""
        try:
            address = ipaddress.ip_address(self.fields["ip_address"])
        except ValueError:
            return None
        return None if address.is_unspecified else self.fields["ip_address"]

    @property
    def date(self) -> str:
        """The ISO 8601 capture time. Short dates are zero-padded; invalid ones become the epoch."""
        digits = self.fields["date"].ljust(14, "0")
        try:
            return (
                f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:]}').isoformat()}Z"
            )
        except ValueError:
            return "1970-01-01T00:00:00Z"


class ArcReader:
    """Iterate over ARC records, using the format version declared by each file's first record.

    Lines are skipped until the next valid header and counted in `n_skipped_bytes`.
    """

    def __init__(self, stream: BinaryIO):
        self._stream, self.n_skipped_bytes = stream, 0

    def __iter__(self) -> Iterator[ArcRecord]:
        header_pattern = _ARC_HEADER_PATTERNS[b"1"]
        end = 0
        while line := self._stream.readline(_MAX_LINE_BYTES):
            offset, end = end, end + len(line)
            if line.startswith(b"filedesc:"):
                header_pattern = _ARC_HEADER_PATTERNS.get(
                    self._stream.peek(1)[:1], header_pattern
                )
            if not (match := header_pattern.fullmatch(line.decode("latin-1"))):
                self.n_skipped_bytes += len(line.strip())
                continue
            content = _read(self._stream, int(match["length"]))
            end += len(content)
            yield ArcRecord(offset, match.groupdict(), *split_http_response(content))


class _GzipMemberReader(io.RawIOBase):
    """Decompress concatenated gzip members, treating truncation or corruption as end of file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._unread = b""
        self._member = None
        self.is_damaged = False

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not (decompressed or self.is_damaged):
            compressed = self._unread or self._source.read(_GZIP_CHUNK_BYTES)
            if not (compressed or self._member):
                break
            decompressor = self._member or zlib.decompressobj(16 + zlib.MAX_WBITS)
            try:
                decompressed = decompressor.decompress(compressed, len(buffer))
                self.is_damaged = not (compressed or decompressed or decompressor.eof)
            except zlib.error:
                self.is_damaged = True
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._member = None if decompressor.eof else decompressor
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def open_decompressed(source: pa.NativeFile) -> io.BufferedReader:
    """Open a plain or multi-member gzip file as a byte stream that ends at any corrupt data."""
    is_gzip = source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    source.seek(0)
    return io.BufferedReader(
        _GzipMemberReader(source) if is_gzip else source, _READ_BYTES
    )


def is_damaged(stream: io.BufferedReader) -> bool:
    """Return whether a stream from `open_decompressed` ended early on truncated or corrupt data."""
    return isinstance(stream.raw, _GzipMemberReader) and stream.raw.is_damaged


def split_http_response(content: bytes) -> tuple[bytes, bytes]:
    """Split `content` into its HTTP status line and headers (empty if not HTTP) and its payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = match.end() if (match := _BLANK_LINE.search(content)) else len(content)
    return content[:end], content[end:]


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def record_id(file: str, offset: int) -> str:
    """Return a deterministic record id, so that task retries are idempotent."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{offset}')}>"


def build_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record with the non-null `fields` and the digest and length of `block`."""
    headers = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])


def parse_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each WARC record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = _read(stream, length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut off"
            )
        yield fields, block


def _read(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read up to `n_bytes` in chunks, so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while n_bytes and (chunk := stream.read(min(n_bytes, _READ_BYTES))):
        chunks.append(chunk)
        n_bytes -= len(chunk)
    return b"".join(chunks)
