"""Parse ARC (versions 1 and 2) records, and parse and serialize WARC 1.1 records."""

import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa

from fleetweave.llm.common.files import open_file

# The fields of a record's header line in each version of the ARC format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        *("url", "ip", "date", "content_type"),
        *("result_code", "checksum", "location", "offset", "filename", "length"),
    ),
}

_ARC_MAGIC = b"filedesc:"
_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_LINE_BREAK = re.compile(r"[\r\n]")
_DATE_AND_LENGTH = re.compile(r"[0-9]{8,17} [0-9]{1,10}")


@dataclass(frozen=True)
class Record:
    """An archive record, consisting of header ``fields`` and a content ``block``."""

    fields: Mapping[str, str]
    block: bytes

    @property
    def http_headers(self) -> bytes:
        """The HTTP status line and headers preceding the payload; empty for non-HTTP blocks."""
        if not self.block.startswith(b"HTTP/"):
            return b""
        separator = _END_OF_HTTP_HEADERS.search(self.block)
        return self.block[: separator.end()] if separator else self.block

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers."""
        return self.block[len(self.http_headers) :]


def read_archive(
    uri: str, parse: Callable[[BinaryIO], Iterator[Record]]
) -> Iterator[Record]:
    """Stream records from a plain or multi-member gzip file. Errors include the file URI."""
    with open_file(uri) as file:
        is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        stream = pa.CompressedInputStream(file, "gzip") if is_gzipped else file
        try:
            yield from parse(io.BufferedReader(stream, 1 << 20))
        except (ValueError, OSError) as error:
            raise ValueError(f"Cannot read {uri}: {error}") from error


def arc_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an ARC file, starting with the file description record.

    Blocks are read by their declared lengths, so their content cannot be mistaken for a header. A
    truncated final block is returned as is. Other corruption raises ``ValueError``.
    """
    line = stream.readline()
    version_line = stream.readline()
    version = version_line.partition(b" ")[0]
    if (
        not line.startswith(_ARC_MAGIC)
        or not version.isdigit()
        or int(version) not in ARC_FIELDS
    ):
        raise ValueError("Not an ARC file of version 1 or 2")
    field_names = ARC_FIELDS[int(version)]
    fields = _parse_arc_header(line, field_names)
    remainder = stream.read(max(0, int(fields["length"]) - len(version_line)))
    yield Record(fields, version_line + remainder)
    for line in stream:
        if line.strip():
            fields = _parse_arc_header(line, field_names)
            yield Record(fields, stream.read(int(fields["length"])))


def warc_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield WARC records, raising ``ValueError`` on a truncated block or SHA-256 mismatch."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Not the start of a WARC record: {line[:80]!r}")
        fields = {}
        while header_line := stream.readline().decode().rstrip("\r\n"):
            name, _, value = header_line.partition(":")
            fields[name] = value.strip(" \t")
        block = stream.read(int(fields["Content-Length"]))
        expected_digest = fields.get("WARC-Block-Digest", "")
        digest_mismatch = expected_digest.startswith(
            "sha256:"
        ) and expected_digest != digest(block)
        if digest_mismatch or len(block) < int(fields["Content-Length"]):
            raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged")
        yield Record(fields, block)


def encode_warc_member(record: Record, compression_level: int) -> bytes:
    """Serialize a WARC record as a separate gzip member, so that readers can seek to it."""
    fields = {**record.fields, "WARC-Block-Digest": digest(record.block)}
    lines = [
        f"{name}: {_LINE_BREAK.sub(' ', value)}\r\n" for name, value in fields.items()
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(record.block)}\r\n\r\n"
    return zlib.compress(
        header.encode() + record.block + b"\r\n\r\n", compression_level, wbits=31
    )


def to_warc_date(arc_date: str) -> str:
    """Convert ``YYYYMMDDhhmmss`` to an ISO 8601 timestamp.

    Missing digits are zero-padded, and extra digits become fractional seconds.
    """
    d = arc_date.ljust(14, "0")
    fraction = f".{d[14:]}" if d[14:] else ""
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}{fraction}Z"


def digest(data: bytes) -> str:
    """Return the digest of ``data`` in WARC header format, ``sha256:<hex>``."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _parse_arc_header(line: bytes, field_names: tuple[str, ...]) -> dict[str, str]:
    """Parse a header line, splitting from the right because old crawlers left spaces in URLs."""
    values = (
        line.decode(errors="replace").rstrip("\r\n ").rsplit(" ", len(field_names) - 1)
    )
    fields = dict(zip(field_names, values))
    if not _DATE_AND_LENGTH.fullmatch(f"{fields.get('date')} {fields.get('length')}"):
        raise ValueError(f"Not an ARC header line: {line[:80]!r}")
    return fields
