"""Serialize and parse WARC 1.1 (ISO 28500) records. Each is a separate gzip member to allow random access."""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header. A missing or empty URL becomes `about:blank`."""
    return quote(url, safe=_URI_CHARACTERS) if url else "about:blank"


def labelled_digest(sha1: bytes) -> str:
    return f"sha1:{b32encode(sha1).decode()}"


def pack(record: Record, content_length: int) -> bytes:
    """Serialize a record as a gzip member whose block is an HTTP response declaring `content_length` bytes.

    The length is passed separately because a revisit record's own payload is empty.
    """
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {content_length}"
    block = http_header.encode() + _BLANK_LINE + record.payload
    headers = record.headers | {
        "WARC-Block-Digest": labelled_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def unpack(member: bytes | memoryview) -> Record:
    """Parse a gzip member written by `pack`. Raises an error if the record is corrupt."""
    warc_header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    version, *lines = warc_header.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"not a whole WARC record: {warc_header[:80]!r}")
    return Record(headers, body[:length].partition(_BLANK_LINE)[2])
