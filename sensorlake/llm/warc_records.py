"""Build individual WARC (ISO 28500) records and parse them from a stream."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Non-standard header fields that link records back to their source table.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TERMINATOR = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 1 << 20


class CorruptRecordError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record or, if ``refers_to`` is set, a revisit record with the HTTP header but no payload."""
    digest = base32(hashlib.sha1(payload).digest())
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += _TERMINATOR + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        # Percent-encode the URL to prevent header injection through line breaks.
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page_id,
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, digest),
        }
        fields[REFERS_TO_PAGE_ID] = refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _TERMINATOR + block + _TERMINATOR
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    unfolded = (
        header.decode(errors="replace")
        .replace("\r", "")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in fields if colon}


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Returns empty bytes at EOF."""
    while (header := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if header and not header.startswith(b"WARC/"):
        raise CorruptRecordError("a record does not begin with a WARC version")
    while header and not header.endswith((b"\n\r\n", b"\n\n")):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise CorruptRecordError("a header does not end")
        header += line
    return header


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header in chunks of bounded size, then the record terminator."""
    if not (length := fields.get("content-length", "")).isdecimal():
        raise CorruptRecordError("a record has no length")
    remaining = int(length)
    while remaining:
        if not (chunk := stream.read(min(remaining, _READ_BYTES))):
            raise CorruptRecordError("a record is cut off")
        remaining -= len(chunk)
        yield chunk
    yield _TERMINATOR


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split a block into HTTP header fields and payload. If it is not an HTTP response, all of it is the payload."""
    if not block.startswith(b"HTTP/"):
        return {}, block
    header, _, payload = block.partition(_TERMINATOR)
    return parse_fields(header), payload
