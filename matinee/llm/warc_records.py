"""Build and parse WARC 1.1 (ISO 28500) records and their gzip members."""

from __future__ import annotations

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# zlib `wbits` value that selects the gzip container format.
GZIP_WBITS = 31

PAGE_ID_PREFIX = "urn:page:"

_HEADER_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated WARC record."""


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    date: str,
) -> bytes:
    """Serialize a page as a response record, or a payload-free revisit of `original_page_id`."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http_header + payload if original_page_id is None else http_header
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID_PREFIX}{'unknown' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_page_id is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{PAGE_ID_PREFIX}{original_page_id}>"
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and gzip member for each record in a decompressed archive.

    Record boundaries come from Content-Length, never from the content, and records are compressed
    in chunks. Bytes are preserved, except that each record ends with exactly one blank line.
    """
    while header := _read_header(stream):
        fields = parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no valid Content-Length")
        compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
        parts = [compressor.compress(header)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
                raise CorruptArchiveError("the last record is cut off")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(_HEADER_TERMINATOR), compressor.flush()]
        )


def parse_member(member: bytes) -> dict:
    """Parse a gzip member into record metadata and payload.

    For revisit records, the size and digest describe the original payload.
    """
    header, _, block = zlib.decompress(member, GZIP_WBITS)[
        : -len(_HEADER_TERMINATOR)
    ].partition(_HEADER_TERMINATOR)
    fields = parse_header_fields(header)
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_HEADER_TERMINATOR)
    size = len(payload)
    digest = payload_digest(payload)
    if fields.get("warc-type") == "revisit":
        content_length = parse_header_fields(http_header).get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    return extract_record_metadata(fields) | {
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def extract_record_metadata(fields: dict[str, str]) -> dict[str, str | None]:
    """Extract the header fields used to look up a record."""
    field_names = {
        "record_type": "type",
        "record_id": "record-id",
        "url": "target-uri",
        "date": "date",
    }
    return {
        key: fields.get(f"warc-{name}", "").strip("<>") or None
        for key, name in field_names.items()
    }


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict with lowercase keys, skipping the first line."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header, including its trailing blank line. Return empty bytes at EOF."""
    while (header := stream.readline(_CHUNK_BYTES)).isspace():
        continue
    if header and not header.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with its version")
    header = bytearray(header)
    while header and not header.endswith(_HEADER_TERMINATOR):
        if not (line := stream.readline()):
            raise CorruptArchiveError("a header does not end")
        header += line
    return bytes(header)
