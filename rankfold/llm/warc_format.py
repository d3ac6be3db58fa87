"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard revisit profile for duplicate payloads, and our custom header for the page id.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_FIELD = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


class Capture(NamedTuple):
    """The page id and URL that, together with the payload and date, identify a record."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL percent-encoded as single-line ASCII for use in a header."""
        return quote(self.url, _URI_PUNCTUATION) if self.url else "about:blank"

    def record_id(self, digest: str, date: str) -> str:
        """Return a deterministic record id, so that task retries and revisits all compute the same value."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.uri} {digest} {date}').urn}>"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(
    capture: Capture,
    payload: bytes,
    original: Capture | None,
    date: str,
    media_type: str,
) -> bytes:
    """Serialize a response record, or a revisit that omits the payload if ``original`` already stores it."""
    digest = sha1_base32(payload)
    http_header = (
        f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nContent-Length: {len(payload)}".encode()
        + _BLANK_LINE
    )
    block = http_header if original else http_header + payload
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        PAGE_ID_FIELD: capture.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = original.record_id(digest, date)
        headers["WARC-Refers-To-Target-URI"] = original.uri
        headers["WARC-Refers-To-Date"] = date
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and payload. Raise an error if the archive is corrupt."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"The record {headers.get('warc-record-id')} does not have its stated length"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(_BLANK_LINE)[2] if is_http else block
