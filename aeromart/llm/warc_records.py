"""Serialize pages to WARC 1.1 records with headers and digests, and parse and validate those records."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_NO_URL = "urn:aeromart:no-url"
_GZIP_WINDOW = 31


class Capture(NamedTuple):
    """The fields that identify a page record: page ID, URL and SHA-256 of the payload."""

    page_id: int | None
    url: str | None
    content: str

    @property
    def target(self) -> str:
        """The header-safe URL, with whitespace, control and non-ASCII characters percent-encoded."""
        return quote(self.url, safe=string.punctuation) if self.url else _NO_URL

    def record_id(self, repeat: int = 0) -> str:
        """Return a deterministic record ID, so a revisit can reference its response without a lookup."""
        return _record_id(f"{self.page_id} {self.content} {repeat} {self.url!r}")


def build_info_record(name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{name} {date}"),
        "WARC-Date": date,
    }
    block = b"software: aeromart\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        headers | {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    page: Capture, repeat: int, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record with the payload or, if `original` is given, a revisit record with only HTTP headers."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(repeat),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Aeromart-Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Aeromart-Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a separate gzip member (with no timestamp), so readers can start at any record."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the responses and revisits in an uncompressed WARC stream. Raise ValueError on bad framing or digests."""
    while first_line := stream.readline():
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        headers = _parse_headers(header_lines)
        block = stream.read(int(headers.get("Content-Length", 0)))
        if (
            first_line.strip() != _VERSION.encode()
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError("A WARC record is cut off or badly framed")
        if headers["WARC-Block-Digest"] != f"sha1:{sha1_base32(block)}":
            raise ValueError(
                f"The record {headers['WARC-Record-ID']} does not match its digest"
            )
        if headers["WARC-Type"] != "warcinfo":
            yield _page(headers, block)


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def _page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    page_id = headers.get("Aeromart-Page-ID")
    refers_to = headers.get("Aeromart-Refers-To-Page-ID")
    page = {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["WARC-Target-URI"] == _NO_URL
            else headers["WARC-Target-URI"]
        ),
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "payload_bytes": int(
            _parse_headers(http_headers.split(_LINE_END)[1:])["Content-Length"]
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("WARC-Refers-To"),
    }
    if page["record_type"] == "revisit":
        return page
    if (page["payload_bytes"], page["payload_digest"]) != (
        len(payload),
        sha1_base32(payload),
    ):
        raise ValueError(
            f"The payload of the record {page['record_id']} does not match its headers"
        )
    return page | {"payload": payload}


def _serialize_record(headers: dict, block: bytes) -> bytes:
    all_headers = headers | {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    return _serialize_headers(_VERSION, all_headers) + block + _BLANK_LINE


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    return {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
