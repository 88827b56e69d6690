"""Serialise and parse WARC 1.1 records (ISO 28500). All headers are derived from record content."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from io import BytesIO
from typing import Any, BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_PREFIX = "sha256:"


class CorruptArchiveError(ValueError):
    """Raised when an archive does not match its headers or its manifest."""


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        headers,
        _serialise_headers({"software": "pricewalk", "format": "WARC File Format 1.1"}),
    )


def build_page_record(page: Mapping[str, Any], date: str) -> bytes:
    """Build a page's ``response`` record, or a ``revisit`` with no payload if it is a duplicate."""
    digest = page["digest"]
    original = page["original"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], digest, page["occurrence"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _DIGEST_PREFIX + digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original["page_id"], digest, 1),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = _serialise_headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    http_head = b"HTTP/1.1 200 OK\r\n" + http_headers + b"\r\n"
    return _serialise_record(headers, http_head if original else http_head + payload)


def parse_pages(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the pages of an uncompressed archive, validating each block's length and digest."""
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
        headers = _read_headers(stream)
        block = stream.read(int(headers["content-length"]))
        if (
            stream.read(4) != _RECORD_END
            or _digest(block) != headers["warc-block-digest"]
        ):
            raise CorruptArchiveError(
                f"record {headers['warc-record-id']} does not match its headers"
            )
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_page(headers, BytesIO(block))


def _parse_page(headers: dict[str, str], message: BinaryIO) -> dict[str, Any]:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    message.readline()
    http_headers = _read_headers(message)
    return {
        "page_id": get_int_header("warc-page-id"),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": get_int_header("warc-refers-to-page-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": int(http_headers["content-length"]),
        "payload_digest": headers["warc-payload-digest"].removeprefix(_DIGEST_PREFIX),
        "payload": message.read() if headers["warc-type"] == "response" else None,
    }


def _serialise_record(headers: dict[str, Any], block: bytes) -> bytes:
    all_headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    return b"".join(
        [_VERSION, _serialise_headers(all_headers), b"\r\n", block, _RECORD_END]
    )


def _serialise_headers(headers: dict[str, Any]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return "".join(lines).encode()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers


def _digest(content: bytes) -> str:
    return _DIGEST_PREFIX + hashlib.sha256(content).hexdigest()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters, which could break a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
