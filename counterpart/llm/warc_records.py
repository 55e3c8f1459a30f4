"""Serialize and parse WARC 1.1 records. Each record is compressed as a separate gzip member."""

import hashlib
import json
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# WARC format constants.
_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_RESPONSE = "application/http;msgtype=response"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DIGEST_LABEL = "sha256:"
# Custom header fields for page ids.
_PAGE_ID = "Page-ID"
_ORIGINAL_ID = "Refers-To-Page-ID"

_PLACEHOLDER_URL = "about:blank"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: counterpart\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, duplicate_index: int, date: str) -> bytes:
    """Build a response, or a revisit if ``original`` is set. ``duplicate_index`` distinguishes identical rows."""
    original = page["original"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(
            page["id"], page["url"], page["digest"], duplicate_index, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": _DIGEST_LABEL + page["digest"],
        "Content-Type": _HTTP_RESPONSE,
        _PAGE_ID: page["id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["id"], original["url"], page["digest"], 0, date
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            _ORIGINAL_ID: original["id"],
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    return _build_gzip_member(
        headers, http_headers.encode() + _BLANK_LINE + (page["payload"] or b"")
    )


def parse_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records from an uncompressed stream. Raises on a digest mismatch."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _compute_digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        if headers["WARC-Type"] in (RESPONSE, REVISIT):
            yield _parse_page(headers, block)


def _parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["WARC-Type"] == RESPONSE
    if is_response and _compute_digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} is damaged"
        )
    return {
        "page_id": int(headers[_PAGE_ID]) if _PAGE_ID in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": int(headers[_ORIGINAL_ID]) if _ORIGINAL_ID in headers else None,
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(http_headers.rpartition(b"Content-Length: ")[2])
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL),
        "payload": payload if is_response else None,
    }


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **headers,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        wbits=_GZIP_WINDOW,
    )


def _compute_digest(data: bytes) -> str:
    return _DIGEST_LABEL + hashlib.sha256(data).hexdigest()


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL
