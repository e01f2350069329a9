"""Encode and decode WARC records (ISO 28500), one per gzip member. Writes version 1.1 and also reads 1.0."""

import base64
import gzip
import hashlib
import json
import re
import string
import zlib
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_SHA1_PATTERN = re.compile(r"sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))")
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[ \t]*chunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


class DamagedRecord(ValueError):
    """Raised when the bytes at an archive offset are corrupt or are not the expected record."""


def encode_record(page: Mapping[str, Any], warc_date: str) -> bytes:
    """Encode a page as a response or, if it `refers_to` another record, as a revisit with only the HTTP headers.

    Two extension fields hold what the standard has no field for: the page id, and a URL that is not a valid URI.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b"")
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Payload-Digest": _format_sha1_digest(
            bytes.fromhex(page["payload_digest"])
        ),
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": json.dumps(page["page_id"]),
    }
    if fields["WARC-Target-URI"] != page["url"]:
        fields["Page-URL"] = json.dumps(page["url"])
    if page["refers_to"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{page['refers_to']}>",
            "WARC-Refers-To-Target-URI": _as_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Truncated": "length",
        }
    return gzip.compress(
        _encode_headers(_VERSION, fields) + block + _BLANK_LINE,
        compresslevel=6,
        mtime=0,
    )


def decode_record(member: bytes, record_id: str) -> dict[str, Any]:
    """Decompress and parse a gzip member, and verify that it has the expected record id."""
    try:
        record = parse_record(zlib.decompress(member, wbits=zlib.MAX_WBITS | 16))
    except zlib.error as error:
        raise DamagedRecord(f"{record_id} can't be unpacked: {error}") from None
    if record["record_id"] != record_id:
        raise DamagedRecord(f"{record_id} has been moved.")
    return record


def parse_record(content: bytes) -> dict[str, Any]:
    """Parse a decompressed record from any writer, validating its length and its block digest, if present.

    The `payload` is the content block or, for an HTTP message, its body with chunked transfer encoding removed. Content
    encoding is not decoded. A revisit's payload is empty; its `payload_digest` is the SHA-1 of the referenced payload,
    if declared. `page_id` is null for records written by other tools.
    """
    header, _, rest = content.partition(_BLANK_LINE)
    version, *lines = _FOLDED_LINE_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    try:
        record_id = fields["warc-record-id"].strip("<>")
        record_type = fields["warc-type"].lower()
        block = rest[: int(fields["content-length"])]
        url = (
            json.loads(fields["page-url"])
            if "page-url" in fields
            else fields.get("warc-target-uri")
        )
        page_id = (
            None if fields.get("page-id", "null") == "null" else int(fields["page-id"])
        )
    except (KeyError, ValueError) as error:
        raise DamagedRecord(f"A field is missing or unreadable: {error}") from None
    if not version.startswith("WARC/1.") or rest[len(block) :] != _BLANK_LINE:
        raise DamagedRecord(f"{record_id} is not one whole record.")
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise DamagedRecord(f"{record_id} has been changed.")
    return {
        "page_id": page_id,
        # The WARC 1.0 grammar wraps the URI in angle brackets, and some writers follow it.
        "url": url.strip("<>") if url and version == "WARC/1.0" else url,
        "record_id": record_id,
        "record_type": record_type,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": (
            _parse_payload_sha1(fields) if record_type == "revisit" else None
        ),
        "payload": (
            _extract_http_body(block)
            if fields.get("content-type", "").startswith("application/http")
            else block
        ),
    }


def _parse_payload_sha1(fields: Mapping[str, str]) -> str | None:
    """Return the declared payload SHA-1 in hex, if any.

    The digest of a server-not-modified revisit is ignored, because it may be that of the empty response.
    """
    match = _SHA1_PATTERN.fullmatch(fields.get("warc-payload-digest", "").lower())
    if not match or "server-not-modified" in fields.get("warc-profile", ""):
        return None
    return match[1] or base64.b32decode(match[2], casefold=True).hex()


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check the block against a base32 or hex digest. If the algorithm is missing or unknown, rely on the gzip CRC."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().rstrip("=").lower(),
        digest.hex(),
    )


def _extract_http_body(message: bytes) -> bytes:
    """Return the HTTP body with chunked transfer encoding removed.

    Some crawlers dechunk the body but keep the header, so a body without complete chunk framing is returned unchanged.
    """
    headers, body, *_ = *_HTTP_HEADER_END_PATTERN.split(message, maxsplit=1), b""
    if not _CHUNKED_ENCODING_PATTERN.search(headers):
        return body
    chunks, pos = [], 0
    while chunk_header := _CHUNK_SIZE_PATTERN.match(body, pos):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        chunks.append(body[chunk_header.end() : chunk_header.end() + size])
        pos = chunk_header.end() + size + len(b"\r\n")
    return body


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _as_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
