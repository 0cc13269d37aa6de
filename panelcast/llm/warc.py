"""Encode and decode individual WARC records (ISO 28500) and build their SURT index keys. Runs on executors."""

import re
import uuid
import zlib
from base64 import b32encode
from hashlib import sha1
from typing import NamedTuple
from urllib.parse import quote

from panelcast.llm.zip_directory import CorruptArchiveError, inflate

GZIP_WBITS = 16 + zlib.MAX_WBITS
REVISIT_MIME = "warc/revisit"

# Placeholder for pages without a URL, since every record requires a target URI.
NO_URL = "urn:unknown"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_OR_ZLIB_WBITS = 32 + zlib.MAX_WBITS
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f<>]")
_URL_PARTS = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?/?([^#]*)"
)


class Capture(NamedTuple):
    """A page captured in one WARC record. A revisit has no `payload`, only the `digest` of the original payload."""

    page_id: int | None
    url: str | None
    date: str | None
    record_type: str
    digest: str | None
    payload: bytes | None
    status: int | None = 200
    content_type: str | None = "text/html; charset=utf-8"
    refers_to: int | None = None
    refers_to_url: str | None = None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return b32encode(sha1(payload).digest()).decode()


def target(url: str | None) -> str:
    """Return a header-safe target URI by percent-encoding whitespace, control characters and angle brackets."""
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url or NO_URL)


def to_surt_key(url: str) -> str:
    """Convert a target URI to a SURT key such as `org,example)/page`, so that a site's pages sort together."""
    parts = _URL_PARTS.match(url.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))}{parts[2] or ''})/{parts[3]}"
        if parts
        else url.lower()
    )


def encode(capture: Capture, compression_level: int) -> bytes:
    """Serialize a response or revisit record as a separate gzip member, so it can be read independently."""
    warc_headers = {
        "WARC-Type": capture.record_type,
        "WARC-Record-ID": _make_record_id(capture.page_id, capture.url, capture),
        "WARC-Date": capture.date,
        "WARC-Target-URI": target(capture.url),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha1:{capture.digest}",
    }
    if capture.record_type == "revisit":
        warc_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                capture.refers_to, capture.refers_to_url, capture
            ),
            "WARC-Refers-To-Target-URI": target(capture.refers_to_url),
            "WARC-Refers-To-Date": capture.date,
            "WARC-Refers-To-Page-ID": capture.refers_to,
        }
    payload_size = None if capture.payload is None else len(capture.payload)
    http_headers = _format_headers(
        f"HTTP/1.1 {capture.status} OK",
        {"Content-Type": capture.content_type, "Content-Length": payload_size},
    )
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + (payload_size or 0),
    }
    return zlib.compress(
        b"".join(
            [
                _format_headers("WARC/1.1", warc_headers),
                http_headers,
                capture.payload or b"",
                b"\r\n\r\n",
            ]
        ),
        compression_level,
        GZIP_WBITS,
    )


def decode(data: bytes) -> Capture:
    """Parse the first record in `data`, which may be gzipped, and verify its SHA-1 payload digest if declared.

    The returned payload has its HTTP headers removed and any chunked, gzip or deflate encoding decoded.
    `digest` is computed over that decoded payload.
    """
    if data.startswith(_GZIP_MAGIC):
        data = b"".join(inflate([data], GZIP_WBITS))
    version, warc_headers, remainder = _parse_headers(data)
    content_length = _parse_int64(warc_headers.get("content-length"))
    record_type = warc_headers.get("warc-type")
    if (
        not version.startswith("WARC/")
        or content_length is None
        or not 0 <= content_length <= len(remainder)
    ):
        raise CorruptArchiveError("it is not a whole WARC record")
    status = None
    http_headers = {"content-type": warc_headers.get("content-type")}
    body = remainder[:content_length]
    if body.startswith(b"HTTP/") and warc_headers.get("content-type", "").startswith(
        "application/http"
    ):
        status_line, http_headers, body = _parse_headers(body)
        status = _parse_int64(status_line.partition(" ")[2][:3])

    algorithm, _, digest = warc_headers.get("warc-payload-digest", "").partition(":")
    payload = None
    if record_type != "revisit":
        entity_body = (
            _decode_chunked_body(body)
            if http_headers.get("transfer-encoding", "").lower() == "chunked"
            else body
        )
        declared_digest = digest.upper()
        digest = payload_digest(entity_body)
        # WARC writers disagree on whether the digest covers the chunk framing, so accept either form.
        if (
            algorithm == "sha1"
            and len(declared_digest) == len(digest)
            and declared_digest != digest
            and declared_digest != payload_digest(body)
        ):
            raise CorruptArchiveError("its payload does not match its digest")
        payload = entity_body
        if http_headers.get("content-encoding", "").lower() in ("gzip", "deflate"):
            payload = b"".join(inflate([entity_body], _GZIP_OR_ZLIB_WBITS))
            digest = payload_digest(payload)
    return Capture(
        page_id=_parse_int64(warc_headers.get("warc-page-id")),
        url=_parse_url(warc_headers.get("warc-target-uri")),
        date=warc_headers.get("warc-date"),
        record_type=record_type,
        digest=digest or None,
        payload=payload,
        status=status,
        content_type=http_headers.get("content-type"),
        refers_to=_parse_int64(warc_headers.get("warc-refers-to-page-id")),
        refers_to_url=_parse_url(warc_headers.get("warc-refers-to-target-uri")),
    )


def _make_record_id(page_id: int | None, url: str | None, capture: Capture) -> str:
    """Build a deterministic record ID, so revisits can derive the original's ID and task retries reproduce it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target(url)} {page_id} {capture.date} {capture.digest}').urn}>"


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{start_line}\r\n{lines}\r\n".encode()


def _parse_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Return the start line, the headers keyed by lowercase name, and the bytes after the header block."""
    header_block, *remainder = _BLANK_LINE.split(data, maxsplit=1)
    start_line, *lines = _HEADER_CONTINUATION.sub(
        " ", header_block.decode(errors="replace")
    ).split("\n")
    pairs = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t\r") for name, _, value in pairs},
        b"".join(remainder),
    )


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, position = [], 0
    while True:
        start = body.index(b"\r\n", position) + 2
        size = int(body[position:start].partition(b";")[0], 16)
        if size <= 0:
            return b"".join(chunks)
        chunks.append(body[start : start + size])
        position = start + size + 2


def _parse_url(value: str | None) -> str | None:
    return None if value in (None, NO_URL) else value.strip("<>")


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )
