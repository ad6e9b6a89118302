"""Build and parse WARC 1.1 records of web pages, each an independently readable gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4


class Page(NamedTuple):
    """The id and URL of the page that a record contains or refers to."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have a payload size and digest but no ``payload``."""

    page_id: int | None
    target_uri: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    page: Page, payload: bytes, digest: str, date: str, original: Page | None
) -> bytes:
    """Build a gzipped response record, or a revisit record if the page duplicates ``original``."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _build_header("WARC/1.1", fields) + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def parse_record(member: bytes) -> Record:
    """Parse one gzipped record. Raises ``ValueError`` on corrupt data or a digest mismatch."""
    try:
        fields, body = _parse_header(zlib.decompress(member, 16 + zlib.MAX_WBITS))
    except zlib.error as error:
        raise ValueError(f"A record is damaged: {error}") from error
    http_headers, payload = _parse_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == RESPONSE
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )

    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return Record(
        page_id=page_id and int(page_id),
        target_uri=fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        refers_to=refers_to and int(refers_to),
        payload_bytes=(
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        payload_digest=digest,
        payload=payload if is_response else None,
    )


def _record_id(page: Page, digest: str, date: str) -> str:
    """Return a deterministic id, so that a revisit in any task can reference its original."""
    name = f"{page.page_id} {_target_uri(page)} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: Page) -> str:
    return quote(page.url or _PLACEHOLDER_URL, safe=string.punctuation)


def _build_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
