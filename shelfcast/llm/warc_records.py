"""Serialize and parse individual records in the WARC 1.1 web archive format."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode the URL to prevent header injection, or fall back to a page ID URN."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _record_id(page_id: int, url: str | None, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date}').urn}>"


def format_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    refers_to: int | None = None,
    refers_to_url: str | None = None,
) -> bytes:
    """Serialize a page as a response record, or as a revisit record if ``refers_to`` is set."""
    http_headers = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}"
    )
    block = (
        http_headers.encode() + _DOUBLE_CRLF + (payload if refers_to is None else b"")
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, refers_to_url, date),
            "WARC-Refers-To-Target-URI": _target_uri(refers_to, refers_to_url),
            "WARC-Refers-To-Date": date,
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def parse_records(
    stream: BinaryIO, source: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (names lowercased) and payload (HTTP headers stripped)."""
    while first_line := stream.readline():
        if not first_line.strip():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(
                f"{source} holds {first_line[:40]!r} where a record should start."
            )
        fields: dict[str, str] = {}
        while line := stream.readline().rstrip().decode(errors="replace"):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"{source} has a record that is cut off or lacks its length."
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        yield fields, block.partition(_DOUBLE_CRLF)[2] if is_http else block
