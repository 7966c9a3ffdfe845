"""Build and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Mapping
from operator import itemgetter
from urllib.parse import quote

PAGE_ID = "Sheafcast-Page-ID"
REFERS_TO_PAGE_ID = "Sheafcast-Refers-To-Page-ID"
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Whitespace and control characters would break a header line.
_UNSAFE_URL_CHAR_RE = re.compile(r"[\x00-\x20\x7f]")


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, b"software: sheafcast\r\nformat: WARC File Format 1.1\r\n")


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's ``payload``, or a header-only revisit record if ``original`` is set."""
    page_id, url, payload, digest, original = itemgetter(
        "page_id", "url", "payload", "digest", "original"
    )(page)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": _format_sha1_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return _record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return _record(fields | revisit_fields, http_header)


def parse_page_record(gzip_member: bytes) -> dict:
    """Parse a response or revisit record. Raises ``ValueError`` if the record is corrupt."""
    try:
        fields, body = _split_header(zlib.decompress(gzip_member, _GZIP_WBITS))
        block = body[: int(fields["content-length"])]
        http_fields, payload = _split_header(block)
        record_type = fields["warc-type"]
        expected_digest = fields["warc-payload-digest"]
    except (zlib.error, KeyError) as exc:
        raise ValueError(f"Not a whole WARC record of a page: {exc!r}") from exc
    is_revisit = record_type == "revisit"
    if (
        not is_revisit
        and _format_sha1_digest(hashlib.sha1(payload).digest()) != expected_digest
    ):
        raise ValueError("The payload doesn't match its digest.")
    page_id, refers_to = (
        fields.get(name.lower()) for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return {
        "page_id": page_id and int(page_id),
        "url": fields.get("warc-target-uri"),
        "record_type": record_type,
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            int(http_fields.get("content-length", 0)) if is_revisit else len(payload)
        ),
        "payload_digest": base64.b32decode(expected_digest.removeprefix("sha1:")).hex(),
        "payload": None if is_revisit else payload,
    }


def _record(fields: dict, block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_header(_VERSION, fields | block_fields) + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_target_uri(url: str | None) -> str:
    return (
        _UNSAFE_URL_CHAR_RE.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
