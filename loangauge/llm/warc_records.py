"""Serialize and parse individual WARC 1.1 records: HTTP responses and identical-payload revisits."""

import base64
import hashlib
import string
from collections.abc import Iterator
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Version line, separator and revisit profile defined by the WARC standard.
WARC_VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# The standard requires a target URI, so pages without a URL use this placeholder.
PLACEHOLDER_URI = "about:invalid"

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "payload_digest string, refers_to string, payload binary"
)


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def format_record(page: dict, original: dict | None, captured_at: str) -> bytes:
    """Serialize a page as a WARC response record, or as a revisit record if ``original`` is given.

    ``page`` must contain ``record_id``, ``page_id``, ``url`` and ``payload``.
    """
    payload = page["payload"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": captured_at,
        }
    header = "\r\n".join(
        [
            WARC_VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(content: bytes, offset: int = 0) -> Iterator[dict]:
    """Yield ``RECORD_SCHEMA`` rows starting at ``offset``. Raise on a malformed record or a payload digest mismatch."""
    while offset < len(content):
        start = content.index(BLANK_LINE, offset) + len(BLANK_LINE)
        version, *lines = content[offset:start].decode().strip().split("\r\n")
        if version != WARC_VERSION:
            raise ValueError(f"No record begins at offset {offset}")
        fields = dict(line.split(": ", 1) for line in lines)
        end = start + int(fields["Content-Length"])
        payload = (
            content[start:end].partition(BLANK_LINE)[2]
            if fields["WARC-Type"] == RESPONSE
            else None
        )
        expected_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if not content.startswith(BLANK_LINE, end) or (
            payload is not None and sha1_base32(payload) != expected_digest
        ):
            raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged")
        yield {
            "record_id": fields["WARC-Record-ID"].strip("<>"),
            "record_type": fields["WARC-Type"],
            "page_id": (
                int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
            ),
            "url": (
                None
                if fields["WARC-Target-URI"] == PLACEHOLDER_URI
                else fields["WARC-Target-URI"]
            ),
            "captured_at": fields["WARC-Date"],
            "payload_digest": expected_digest,
            "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
            "payload": payload,
        }
        offset = end + len(BLANK_LINE)


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URI
