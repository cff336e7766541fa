"""Serialize and parse individual WARC 1.1 records (ISO 28500). Runs on executors."""

import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: furrow\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(row: dict) -> bytes:
    """Build a response record for a row's ``capture``, or a revisit if ``original`` is set.

    A revisit record includes the HTTP headers but omits the payload.
    """
    capture = row["capture"]
    original = row["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(*capture.values(), row["digest"]),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(*original.values(), row["digest"]),
            "WARC-Refers-To-Target-URI": _uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    content_type = " ".join(row["content_type"].split())
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK", {"Content-Type": content_type, "Content-Length": row["size"]}
    )
    return _serialize_record(
        headers, http_headers if original else http_headers + row["payload"]
    )


def read_captures(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's response and revisit records. Raise `ValueError` if it is corrupt."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record but found {line[:40]!r}.")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        length = int(headers.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("The archive ends within a record.")
        if headers.get("warc-type") in ("response", "revisit"):
            yield _parse_capture(headers, block)


def _parse_capture(headers: dict[str, str], block: bytes) -> dict:
    header_end = _END_OF_HEADERS.search(block) if block.startswith(b"HTTP/") else None
    http_headers = (
        _parse_headers(iter(block[: header_end.start()].splitlines()[1:]))
        if header_end
        else {}
    )
    payload = block[header_end.end() :] if header_end else block
    return {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "content_type": http_headers.get("content-type"),
        "stated_digest": headers.get("warc-payload-digest"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload if headers["warc-type"] == "response" else None,
    }


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _serialize_record(headers: dict, block: bytes) -> bytes:
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    headers = headers | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    return _serialize_headers("WARC/1.1", headers) + block + b"\r\n\r\n"


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _make_record_id(*key_fields: object) -> str:
    """Build a deterministic id, so a revisit can reference an original written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_fields)).urn}>"


def _uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)
