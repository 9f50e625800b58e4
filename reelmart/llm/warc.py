"""Format and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, so it can be read independently."""

import base64
import gzip
import hashlib
from collections.abc import Mapping

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the format web archives use after ``sha1:``."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(
    headers: Mapping[str, object], http_length: int, body: bytes
) -> bytes:
    """Build a gzipped WARC record for an HTML response, omitting null headers.

    ``http_length`` is the original content length; ``body`` is the stored content and may be truncated.
    """
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {http_length}"
    block = http_header.encode() + _HEADER_TERMINATOR + body
    fields = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        warc_header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        compresslevel=4,
        mtime=0,
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its headers, keyed by lowercase name, and payload without HTTP headers."""
    record = gzip.decompress(record) if record.startswith(_GZIP_MAGIC) else record
    warc_header, _, rest = record.partition(_HEADER_TERMINATOR)
    version, *lines = warc_header.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers["content-length"])
    if not 0 <= length <= len(rest):
        raise ValueError("the record is cut off")
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, (
        rest[:length].partition(_HEADER_TERMINATOR)[2] if is_http else rest[:length]
    )
