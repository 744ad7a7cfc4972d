"""Serialize and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def pack(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its length and block digest but no timestamp."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def unpack(chunks: Iterable[bytes]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield the offset, headers and block of each record in a file. Raise on corrupt data."""
    for offset, record in _members(chunks):
        header_bytes, _, rest = record.partition(_BLANK_LINE)
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        block = rest[: int(headers["Content-Length"])]
        is_well_formed = version == _VERSION and rest[len(block) :] == _BLANK_LINE
        if not is_well_formed or digest(block) != headers["WARC-Block-Digest"]:
            raise ValueError(f"the record at byte {offset} is damaged")
        yield offset, headers, block


def build_http_header(payload_bytes: int) -> bytes:
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode() + _BLANK_LINE
    )


def parse_http_payload(block: bytes) -> tuple[int, bytes]:
    """Return a block's Content-Length, as written by ``build_http_header``, and its payload."""
    header_bytes, _, payload = block.partition(_BLANK_LINE)
    return int(header_bytes.rpartition(b"Content-Length: ")[2]), payload


def _members(
    chunks: Iterable[bytes], step: int = 1 << 14
) -> Iterator[tuple[int, bytes]]:
    inflater = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    start = 0
    position = 0
    for data in (
        chunk[i : i + step] for chunk in chunks for i in range(0, len(chunk), step)
    ):
        position += len(data)
        while data:
            parts.append(inflater.decompress(data))
            data = inflater.unused_data
            if inflater.eof:
                yield start, b"".join(parts)
                inflater = zlib.decompressobj(_GZIP_WBITS)
                parts = []
                start = position - len(data)
    if start != position:
        raise ValueError(f"the record at byte {start} is cut off")
