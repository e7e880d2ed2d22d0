"""Serialise and parse WARC 1.1 records (ISO 28500).

A record consists of header fields, a blank line, a content block and two CRLFs.
"""

import base64
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_WBITS = zlib.MAX_WBITS | 16
MAX_HEADER_BYTES = 1 << 24

_CHUNK_BYTES = 1 << 20
_HEADER_END = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a complete record, adding a ``Content-Length`` header for the block."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), RECORD_END, block, RECORD_END])


def escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)


def format_sha1_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 to the conventional ``sha1:<base32>`` form of WARC digest headers."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_sha1_digest(header_value: str) -> str | None:
    """Return a base32 or base16 SHA-1 digest header as lowercase hex, or None for other values."""
    if re.fullmatch(r"(?i)sha1:[A-Z2-7]{32}", header_value):
        return base64.b32decode(header_value[5:], casefold=True).hex()
    return (
        header_value[5:].lower()
        if re.fullmatch(r"(?i)sha1:[0-9A-F]{40}", header_value)
        else None
    )


def parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    raw_header, *body_parts = _HEADER_END.split(message, maxsplit=1)
    lines = _HEADER_CONTINUATION.sub(" ", raw_header.decode(errors="replace")).split(
        "\n"
    )
    pairs = (line.partition(":") for line in lines[1:])
    headers = {
        name.lower(): value.strip(" \t\r") for name, colon, value in pairs if colon
    }
    return headers, b"".join(body_parts)


def iter_records(
    stream: BinaryIO, head_bytes: int = MAX_HEADER_BYTES
) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's headers and an iterator over its raw bytes in chunks.

    The chunks must be consumed before advancing to the next record. Records are delimited by
    ``Content-Length``, so a block may contain arbitrary bytes and be of any size.
    """
    while line := stream.readline(head_bytes):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")
        raw_header = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            if not (line := stream.readline(head_bytes - len(raw_header))):
                raise ValueError(
                    f"a record's head does not end within {head_bytes} bytes"
                )
            raw_header += line
        headers, _ = parse_headers(raw_header)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record does not state its length")
        yield headers, _iter_record_chunks(
            bytes(raw_header), stream, int(headers["content-length"])
        )


def _iter_record_chunks(
    raw_header: bytes, stream: BinaryIO, remaining_bytes: int
) -> Iterator[bytes]:
    yield raw_header
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise ValueError("the archive ends within a record")
        remaining_bytes -= len(chunk)
        yield chunk
    yield RECORD_END


def write_gzip_member(
    output: BinaryIO, chunks: Iterable[bytes], compression_level: int
) -> int:
    """Write the chunks as one gzip member and return its compressed size in bytes."""
    compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
    bytes_written = sum(output.write(compressor.compress(chunk)) for chunk in chunks)
    return bytes_written + output.write(compressor.flush())
