"""Serialize and parse WARC 1.1 records, HTTP responses and chunked transfer encoding."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping

_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class MalformedRecordError(ValueError):
    """Raised when WARC or HTTP data cannot be parsed."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{header_text}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            _BLANK_LINE,
        ]
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive. Header names are lowercased."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in filter(bytes.strip, iter(stream.readline, b"")):
            if not line.startswith(b"WARC/"):
                raise MalformedRecordError("no record starts where one should")
            headers = _parse_headers(
                iter(lambda: stream.readline().rstrip(_LINE_END), b"")
            )
            content_length = parse_long(headers.get("content-length"))
            if content_length is None:
                raise MalformedRecordError("a record has no valid length")
            yield headers, _read_exactly(stream, content_length)
    except (OSError, EOFError, zlib.error) as error:
        raise MalformedRecordError(
            "the compressed data is damaged or cut short"
        ) from error


def parse_long(text: str | None) -> int | None:
    """Parse a non-negative integer of up to 18 digits, so it fits in a long. Return None if missing or invalid."""
    return (
        int(text)
        if text and text.isascii() and text.isdigit() and len(text) < 19
        else None
    )


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Serialize an HTML payload as an HTTP response with chunked transfer encoding."""
    header_bytes = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header_bytes + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_response(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP message into its headers and de-chunked body. The start line is stored as the ``:start`` header."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    start_line, *header_lines = header_bytes.split(_LINE_END)
    headers = {
        ":start": start_line.decode(errors="replace"),
        **_parse_headers(iter(header_lines)),
    }
    is_chunked = headers.get("transfer-encoding", "").lower().endswith("chunked")
    return headers, decode_chunks(body) if is_chunked and body else body


def decode_chunks(body: bytes) -> bytes:
    """Decode a chunked HTTP body, discarding chunk sizes, extensions and trailers."""
    chunks, offset = [], 0
    while True:
        line_end = body.find(_LINE_END, offset)
        size_hex = body[offset:line_end].partition(b";")[0].strip()
        if line_end < 0 or not size_hex or size_hex.strip(b"0123456789abcdefABCDEF"):
            raise MalformedRecordError("a chunk has no valid size")
        if not (size := int(size_hex, 16)):
            return b"".join(chunks)
        start = line_end + len(_LINE_END)
        offset = start + size + len(_LINE_END)
        if body[start + size : offset] != _LINE_END:
            raise MalformedRecordError("a chunk does not end where its size says")
        chunks.append(body[start : start + size])


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    headers, name = {}, None
    for line in (line.decode(errors="replace") for line in lines):
        if line[:1] in (" ", "\t") and name is not None:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _read_exactly(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read exactly ``length`` bytes in chunks, so a corrupt length cannot allocate more than the archive contains."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, 1 << 24)))
        if not chunks[-1]:
            raise MalformedRecordError("the last record is cut short")
        length -= len(chunks[-1])
    return b"".join(chunks)
