"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterator
from typing import BinaryIO

CRLF = b"\r\n"
MAX_LINE_BYTES = 1 << 16
READ_BYTES = 1 << 24

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


class MalformedRecordError(ValueError):
    """Raised when a WARC record or HTTP message cannot be parsed."""


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize header fields and a content block as a WARC record."""
    headers = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + CRLF * 2
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of an uncompressed stream, lowercasing field names."""
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("no WARC record starts here")
        fields, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and line[0] in " \t":
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            raise MalformedRecordError("a record has no length")
        parts = []
        remaining = int(fields["content-length"])
        while remaining and (part := stream.read(min(remaining, READ_BYTES))):
            parts.append(part)
            remaining -= len(part)
        if remaining:
            raise MalformedRecordError("the file ends inside a record")
        yield fields, b"".join(parts)


def build_http_response(
    payload: bytes | None, content_type: str, chunk_bytes: int
) -> bytes:
    """Build a chunked HTTP response, omitting the body if ``payload`` is None."""
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return headers.encode()
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return headers.encode() + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_http_message(message: bytes) -> tuple[int | None, bytes]:
    """Return the status code (None if the message is not a response) and the de-chunked body."""
    headers, body = [*_HEADER_END.split(message, maxsplit=1), b""][:2]
    status = _STATUS.match(headers)
    return status and int(status[1]), (
        _decode_chunked_body(body) if body and _CHUNKED.search(headers) else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailer fields."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if end > len(body) or not (terminator := _CHUNK_END.match(body, end)):
            break
        chunks.append(body[size_match.end() : end])
        offset = terminator.end()
    raise MalformedRecordError("broken chunked transfer coding")
