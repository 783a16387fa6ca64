"""Format and parse WARC records, and decode the HTTP messages in their content blocks."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

type Headers = dict[str, str]

_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 16 << 20
# Maximum size of a Spark binary value.
_MAX_BLOCK_BYTES = (1 << 31) - 1
_MAX_DECOMPRESSED_BYTES = 64 << 20
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_ACRONYMS = {"warc", "id", "uri", "ip"}
_AUTO_DETECT_WBITS = 32 + zlib.MAX_WBITS


class MalformedArchive(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, omitting null headers and percent-encoding header control characters."""
    lines = [
        f"{name}: {_CONTROL_CHARACTER.sub(lambda match: f'%{ord(match[0]):02X}', value)}\r\n"
        for name, value in headers.items()
        if value is not None
    ]
    lines.append(f"Content-Length: {len(block)}\r\n\r\n")
    return b"".join([_VERSION, "".join(lines).encode(), block, _RECORD_END])


def column_to_header_name(column: str) -> str:
    """The usual spelling of the header that a column stands for: `WARC-Target-URI`."""
    words = column.lower().split("_")
    return "-".join(
        word.upper() if word in _ACRONYMS else word.title() for word in words
    )


def read_records(
    stream: BinaryIO, predicate: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield records matching `predicate` from a seekable stream, skipping unneeded blocks."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedArchive(f"Expected a record, but found {line[:40]!r}")
        headers = _read_headers(stream)
        if not _CONTENT_LENGTH_PATTERN.fullmatch(headers.get("content_length", "")):
            raise MalformedArchive("A record has no valid Content-Length")
        length = int(headers["content_length"])
        is_match = predicate(headers)
        block = None
        if not (is_match and include_blocks):
            _skip_bytes(stream, length)
        elif length <= _MAX_BLOCK_BYTES:
            block = stream.read(length)
        else:
            raise MalformedArchive(
                f"A block of {length} bytes does not fit into one value"
            )
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise MalformedArchive("A record is cut short or longer than it says")
        if is_match:
            yield headers, block


def decode_block(headers: Headers, block: bytes) -> tuple[int | None, bytes]:
    """Return the HTTP status, if any, and the dechunked, decompressed payload.

    Non-HTTP blocks are returned unchanged. Crawlers often store decoded bodies with the original
    headers, so a body that fails to decode is returned as is. A body that would expand beyond
    64 MB is left compressed, since some servers send decompression bombs to crawlers.
    """
    if not headers.get("content_type", "").lower().startswith("application/http"):
        return None, block
    separator = _BLANK_LINE.search(block)
    head, body = (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    head_stream = io.BytesIO(head)
    status_match = _STATUS_LINE.match(head_stream.readline())
    http_headers = _read_headers(head_stream)
    if "chunked" in http_headers.get("transfer_encoding", "").lower():
        body = _decode_chunked_body(body)
    if http_headers.get("content_encoding", "").lower() in (
        "gzip",
        "x-gzip",
        "deflate",
    ):
        body = _decompress_body(body)
    return int(status_match[1]) if status_match else None, body


def _skip_bytes(stream: BinaryIO, length: int) -> None:
    """Seek forward in bounded steps, since filesystems reject offsets far past EOF."""
    while length > _MAX_BLOCK_BYTES:
        stream.seek(_MAX_BLOCK_BYTES - 1, io.SEEK_CUR)
        if not stream.read(1):
            return
        length -= _MAX_BLOCK_BYTES
    stream.seek(length, io.SEEK_CUR)


def _read_headers(stream: BinaryIO) -> Headers:
    """Parse headers up to a blank line, using snake_case names and comma-joining repeats."""
    headers: Headers = {}
    name = None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
            continue
        field, _, value = line.partition(":")
        name = field.strip().lower().replace("-", "_")
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


def _decompress_body(body: bytes) -> bytes:
    for window_bits in (_AUTO_DETECT_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    return body
