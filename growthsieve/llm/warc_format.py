"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator

CRLF = b"\r\n"
# A record's header fields keyed by lowercase name, its block, and its error code, if any.
Record = tuple[dict[str, str], bytes | None, str | None]

_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[0-9.]+ ([0-9]{3})\b")


def format_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize an HTTP response with chunked transfer encoding, or only its header if ``payload`` is None."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in [*_split_bytes(payload, chunk_bytes), b""]
    )


def parse_http_response(block: bytes) -> tuple[int, bytes]:
    """Return a response's status code and body, decoding any chunked encoding. Raise ``ValueError`` if malformed."""
    header, separator, body = block.partition(CRLF * 2)
    status_match = _STATUS_LINE_PATTERN.match(header)
    if not (status_match and separator):
        raise ValueError("bad_http_header")
    return int(status_match[1]), (
        _decode_chunked_body(body) if _CHUNKED_ENCODING_PATTERN.search(header) else body
    )


def format_records(
    fields: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and its continuation records if ``block`` exceeds ``segment_bytes``."""
    first, *rest = _split_bytes(block, segment_bytes) or [b""]
    yield format_record(fields | {"WARC-Segment-Number": 1 if rest else None}, first)
    origin_id = fields["WARC-Record-ID"]
    for segment_number, segment in enumerate(rest, start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}#{segment_number}').urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(rest) + 1 else None
            ),
        }
        yield format_record(continuation_fields, segment)


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a single record, omitting header fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def parse_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, resuming at the next version line after a corrupt record."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    in_sync = True
    try:
        for line in stream:
            if line.rstrip() in (b"WARC/1.0", b"WARC/1.1"):
                record = _read_record(stream)
                in_sync = record[2] is None
                yield record
            elif in_sync and line.strip():
                in_sync = False
                yield {}, None, "stray_bytes"
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None, "bad_gzip"


def _read_record(stream: io.BufferedIOBase) -> Record:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    # A block with a ten-digit length would not fit in a Spark value; WARC provides segmentation for such blocks.
    if not re.fullmatch("[0-9]{1,9}", fields.get("content-length", "")):
        return fields, None, "bad_length"
    length = int(fields["content-length"])
    block = stream.read(length)
    if len(block) < length:
        return fields, None, "truncated"
    return (
        (fields, None, "bad_length")
        if stream.readline().strip()
        else (fields, block, None)
    )


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[header.end() : end])
        offset = end + len(CRLF)
    raise ValueError("bad_chunks")


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]
