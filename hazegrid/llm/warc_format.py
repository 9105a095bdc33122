"""Encoding and decoding of WARC 1.1 records. Each is a separate gzip member, so it can be read independently."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

# ISO 28500 profile URI for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"

# The wbits value that makes zlib expect a gzip header and stop at the end of that member.
_GZIP_MEMBER = 16 + zlib.MAX_WBITS


def encode_record(
    fields: dict[str, str | None], block: bytes, compression_level: int = 3
) -> bytes:
    """Encode a record as a gzip member, omitting ``None`` fields and percent-encoding control characters in headers."""
    fields = fields | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (
        f"{name}: {_escape_control_chars(value)}"
        for name, value in fields.items()
        if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), compression_level, mtime=0
    )


def decode_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decode a gzip member into its header fields and content block. Raise an error if the record is corrupt."""
    return _parse_record(gzip.decompress(member))


def scan_records(
    chunks: Iterable[bytes], max_record_bytes: int
) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield each record's compressed length, header fields and content block from a file streamed in small chunks."""
    decompressor = zlib.decompressobj(_GZIP_MEMBER)
    record = bytearray()
    length = 0
    for chunk in chunks:
        while chunk:
            record += decompressor.decompress(chunk)
            if len(record) > max_record_bytes:
                raise ValueError(
                    f"A record has over {max_record_bytes} bytes, or the file is compressed as a whole."
                )
            length = length + len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield length, *_parse_record(bytes(record))
                decompressor = zlib.decompressobj(_GZIP_MEMBER)
                record = bytearray()
                length = 0
    if length:
        raise ValueError("The file ends inside a record.")


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP response header for an HTML payload of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return block.partition(_BLANK_LINE)[2]


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest in the WARC ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def lowercase_field_names(fields: dict[str, str]) -> dict[str, str]:
    """Lowercase a record's field names, which are case-insensitive in WARC."""
    return {name.lower(): value for name, value in fields.items()}


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name: value.removeprefix(" ")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(lowercase_field_names(fields).get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or content_length < 0
        or body[content_length:] != _BLANK_LINE
    ):
        raise ValueError("These bytes are not exactly one WARC record.")
    return fields, body[:content_length]


def _escape_control_chars(value: str) -> str:
    return (
        value
        if value.isprintable()
        else re.sub(r"[\x00-\x1F\x7F]", lambda match: quote(match[0]), value)
    )
