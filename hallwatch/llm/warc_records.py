"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 4 << 20
_INFLATE_BYTES = 1 << 14

# Constants defined by the WARC specification.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed WARC record. Records written by this module carry a page id; revisits also carry their response's."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    digest: str | None
    payload: bytes | None


def compress_page(page: dict, date: str) -> bytes:
    """Serialize a page as a gzipped response record, or as a revisit record if it ``refers_to`` another page."""

    def make_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([date, str(page_id), page['digest'], url or ''])).urn}>"

    is_revisit = page["record_type"] == "revisit"
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    block = (
        http_header.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    )
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": make_record_id(page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": _HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["refers_to"], page["refers_to_url"]),
            "WARC-Refers-To-Target-URI": _target(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(header.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _target(url: str | None) -> str:
    return quote(url or "about:blank", string.punctuation)


def decompress_record(member: bytes) -> WarcRecord:
    """Decompress a gzip member and parse its WARC record."""
    return _parse_record(zlib.decompress(member, _GZIP_WBITS))


def scan_file(
    read_range: Callable[[int, int], bytes],
) -> Iterator[tuple[int, int, WarcRecord]]:
    """Yield the offset, length and record of each gzip member in a file read via ``read_range(offset, length)``."""
    position, buffer = 0, memoryview(b"")
    while buffer := buffer or memoryview(read_range(position, _READ_BYTES)):
        start = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not (buffer := buffer or memoryview(read_range(position, _READ_BYTES))):
                raise EOFError(f"The record at byte {start} is cut short.")
            chunks.append(decompressor.decompress(buffer[:_INFLATE_BYTES]))
            consumed = min(len(buffer), _INFLATE_BYTES) - len(decompressor.unused_data)
            position = position + consumed
            buffer = buffer[consumed:]
        yield start, position - start, _parse_record(b"".join(chunks))


def _parse_record(record: bytes) -> WarcRecord:
    header, _, body = record.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    block = body[: int(fields["content-length"])]
    payload = (
        block.partition(_BLANK_LINE)[2]
        if "application/http" in fields.get("content-type", "")
        else block
    )
    url = fields.get("warc-target-uri", "")
    # WARC 1.0 wraps URLs in angle brackets.
    url = url[1:-1] if url.startswith("<") and url.endswith(">") else url
    return WarcRecord(
        page_id,
        url,
        fields["warc-type"],
        refers_to,
        fields.get("warc-payload-digest"),
        payload,
    )
