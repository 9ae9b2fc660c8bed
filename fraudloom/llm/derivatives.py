"""Derive a metadata record and a plain-text record from each WARC response record.

Both reference the source response by record ID, target URI and date. The metadata record uses the
WAT JSON layout, preserves all of the response's headers and digests, and reports whether those
digests are valid. The text is a conversion record, as in WET files. Record IDs are derived
deterministically from the response, so a retried task writes identical bytes.
"""

import codecs
import json
import re
import zlib
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame

from fraudloom.llm.markup import Page, parse_page
from fraudloom.llm.tasks import map_rows
from fraudloom.llm.warc import Message, verify_digest, compute_digest, format_record

# Reject payloads that decompress beyond this size, to guard against decompression bombs.
MAX_DECOMPRESSED_BYTES = 256 << 20

_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: b"utf-8-sig",
    codecs.BOM_UTF16_LE: b"utf-16",
    codecs.BOM_UTF16_BE: b"utf-16",
}
_COLUMNS = {
    "warc_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "target_uri": "string",
    "source_block_digest": "string",
    "source_payload_digest": "string",
    "digests_hold": "boolean",
    "block_digest": "string",
    "content_length": "long",
    "problem": "string",
    "record": "binary",
}


def build_derivatives(records: DataFrame, key: str | None = None) -> DataFrame:
    """Build derivative records for each response in the `record` column, without a shuffle.

    Each output row contains a new `record` and its main fields, preceded by the input's `key`
    column if given. A response produces a `metadata` row and, for HTML or other text payloads, a
    `conversion` row, even if the text is empty. If there is no conversion, `problem` gives the
    reason. Other record types are skipped. A null, malformed or truncated record produces one row
    with only `problem` and, if available, `refers_to`. Duplicate records produce duplicate rows,
    and fields missing from a response are omitted. Pages are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    if key in _COLUMNS:
        raise ValueError(f"the key can't be named {key}, like a column of the result")

    def derive_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *keys, record in rows:
            for row in _derive_records(record):
                yield *keys, *map(row.get, _COLUMNS)

    records = records.select(*filter(None, [key]), "record")
    columns = [*records.dtypes[:-1], *_COLUMNS.items()]
    return map_rows(
        records, derive_rows, ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
    )


def _derive_records(record: bytes | None) -> Iterator[dict]:
    source = Message(record or b"")
    length = source.declared_length
    if (
        not source.first_line.startswith("WARC/")
        or length is None
        or len(source.body) < length
    ):
        yield {"problem": "malformed record", "refers_to": source.get("WARC-Record-ID")}
    elif (source.get("WARC-Type") or "").lower() == "response":
        response = _Response(source, source.body[:length])
        metadata = json.dumps(response.metadata(), ensure_ascii=False)
        yield response.derivative("metadata", "application/json", metadata)
        if response.page:
            yield response.derivative(
                "conversion", "text/plain; charset=utf-8", response.page.text
            )


class _Response:
    """A parsed WARC response record."""

    def __init__(self, source: Message, block: bytes):
        self.source, self.http = source, Message(block)
        declared = source.get("WARC-Block-Digest"), source.get("WARC-Payload-Digest")
        checks = {
            verify_digest(declared[0], block),
            verify_digest(declared[1], self.http.body),
        }
        self.digests_hold = None if checks == {None} else False not in checks
        self.block_digest = declared[0] or compute_digest(block)
        self.payload_digest = declared[1] or compute_digest(self.http.body)
        self.page, self.problem = None, None
        try:
            self.page = _read_payload(self.http)
        except ValueError as error:
            self.problem = str(error)
        id_parts = [
            source.get(f"WARC-{name}") for name in ("Record-ID", "Target-URI", "Date")
        ]
        self.ids = {
            warc_type: f"<{uuid5(NAMESPACE_URL, json.dumps([warc_type, *id_parts, self.block_digest])).urn}>"
            for warc_type in (
                ("metadata", "conversion") if self.page else ("metadata",)
            )
        }

    def metadata(self) -> dict:
        version, status, reason = (*self.http.first_line.split(" ", 2), None, None)[:3]
        response = {
            "Response-Message": {
                "Version": version,
                "Status": status,
                "Reason": reason,
            },
            "Headers": _by_name(self.http),
            "Entity-Length": len(self.http.body),
            "Entity-Digest": self.payload_digest,
        }
        if self.page:
            head = {"Title": self.page.title, "Metas": self.page.metas}
            response["HTML-Metadata"] = {"Head": head, "Links": self.page.links}
        payload = {"Block-Digest": self.block_digest, "Digests-Hold": self.digests_hold}
        if version.startswith("HTTP/"):
            payload["HTTP-Response-Metadata"] = response
        envelope = {
            "Format": self.source.first_line,
            "WARC-Header-Metadata": _by_name(self.source),
        }
        return {"Envelope": envelope | {"Payload-Metadata": payload}}

    def derivative(self, warc_type: str, content_type: str, content: str) -> dict:
        block = content.encode(errors="replace")
        row = {
            "warc_type": warc_type,
            "record_id": self.ids[warc_type],
            "refers_to": self.source.get("WARC-Record-ID"),
            "target_uri": self.source.get("WARC-Target-URI"),
            "source_block_digest": self.block_digest,
            "source_payload_digest": self.payload_digest,
            "digests_hold": self.digests_hold,
            "block_digest": compute_digest(block),
            "content_length": len(block),
            "problem": self.problem,
        }
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": row["record_id"],
            "WARC-Date": self.source.get("WARC-Date"),
            "WARC-Target-URI": row["target_uri"],
            "WARC-Refers-To": row["refers_to"],
            "WARC-Concurrent-To": (
                self.ids.get("conversion") if warc_type == "metadata" else None
            ),
            "WARC-Truncated": (
                self.source.get("WARC-Truncated") if warc_type == "conversion" else None
            ),
            "WARC-Block-Digest": row["block_digest"],
            "Content-Type": content_type,
        }
        return row | {"record": format_record(headers.items(), block)}


def _by_name(message: Message) -> dict[str, str | list[str]]:
    """Map header names to values. A repeated header maps to a list of values."""
    headers = {}
    for name, value in message.fields:
        headers.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in headers.items()
    }


def _read_payload(http: Message) -> Page:
    if not http.first_line.startswith("HTTP/"):
        raise ValueError("not HTTP")
    content_type = http.get("Content-Type") or ""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        raise ValueError("not text")
    chunked = "chunked" in (http.get("Transfer-Encoding") or "").lower()
    body = _decompress_body(
        _dechunk_body(http.body) if chunked else http.body, http.get("Content-Encoding")
    )
    text = _decode_body(body, content_type)
    return parse_page(text) if media_type in _HTML_TYPES else Page(text, None, [], [])


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    An unchunked body is returned as is, since some crawlers dechunk it but keep the header.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        position = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str | None) -> bytes:
    if not body or (encoding or "identity").lower() == "identity":
        return body
    # Try gzip or zlib first, then fall back to the raw deflate stream that some servers send.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise ValueError("payload can't be unpacked")


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode the body. Charset precedence: BOM, Content-Type, in-page declaration, then UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in (
        bom_charsets
        + _CHARSET_PATTERN.findall(content_type.encode())
        + _CHARSET_PATTERN.findall(body[:1024])
    ):
        try:
            return body.decode(charset.decode(), errors="replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")
