"""Parse, format, read and write WARC (ISO 28500) records.

The `record` column holds raw bytes: header lines, a blank line, the content block and two CRLFs.
"""

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.llm.tasks import map_rows

VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"

_EMPTY_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_GZIP_MAGIC = b"\x1f\x8b"


class Message:
    """A WARC record or HTTP response parsed into its start line, header fields and body."""

    def __init__(self, data: bytes):
        header, *rest = _EMPTY_LINE_PATTERN.split(data, maxsplit=1)
        self.body = rest[0] if rest else b""
        try:
            text = header.decode()
        except UnicodeDecodeError:
            text = header.decode("latin-1")
        first_line, *lines = _HEADER_FOLD_PATTERN.sub(" ", text).split("\n")
        self.first_line = first_line.strip()
        fields = (line.partition(":") for line in lines)
        self.fields = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        self._by_name = {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        return self._by_name.get(name.lower())

    @property
    def declared_length(self) -> int | None:
        length = self.get("Content-Length") or ""
        return int(length) if length.isdecimal() and len(length) < 19 else None


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    header = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + RECORD_END.encode()


def compute_digest(data: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(declared: str | None, data: bytes) -> bool | None:
    """Verify a base32 or hex `algorithm:value` digest. Return None if missing or unsupported."""
    algorithm, _, value = (declared or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        actual.hex(),
        b32encode(actual).decode().lower().rstrip("="),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one (`path`, `record`) row per record.

    Each task holds a raw file in memory and decompresses one record at a time. A corrupt or
    truncated file yields the records before the error, followed by one null record.
    """

    def parse_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for file_path, content in files:
            stream = io.BytesIO(content)
            if content.startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            try:
                yield from ((file_path, record) for record in _iter_records(stream))
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error):
                yield file_path, None

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return map_rows(
        files.select("path", "content"), parse_files, "path string, record binary"
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write non-null records, in order, to a new directory with one gzipped file per partition."""
    unterminated = F.expr(
        f"substring(record, 1, length(record) - {len(RECORD_END)})"
    ).cast("string")
    lines = records.dropna(subset="record").select(unterminated)
    lines.write.text(path, compression="gzip", lineSep=RECORD_END)


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    for first_line in filter(bytes.strip, stream):
        header_lines = [first_line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        length = Message(b"".join(header_lines)).declared_length
        if not first_line.startswith(b"WARC/") or length is None or length >= 1 << 31:
            raise ValueError("not the start of a record")
        block = stream.read(length)
        if len(block) < length:
            raise EOFError("the block is cut off")
        yield b"".join([*header_lines, block, RECORD_END.encode()])
