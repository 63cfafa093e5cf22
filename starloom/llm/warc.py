"""Parse WARC records (ISO 28500), and read and write files with one binary `record` per row."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.frames import BATCH_BYTES

HeaderFields = list[tuple[str, str]]

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record: ordered header fields, whose names may repeat, and a content block."""

    fields: HeaderFields
    block: bytes

    @classmethod
    def build(
        cls, fields: Iterable[tuple[str, str | None]], block: bytes
    ) -> "WarcRecord":
        """Build a record from the non-null fields, adding the block digest and content length."""
        escaped_fields = [
            (name, value.replace("\r", "%0D").replace("\n", "%0A"))
            for name, value in fields
            if value is not None
        ]
        computed_fields = [
            ("WARC-Block-Digest", compute_digest(block)),
            ("Content-Length", str(len(block))),
        ]
        return cls(escaped_fields + computed_fields, block)

    @classmethod
    def parse(cls, raw: bytes) -> "WarcRecord":
        """Parse one record. Raises a ValueError if it is malformed or truncated."""
        header, separator, body = raw.partition(_DOUBLE_CRLF)
        version, fields = parse_header_block(header)
        length = int(get_header(fields, "Content-Length") or -1)
        if not (separator and version.startswith("WARC/") and 0 <= length <= len(body)):
            raise ValueError("This is no complete WARC record.")
        return cls(fields, body[:length])

    def __bytes__(self) -> bytes:
        lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in self.fields)]
        return b"".join(
            ["\r\n".join(lines).encode(), _DOUBLE_CRLF, self.block, _DOUBLE_CRLF]
        )


def parse_header_block(header: bytes) -> tuple[str, HeaderFields]:
    """Parse a WARC or HTTP header into its start line and fields. Folded lines are joined."""
    try:
        text = header.decode()
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    start_line, *lines = text.split("\n")
    fields = []
    for line in lines:
        if fields and line.startswith((" ", "\t")):
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}"))
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip(" \t\r")))
    return start_line.strip(), fields


def get_header(fields: HeaderFields, name: str) -> str | None:
    """Return the first value of a header field, matching its name case-insensitively."""
    target_name = name.lower()
    for field_name, value in fields:
        if field_name.lower() == target_name:
            return value
    return None


def headers_to_dict(fields: HeaderFields) -> dict[str, str]:
    """Map each lowercased field name to its first value, for repeated lookups."""
    return {name.lower(): value for name, value in reversed(fields)}


def compute_digest(content: bytes) -> str:
    """Return a Base32 SHA-1 digest with its algorithm prefix, in the format crawlers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(labelled_digest: str | None, content: bytes) -> bool | None:
    """Return whether a Base32 or hex digest matches `content`, or None if it can't be checked."""
    algorithm, _, expected = (labelled_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or (
        expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
    )


def write_warc(records: DataFrame, folder: str, records_per_file: int = 2000) -> None:
    """Write the `record` column to a new folder of WARC files. Null records are skipped."""
    unterminated = F.substring(
        "record", 1, F.length("record") - len(_DOUBLE_CRLF)
    ).cast("string")
    writer = records.filter("record IS NOT NULL").select(unterminated).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, lineSep=_DOUBLE_CRLF.decode()
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return `file` and `record` for all records in plain or gzipped WARC files.

    Each task holds a raw file in memory and decompresses it incrementally. Data between records is
    skipped. A null record marks where a file is corrupt or truncated.
    """

    def extract_records(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in file_batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for records in _batch_records(_iter_records(content.as_py())):
                    columns = [
                        pa.repeat(file_path, len(records)),
                        pa.array(records, pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["file", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(extract_records, "file string, record binary")


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(line.rstrip(), stream)
    except (EOFError, OSError, OverflowError, zlib.error):
        yield None


def _read_record(version: bytes, stream: BinaryIO) -> bytes | None:
    lines = [version]
    while line := stream.readline().rstrip(b"\r\n"):
        lines.append(line)
    header = b"\r\n".join(lines)
    length = get_header(parse_header_block(header)[1], "Content-Length") or ""
    if length.isdecimal() and len(block := stream.read(int(length))) == int(length):
        return b"".join([header, _DOUBLE_CRLF, block, _DOUBLE_CRLF])
    return None


def _batch_records(records: Iterator[bytes | None]) -> Iterator[list[bytes | None]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record or b"")
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
