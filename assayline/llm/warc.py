"""Read and write WARC files (ISO 28500). Record DataFrames have one binary ``record`` per row."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
RECORD_END = b"\r\n\r\n"
RECORD_START = b"WARC/1."
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
BATCH_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: Sequence[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> Message:
        """Parse a message, unfolding headers and preserving their order, case and duplicates."""
        header, *body = BLANK_LINE_PATTERN.split(raw, maxsplit=1)
        first_line, *lines = HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        pairs = (line.partition(":") for line in lines if ":" in line)
        fields = [(name.strip(), value.strip()) for name, _, value in pairs]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        lower_name = name.lower()
        return next(
            (value for key, value in self.fields if key.lower() == lower_name), None
        )

    @property
    def declared_length(self) -> int | None:
        length = self.get("Content-Length") or ""
        return int(length) if CONTENT_LENGTH_PATTERN.fullmatch(length) else None


def digest(content: bytes) -> str:
    """Return the labelled Base32 SHA-1 digest commonly used in WARC files."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(labelled_digest: str | None, content: bytes) -> bool | None:
    """Verify a Base32 or hex digest; return None if it is missing or its algorithm is unknown."""
    label, _, value = (labelled_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        actual.hex().upper(),
        base64.b32encode(actual).decode().rstrip("="),
    )
    return value.upper().rstrip("=") in encoded_digests


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record with Content-Length, omitting null fields and escaping CR/LF in headers."""
    field_lines = (f"{name}: {value}" for name, value in fields if value is not None)
    lines = [VERSION, *field_lines, f"Content-Length: {len(block)}"]
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return header.encode() + RECORD_END + block + RECORD_END


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files incrementally into ``file`` and ``record`` columns.

    Spark splits the input at every line that looks like the start of a record. If that line is
    inside a payload, the fragments are reassembled using the declared length. A record that never
    reaches its declared length is returned as separate fragments, so later records are not lost.
    Each gzipped file is read by one task. Plain files are splittable, so a payload with such a
    line at an input split boundary is also returned as fragments.
    """
    fragments = spark.read.text(path, lineSep="\n" + RECORD_START.decode()).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary")
    )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        )
        output_rows = (
            {"file": file.as_py(), "record": record}
            for file, file_rows in groupby(input_rows, key=lambda row: row[0])
            for record in _reassemble_records(
                fragment.as_py() for _, fragment in file_rows
            )
        )
        return to_record_batches(
            output_rows, pa.schema({"file": pa.string(), "record": pa.binary()})
        )

    return fragments.mapInArrow(reassemble, "file STRING, record BINARY")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null records to a new directory, one WARC file per partition."""
    unterminated = F.expr(f"substring(record, 1, length(record) - {len(RECORD_END)})")
    lines = records.filter("record IS NOT NULL").select(unterminated.cast("string"))
    lines.write.text(path, compression=compression, lineSep=RECORD_END.decode())


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows with a ``record`` field into Arrow batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("record") or b"") + 1024
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _reassemble_records(fragments: Iterable[bytes]) -> Iterator[bytes]:
    buffer, remaining_bytes = [], 0
    for fragment in fragments:
        buffer.append(
            fragment
            if fragment.startswith(RECORD_START) and not buffer
            else RECORD_START + fragment
        )
        if len(buffer) == 1:
            message = Message.parse(buffer[0])
            remaining_bytes = (message.declared_length or 0) - len(message.body)
        else:
            remaining_bytes -= 1 + len(buffer[-1])
        if remaining_bytes <= 0:
            yield _restore_trailing_newline(b"\n".join(buffer))
            buffer = []
    yield from map(_restore_trailing_newline, buffer)


def _restore_trailing_newline(record: bytes) -> bytes:
    """Restore the line feed that splitting strips from all but the last record in a file."""
    return record + b"\n" if record.endswith(b"\r") else record
