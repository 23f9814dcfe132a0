"""WARC derivatives: a metadata record and a plain-text conversion record for each response.

Both reference the response through ``WARC-Refers-To``, and each other through
``WARC-Concurrent-To`` or the metadata's ``Conversion`` entry. The metadata is a JSON envelope with
all source WARC and HTTP headers, digests and their validation results, and the page's title, meta
tags and links. Record IDs are derived from the response ID and dates are copied from the response,
so task retries produce identical bytes. Conversion runs per partition and needs no shuffle.

Non-response records are skipped. A non-text response produces only metadata, and an empty page
produces an empty conversion. A response without an ID is referenced by its hash, and duplicate
responses produce duplicate derivatives. Corrupt records are converted on a best-effort basis, with
the error reported in ``problem``. A null or non-WARC record produces a row with only ``problem``
set. Empty input produces an empty result.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayline.llm.markup import Page, parse_html
from assayline.llm.warc import (
    Message,
    build_record,
    digest,
    digest_matches,
    to_record_batches,
)

DERIVATIVE_SCHEMA = (
    "warc_type STRING, record_id STRING, refers_to STRING, target_uri STRING, warc_date STRING, "
    "source_payload_digest STRING, block_digest STRING, content_length LONG, problem STRING, "
    "record BINARY"
)
HTML_TYPES = ("text/html", "application/xhtml+xml")
CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]{1,40})""", re.IGNORECASE)
CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[ \t]*(?:;[^\n]*)?\r?\n"
)

# HTML must declare its charset within this many bytes.
CHARSET_SCAN_BYTES = 1024

# Bodies that decompress beyond this limit are flagged instead of exhausting worker memory.
MAX_INFLATED_BYTES = 2**28


def build_derivatives(
    records_df: DataFrame,
    passthrough_cols: Sequence[str] = (),
    max_inflated_bytes: int = MAX_INFLATED_BYTES,
) -> DataFrame:
    """Build derivative rows with ``passthrough_cols`` followed by ``DERIVATIVE_SCHEMA`` columns.

    ``record`` holds the full serialized record, in the format expected by ``write_warc``.
    """
    derivative_schema = StructType.fromDDL(DERIVATIVE_SCHEMA)
    if conflicting_cols := {name.lower() for name in passthrough_cols} & set(
        derivative_schema.names
    ):
        raise ValueError(f"Rename {sorted(conflicting_cols)} to carry them")
    source_df = records_df.select(F.col("record").cast("binary"), *passthrough_cols)
    schema = StructType([*source_df.schema.fields[1:], *derivative_schema.fields])
    arrow_schema = to_arrow_schema(schema)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {name: batch[name][row_index].as_py() for name in batch.schema.names[1:]}
            | derivative
            for batch in batches
            for row_index, raw_record in enumerate(batch["record"])
            for derivative in _derive_records(
                raw_record.as_py() or b"", max_inflated_bytes
            )
        )
        return to_record_batches(rows, arrow_schema)

    return source_df.mapInArrow(convert_batches, schema)


def conversions_to_corpus(derivatives_df: DataFrame) -> DataFrame:
    """Extract ``doc_id`` (the hashed response ID), ``url`` and ``text`` from conversion records."""
    block = F.expr(
        "substring(record, length(record) - content_length - 3, content_length)"
    )
    return derivatives_df.where("warc_type = 'conversion'").select(
        F.xxhash64("refers_to").alias("doc_id"),
        F.col("target_uri").alias("url"),
        block.cast("string").alias("text"),
    )


def _derive_records(raw_record: bytes, max_inflated_bytes: int) -> Iterator[dict]:
    source = Message.parse(raw_record)
    if not source.first_line.startswith("WARC/") or source.declared_length is None:
        yield {"problem": "not a WARC record"}
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return

    block = source.body[: source.declared_length]
    http = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    content_type = (
        http.get("Content-Type") or source.get("WARC-Identified-Payload-Type") or ""
    )
    entity = _decode_chunked_body(http)
    content = _decompress_body(entity, http.get("Content-Encoding"), max_inflated_bytes)
    page = None if content is None else _parse_page(content, content_type)

    declared_digest = source.get("WARC-Payload-Digest")
    digest_checks = {
        "Block-Digest-Valid": digest_matches(source.get("WARC-Block-Digest"), block),
        # Crawlers differ on whether they compute the payload digest before or after dechunking.
        "Payload-Digest-Valid": digest_matches(declared_digest, entity)
        or digest_matches(declared_digest, http.body),
    }
    problem_flags = {
        "truncated": len(block) < source.declared_length,
        "digest mismatch": False in digest_checks.values(),
        "undecodable content": content is None,
    }
    common_fields = {
        "refers_to": source.get("WARC-Record-ID")
        or f"<urn:sha1:{hashlib.sha1(raw_record).hexdigest()}>",
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "source_payload_digest": declared_digest or digest(entity),
        "problem": next(
            (name for name, detected in problem_flags.items() if detected), None
        ),
    }
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source),
        "Payload-Metadata": {
            "Actual-Content-Length": len(block),
            **digest_checks,
            "HTTP-Response-Metadata": {
                "Status-Line": http.first_line,
                "Headers": _headers_to_dict(http),
                "Entity-Length": len(entity),
                "HTML-Metadata": page and _build_html_metadata(page),
            },
        },
    }
    if page:
        headers = [
            (
                "WARC-Concurrent-To",
                _make_record_id("metadata", common_fields["refers_to"]),
            ),
            ("Content-Type", "text/plain; charset=utf-8"),
        ]
        conversion = _build_derivative_row(
            "conversion", common_fields, headers, page.text
        )
        envelope["Conversion"] = {
            "WARC-Record-ID": conversion["record_id"],
            "WARC-Block-Digest": conversion["block_digest"],
        }
        yield conversion
    metadata_json = json.dumps(
        {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
    )
    yield _build_derivative_row(
        "metadata", common_fields, [("Content-Type", "application/json")], metadata_json
    )


def _make_record_id(warc_type: str, refers_to: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{warc_type}').urn}>"


def _build_derivative_row(
    warc_type: str, common_fields: dict, extra_headers: list[tuple[str, str]], text: str
) -> dict:
    block = text.encode(errors="replace")
    row = common_fields | {
        "warc_type": warc_type,
        "record_id": _make_record_id(warc_type, common_fields["refers_to"]),
        "block_digest": digest(block),
        "content_length": len(block),
    }
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Refers-To", row["refers_to"]),
        ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Date", row["warc_date"]),
        ("WARC-Block-Digest", row["block_digest"]),
        ("Source-Payload-Digest", row["source_payload_digest"]),
    ]
    return row | {"record": build_record(headers + extra_headers, block)}


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Convert headers to a dict, collecting the values of a repeated header into a list."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in message.fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in values_by_name.items()
    }


def _build_html_metadata(page: Page) -> dict:
    head = {"Title": page.title, "Language": page.language, "Metas": page.metas}
    return {"Head": head, "Links": page.links}


def _decode_chunked_body(http: Message) -> bytes:
    """Remove chunk framing if present. Some crawlers dechunk the body but keep the header."""
    if "chunked" not in (http.get("Transfer-Encoding") or "").lower():
        return http.body
    chunks, offset = [], 0
    while (chunk_header := CHUNK_HEADER_PATTERN.match(http.body, offset)) and (
        size := int(chunk_header[1], 16)
    ):
        offset = chunk_header.end() + size
        chunks.append(http.body[chunk_header.end() : offset])
    return b"".join(chunks) if chunks or chunk_header else http.body


def _decompress_body(
    entity: bytes, encoding: str | None, max_bytes: int
) -> bytes | None:
    """Decode a body's Content-Encoding. Return None if it is unsupported, corrupt or too large."""
    if not entity or (encoding or "identity").lower() == "identity":
        return entity
    # Try a gzip or zlib header first, then the raw deflate stream that some servers send.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(entity, max_bytes)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
    return None


def _parse_page(content: bytes, content_type: str) -> Page | None:
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None
    charset_match = CHARSET_PATTERN.search(
        content_type.encode()
    ) or CHARSET_PATTERN.search(content, 0, CHARSET_SCAN_BYTES)
    try:
        text = content.decode(
            charset_match[1].decode() if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    return parse_html(text) if media_type in HTML_TYPES else Page(text=text)
