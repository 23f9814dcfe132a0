"""Test WARC I/O and derivatives. All pages, headers and malformed records are synthetic."""

import gzip
import json
from collections import Counter

import pytest

from assayline.llm.derivatives import build_derivatives, conversions_to_corpus
from assayline.llm.markup import parse_html
from assayline.llm.warc import Message, build_record, digest, read_warc, write_warc
from tests.llm.corpora import count_row_occurrences
from tests.support import collect_by_key

RECORDS_SCHEMA = "name STRING, record BINARY"
PAGE_HTML = (
    '<!DOCTYPE html><html lang="fr"><head><title>Caf&eacute;  menu</title><meta name=a content="b">'
    '<style>p{}</style><script>var t="</p>";</script></head><body><!-- <p>ad --><h1>Café</h1>'
    '<p>One <b>bold</b>\nword<br>1 < 2 &amp; <A HREF="/x?a=1&amp;b=>">the <i>link</i></A></body>'
)
EXPECTED_TEXT = "Café\nOne bold word\n1 < 2 & the link"


def make_response_record(name, body, *http_headers, **warc_fields):
    header_block = "\r\n".join(
        ["HTTP/1.1 200 OK", *(http_headers or ["Content-Type: text/html"]), "", ""]
    )
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": f"http://example.org/{name}",
        "WARC-Payload-Digest": digest(body),
        "WARC-Block-Digest": digest(header_block.encode() + body),
    }
    return build_record(
        (default_fields | warc_fields).items(), header_block.encode() + body
    )


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(frame):
    headers = [
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
        "X-Long: a\r\n b",
    ]
    raw_record = make_response_record(
        "menu", PAGE_HTML.encode(), *headers, **{"WARC-IP-Address": "192.0.2.1"}
    )
    rows = collect_by_key(
        build_derivatives(frame([("menu", raw_record)], RECORDS_SCHEMA)), "warc_type"
    )
    conversion, metadata = (
        Message.parse(rows[warc_type]["record"]) for warc_type in sorted(rows)
    )

    for record in (metadata, conversion):
        assert record.get("WARC-Refers-To") == "<urn:test:menu>"
        assert record.get("WARC-Target-URI") == "http://example.org/menu"
        assert record.get("WARC-Date") == "2024-05-06T07:08:09Z"
        assert record.get("Source-Payload-Digest") == digest(PAGE_HTML.encode())
        assert record.body[record.declared_length :] == b"\r\n\r\n"
        assert record.get("WARC-Block-Digest") == digest(record.body[:-4])
    assert conversion.body[:-4].decode() == EXPECTED_TEXT
    assert conversion.get("WARC-Concurrent-To") == metadata.get("WARC-Record-ID")

    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["Conversion"]["WARC-Record-ID"] == conversion.get("WARC-Record-ID")
    assert envelope["WARC-Header-Metadata"] == dict(Message.parse(raw_record).fields)
    payload_metadata = envelope["Payload-Metadata"]
    assert (
        payload_metadata["Block-Digest-Valid"]
        and payload_metadata["Payload-Digest-Valid"]
    )
    http_metadata = payload_metadata["HTTP-Response-Metadata"]
    assert (
        http_metadata["Headers"]["Set-Cookie"],
        http_metadata["Headers"]["X-Long"],
    ) == (["a=1", "b=2"], "a b")
    assert http_metadata["HTML-Metadata"] == {
        "Head": {
            "Title": "Café menu",
            "Language": "fr",
            "Metas": [{"name": "a", "content": "b"}],
        },
        "Links": [{"path": "A@/href", "url": "/x?a=1&b=>", "text": "the link"}],
    }


def test_handles_edge_case_and_malformed_records(frame):
    html_header = "Content-Type: text/html"
    gzip_header = "Content-Encoding: gzip"
    chunked_header = "Transfer-Encoding: chunked"
    records = {
        "latin": make_response_record(
            "latin", b"caf\xe9", f"{html_header}; charset=ISO-8859-1"
        ),
        "unknown charset": make_response_record(
            "u", b"caf\xe9", f"{html_header}; charset=nonsense"
        ),
        "plain": make_response_record(
            "plain", b"a <b>\n\nc", "Content-Type: text/plain"
        ),
        "chunked": make_response_record(
            "c", b"2\r\nab\r\n1\r\nc\r\n0\r\n\r\n", html_header, chunked_header
        ),
        "zipped": make_response_record(
            "z", gzip.compress(b"<p>small"), html_header, gzip_header
        ),
        "bomb": make_response_record(
            "b", gzip.compress(b" " * 5000), html_header, gzip_header
        ),
        "image": make_response_record("i", b"\x89PNG", "Content-Type: image/png"),
        "empty": make_response_record("e", b""),
        "long": make_response_record("l", b"<p>word" * 50_000),
        "no id": make_response_record(
            "n", b"x", **{"WARC-Record-ID": None, "WARC-Target-URI": None}
        ),
        "altered": make_response_record("a", b"good").replace(b"good", b"evil"),
        "cut": make_response_record("t", b"0123456789")[:-9],
        "request": make_response_record("r", b"", **{"WARC-Type": "request"}),
        "junk": b"\xff\xfe",
        "null": None,
    }
    source_df = frame([*records.items(), ("empty", records["empty"])], RECORDS_SCHEMA)
    derived_rows = build_derivatives(
        source_df.selectExpr("*", "0 AS problem"), ["name"], 1000
    ).collect()

    texts = [
        (row.name, Message.parse(row.record).body[:-4])
        for row in derived_rows
        if row[1] == "conversion"
    ]
    assert {name: text.decode() for name, text in texts} == {
        "latin": "café",
        "unknown charset": "caf\ufffd",
        "plain": "a <b>\n\nc",
        "chunked": "abc",
        "zipped": "small",
        "empty": "",
        "long": "\n".join(["word"] * 50_000),
        "no id": "x",
        "altered": "evil",
        "cut": "01234",
    }
    assert {row.name: row.problem for row in derived_rows if row.problem} == {
        "bomb": "undecodable content",
        "altered": "digest mismatch",
        "cut": "truncated",
        "junk": "not a WARC record",
        "null": "not a WARC record",
    }
    counts = Counter(row.name for row in derived_rows)
    assert [counts[name] for name in ("empty", "image", "request", "null")] == [
        4,
        1,
        0,
        1,
    ]
    assert all(row.refers_to for row in derived_rows if row.record)


@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_files_are_read_byte_for_byte(spark, tmp_path, name, pack):
    nested_record = make_response_record("inner", b"quoted")
    bodies = [
        bytes(range(256)),
        b"\n" + nested_record + nested_record,
        b"",
        b"ends with\nWARC/1.",
        b"last\n\n",
    ]
    records = [make_response_record(i, body) for i, body in enumerate(bodies)]
    (tmp_path / name).write_bytes(b"".join(map(pack, records)))
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == records


def test_incorrect_content_length_does_not_affect_next_record(spark, tmp_path):
    malformed_record = make_response_record("broken", b"x").replace(
        b"Content-Length: ", b"Content-Length: 999"
    )
    records = [
        malformed_record,
        make_response_record("next", b"y"),
        make_response_record("last", b"z"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == records


def test_derivatives_round_trip_and_are_deterministic(spark, frame, tmp_path):
    source_df = frame(
        [(str(i), make_response_record(i, PAGE_HTML.encode())) for i in range(20)],
        RECORDS_SCHEMA,
    )
    write_warc(build_derivatives(source_df.repartition(3)), str(tmp_path / "out"))
    derived_df = build_derivatives(source_df)
    assert count_row_occurrences(
        read_warc(spark, str(tmp_path / "out")), "record"
    ) == count_row_occurrences(derived_df, "record")
    assert count_row_occurrences(conversions_to_corpus(derived_df), "text") == {
        (EXPECTED_TEXT,): 20
    }


@pytest.mark.parametrize(
    "opening", ["<", "<a ", '<a b="', "<!--", "<script>", "</", "&#1", "<a ="]
)
def test_malformed_html_is_parsed_in_linear_time(opening):
    assert parse_html("text " + opening * 100_000 + "9" * 5000).text.startswith("text")


def test_build_record_prevents_header_injection():
    record = Message.parse(
        build_record([("WARC-Target-URI", "x\r\nWARC-Type: forged")], b"")
    )
    assert record.get("WARC-Type") is None


def test_empty_table(frame):
    assert build_derivatives(frame([], RECORDS_SCHEMA)).count() == 0
