"""Tests for WARC I/O and derived records. All URLs, pages and corrupt records are synthetic."""

import gzip
import hashlib
import json
import zlib
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from starloom.llm import web_content
from starloom.llm.derivatives import iter_derived_records, derive_records
from starloom.llm.warc import (
    WarcRecord,
    digest_matches,
    compute_digest,
    read_warc,
    write_warc,
)
from starloom.llm.web_content import parse_html
from tests.support.frames import make_df

PAGE = (
    "<!DOCTYPE html><title>Caf&eacute; </title><meta name=robots content='no > index'>"
    "<script>var t='</p>'</script><style>p{}</style><!-- <p>advert -->"
    '<h1>One</h1><p>t<b>w</b>o &amp;\n three<BR><a title="href=x" HREF="/a?b=1&amp;c">1 < 2</a>'
)


def make_response_record(payload, http="Content-Type: text/html", **extra_fields):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2020-02-02T00:00:00Z",
        "WARC-Target-URI": "http://example.org/é",
        "WARC-Payload-Digest": compute_digest(payload),
    }
    http_headers = (
        f"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n c\r\n{http}\r\n\r\n"
    )
    return WarcRecord.build(
        (fields | extra_fields).items(), http_headers.encode() + payload
    )


def test_derived_records_reference_response_and_preserve_headers_and_digests():
    source = make_response_record(PAGE.encode(), Crawl="spring")
    metadata, conversion = iter_derived_records(source, ["Crawl"])
    source_fields, metadata_fields, conversion_fields = (
        dict(rec.fields) for rec in (source, metadata, conversion)
    )
    for record, fields in (
        (metadata, metadata_fields),
        (conversion, conversion_fields),
    ):
        assert (
            fields["WARC-Refers-To"]
            == source_fields["WARC-Record-ID"]
            != fields["WARC-Record-ID"]
        )
        assert all(
            fields[name] == source_fields[name]
            for name in ("WARC-Date", "WARC-Target-URI", "Crawl")
        )
        assert fields["WARC-Source-Block-Digest"] == source_fields["WARC-Block-Digest"]
        assert (
            fields["WARC-Source-Payload-Digest"] == source_fields["WARC-Payload-Digest"]
        )
        assert digest_matches(fields["WARC-Block-Digest"], record.block)
        assert WarcRecord.parse(bytes(record)) == record
    assert metadata_fields["WARC-Concurrent-To"] == conversion_fields["WARC-Record-ID"]

    assert conversion.block.decode() == "Café\nOne\ntwo & three\n1 < 2"
    metadata_json = json.loads(metadata.block)
    assert list(map(tuple, metadata_json["warc_headers"])) == source.fields
    assert metadata_json["http"]["headers"][:2] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b c"],
    ]
    assert (
        metadata_json["block_digest_matches"]
        and metadata_json["payload_digest_matches"]
    )
    assert metadata_json["page"] == {
        "title": "Café",
        "metas": [{"name": "robots", "content": "no > index"}],
        "links": [{"element": "a", "url": "/a?b=1&c"}],
    }


@pytest.mark.parametrize(
    ("http", "payload", "text"),
    [
        ("Transfer-Encoding: chunked", b"2\r\n<p\r\n3;x=y\r\n>ok\r\n0\r\n\r\n", "ok"),
        (
            "Transfer-Encoding: chunked",
            b"a joined page\nof lines",
            "a joined page of lines",
        ),
        ("Content-Encoding: gzip", gzip.compress(b"<p>ok", mtime=0), "ok"),
        ("Content-Encoding: deflate", zlib.compress(b"<p>ok", wbits=-15), "ok"),
        ("Content-Type: text/html; charset=ISO-8859-1", b"\xe9", "é"),
        ("Content-Type: text/html; charset=none", b"<meta charset='koi8-r'>\xc4", "д"),
        ("Content-Type: text/plain", "<é>".encode("utf-16"), "<é>"),
        ("Content-Type: text/html", b"\xff", "�"),
        ("Content-Type: text/html", b"", ""),
        ("Content-Encoding: br", b"packed", None),
        ("Content-Type: image/png", b"\x89PNG", None),
    ],
)
def test_conversion_decodes_supported_payloads_and_skips_others(http, payload, text):
    _, *conversions = iter_derived_records(make_response_record(payload, http))
    assert [record.block.decode() for record in conversions] == (
        [] if text is None else [text]
    )


def test_verifies_hex_and_base32_digests():
    assert digest_matches("SHA256:" + hashlib.sha256(b"x").hexdigest(), b"x")
    assert compute_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert digest_matches(compute_digest(b"x"), b"y") is False
    assert digest_matches("crc:1", b"x") is digest_matches(None, b"x") is None


@pytest.mark.parametrize("opening", ["<!--", "<script>", '<a b="', "<a ", "<?"])
def test_parsing_stops_at_unclosed_markup(opening):
    assert parse_html("kept" + opening * 100_001).text == "kept"


def test_whitespace_normalization_skips_empty_blocks(monkeypatch):
    normalize_spy = Mock(wraps=web_content._tidy)
    monkeypatch.setattr(web_content, "_tidy", normalize_spy)
    lines = [" a b ", "a  b", "a&nbsp;b", "a b", "a\x1fb"]
    page = parse_html("".join(f"<div><ul><li>{line}</li></ul></div>" for line in lines))
    assert page.text.split("\n") == ["a b"] * len(lines)
    assert normalize_spy.call_count <= len(lines) + 1


def test_derive_records_handles_duplicate_large_and_malformed_records(spark):
    page = bytes(make_response_record(b"<p>twice"))
    long_page = bytes(make_response_record(b"<p>long" * 400_000))
    non_http = bytes(WarcRecord.build([("WARC-Type", "response")], b"no HTTP"))
    request = bytes(make_response_record(b"", **{"WARC-Type": "request"}))
    records = [page, page, long_page, non_http, request, None, b"", page[:-20]]
    records_df = make_df(spark, "record binary", zip(records)).withColumn(
        "kind", F.lit("clash")
    )
    actual = derive_records(records_df).collect()
    assert Counter(row.kind for row in actual) == {
        "metadata": 4,
        "conversion": 3,
        "unreadable": 3,
    }
    assert len({row.record for row in actual if row.content == "twice"}) == 1
    assert max(len(row.content or "") for row in actual) == 5 * 400_000 - 1


def test_warc_round_trip_preserves_record_bytes(spark, tmp_path):
    payloads = [
        b"",
        bytes(range(256)),
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    records = [bytes(make_response_record(payload)) for payload in payloads]
    archive_dir = str(tmp_path / "archive")
    write_warc(
        make_df(spark, "record binary", zip([*records, None])),
        archive_dir,
        records_per_file=2,
    )
    assert sorted(
        row.record for row in read_warc(spark, archive_dir).collect()
    ) == sorted(records)


def test_reads_gzip_members_up_to_truncation(spark, tmp_path):
    records = [bytes(make_response_record(str(i).encode())) for i in range(3)]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-60])
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == [
        *records[:2],
        None,
    ]
