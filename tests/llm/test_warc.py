"""Tests for WARC processing. All records, pages and cookies are synthetic, including the malformed ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import time
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpora import with_conflicting_columns
from tillstream.llm.warc import pages
from tillstream.llm.warc.derivatives import derive_records
from tillstream.llm.warc.files import read_warc, write_warc
from tillstream.session import create_literal_df

PAGE = """<!DOCTYPE html><html><head><TITLE>Caf&eacute;\n menu</TITLE><style>p {}</style>
<script>var s = "</p><a href='/not-a-link'>";</script></head><body><!-- <p>hidden</p> -->
<h1>Soup &amp; bread</h1><p title="a > b">Hot, <b>fresh</b>\n and 1 < 2.<br>See
<a class=x HREF='/more?a=1&amp;b=2'>more</a>
<a href=plain>or</a> <a name="top">not</a>"""
PAGE_TEXT = "Soup & bread\nHot, fresh and 1 < 2.\nSee more or not"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode("latin-1") + body


def record(block: bytes, **header_overrides: str | None) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:uuid:source>",
        "WARC-Date": "2024-01-01T00:00:00Z",
        "WARC-Target-URI": "http://example.org/é",
        "WARC-Block-Digest": sha1(block),
        "Content-Length": str(len(block)),
    } | {name.replace("_", "-"): value for name, value in header_overrides.items()}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def parse_warc_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record's framing, length and digest, and return its headers and content block."""
    header_bytes, _, remaining = content.partition(b"\r\n\r\n")
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = remaining.removesuffix(b"\r\n\r\n")
    assert version == "WARC/1.1" and len(remaining) - 4 == len(block) == int(
        headers["Content-Length"]
    )
    assert headers["WARC-Block-Digest"] == sha1(block)
    return headers, block


def table(spark, records):
    return create_literal_df(
        spark, list(enumerate(records)), "number int, record binary"
    ).repartition(2)


def collect_derived_records(
    spark, *records
) -> dict[tuple[int, str], tuple[dict[str, str], bytes]]:
    rows = derive_records(table(spark, records)).collect()
    return {
        (row.number, row.record_type): parse_warc_record(row.record) for row in rows
    }


def extract_page_text(
    body: bytes, content_type: str = "text/html", codings: str = ""
) -> str | None:
    return pages.read_pages(
        pa.array([body]), pa.array([content_type]), pa.array([codings])
    )[0]["text"].as_py()


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    block = make_http_response(
        PAGE.encode(),
        "content-TYPE: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=é",
        "X-Long: one\r\n\ttwo",
    )
    derived = collect_derived_records(spark, record(block, WARC_IP_Address="192.0.2.1"))
    (metadata_headers, metadata_json), (conversion_headers, text) = (
        derived[0, "metadata"],
        derived[0, "conversion"],
    )
    for headers in (metadata_headers, conversion_headers):
        assert (
            headers["WARC-Refers-To"] == "<urn:uuid:source>"
            and headers["WARC-Date"] == "2024-01-01T00:00:00Z"
        )
        assert headers["WARC-Target-URI"] == "http://example.org/é"
    assert text.decode() == PAGE_TEXT
    metadata = json.loads(metadata_json)
    assert (
        metadata["conversion_record_id"]
        == conversion_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )
    assert (metadata["title"], metadata["links"]) == (
        "Café menu",
        ["/more?a=1&b=2", "plain"],
    )
    assert metadata["warc"]["headers"][-1] == {
        "name": "WARC-IP-Address",
        "value": "192.0.2.1",
    }
    assert (
        metadata["warc"]["block_digest"],
        metadata["warc"]["block_digest_matches"],
    ) == (sha1(block), True)
    assert [header["value"] for header in metadata["http"]["headers"]] == [
        "text/html",
        "a=1",
        "b=é",
        "one two",
    ]
    assert (metadata["http"]["status"], metadata["http"]["payload_digest"]) == (
        200,
        sha1(PAGE.encode()),
    )


def test_handles_malformed_and_edge_case_records(spark):
    text_response = make_http_response(
        b"kept\r\n\r\nWARC/1.0 as it is", "Content-Type: text/plain"
    )
    derived = collect_derived_records(
        spark,
        record(
            make_http_response(bytes(range(256)), "Content-Type: image/png"),
            WARC_Payload_Digest="md5:stated",
        ),
        record(b"example.org. IN A 192.0.2.1"),
        record(
            make_http_response(b"", "Content-Type: text/html"),
            WARC_Record_ID=None,
            WARC_Target_URI=None,
        ),
        record(text_response, Content_Length="many"),
        record(text_response)[:-13],
        record(text_response, WARC_Type="request"),
        *(None, b"", b"\xff\xfe no record"),
    )
    assert sorted(
        index for index, record_type in derived if record_type == "metadata"
    ) == [0, 1, 2, 3, 4]
    texts = {
        index: block
        for (index, record_type), (_, block) in derived.items()
        if record_type == "conversion"
    }
    assert texts == {
        2: b"",
        3: b"kept\r\n\r\nWARC/1.0 as it is",
        4: b"kept\r\n\r\nWARC/1.0",
    }
    assert (
        json.loads(derived[0, "metadata"][1])["http"]["payload_digest"] == "md5:stated"
    )
    assert list(json.loads(derived[1, "metadata"][1])) == ["warc"]
    assert (
        derived[2, "metadata"][0]["WARC-Refers-To"]
        == derived[2, "conversion"][0]["WARC-Refers-To"]
    )
    assert (
        json.loads(derived[4, "metadata"][1])["warc"]["block_digest_matches"] is False
    )


@pytest.mark.parametrize(
    ("body", "content_type", "codings", "text"),
    [
        (b"caf\xe9", "text/html; charset=ISO-8859-1", "", "café"),
        (b"<meta charset='koi8-r'>\xc4\xc1", "Text/HTML; charset=unheard-of", "", "да"),
        (b"\xef\xbb\xbfbad \xff", "text/plain", "", "bad �"),
        (b"2\r\nab\r\n3;note\r\nc d\r\n0\r\n\r\n", "text/plain", "chunked", "abc d"),
        (gzip.compress(b"packed", mtime=0), "text/plain", "gzip", "packed"),
        (zlib.compress(b"packed"), "text/plain", "deflate", "packed"),
        (b"stored decoded", "text/plain", "chunked,gzip", "stored decoded"),
        (b"\x1f\x8b broken", "text/plain", "gzip", None),
        (zlib.compress(b"packed", wbits=-15), "text/plain", "deflate", "packed"),
        (b"never deflated", "text/plain", "deflate", None),
        (pa.compress(b"packed", "brotli", asbytes=True), "text/plain", "br", "packed"),
        (
            pa.compress(b"packed" * 20_000, "zstd", asbytes=True),
            "text/plain",
            "zstd",
            "packed" * 20_000,
        ),
        (b"\x0b\x01", "text/plain", "br", None),
        (b"no frame", "text/plain", "zstd", None),
        (b"\x1f\x9d\x90", "text/plain", "compress", None),
        (b"&#" + b"9" * 5000 + b"; &#xD800;", "text/html", "", "� �"),
    ],
    ids=range(16),
)
def test_decodes_charsets_and_http_encodings(body, content_type, codings, text):
    assert extract_page_text(body, content_type, codings) == text


def test_adversarial_pages_use_bounded_time_and_memory(monkeypatch):
    start_time = time.process_time()
    for fragment in (
        b"<a ",
        b"<p x='",
        b"<!--",
        b"<script>",
        b"<",
        b"<b =",
        b"&#",
        b"<a href = ",
    ):
        extract_page_text(fragment * 100_000)
    assert time.process_time() - start_time < 10
    monkeypatch.setattr(pages, "MOST_INFLATED_BYTES", 1000)
    assert extract_page_text(gzip.compress(b"x" * 100_000), codings="gzip") is None
    assert (
        extract_page_text(
            pa.compress(b"x" * 100_000, "brotli", asbytes=True), codings="br"
        )
        is None
    )


def test_handles_long_pages_duplicates_extra_columns_and_empty_input(spark):
    long_page = record(
        make_http_response(b"<p>line</p>" * 500_000, "Content-Type: text/html")
    )
    result_df = derive_records(
        with_conflicting_columns(
            table(spark, [long_page] * 2), "record_id", "page", "fields", "http"
        )
    )
    select_exprs = [
        "record_type",
        "length(record) > 2499999",
        "page",
        "`odd.name`",
        "length(record_id)",
    ]
    actual = rows_of(result_df.selectExpr(*select_exprs))
    assert actual == {
        ("metadata", False, "mine", "mine", 47): 2,
        ("conversion", True, "mine", "mine", 47): 2,
    }
    empty_df = derive_records(spark.range(0).selectExpr("binary(string(id)) AS record"))
    assert empty_df.collect() == [] and "Exchange" not in get_physical_plan(empty_df)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_files_round_trip_records(spark, tmp_path, compression):
    records = [
        record(bytes(range(256)) + b"\r\n\r\n" + record(b"nested")),
        record(b""),
        record(b"x" * (17 << 20)),
    ]
    write_warc(table(spark, [*records, None]), str(tmp_path / "crawl"), compression)
    assert rows_of(
        read_warc(spark, str(tmp_path / "crawl")).select("record")
    ) == Counter(zip(records))


def test_each_record_is_written_as_separate_gzip_member(spark, tmp_path):
    records = [record(str(index).encode() * index) for index in range(7)]
    members = []
    write_warc(table(spark, records), str(tmp_path / "crawl"), records_per_file=3)
    for path in tmp_path.glob("crawl/part-*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert sorted(members) == sorted(records)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(table(spark, []), str(tmp_path / "crawl"))
    assert read_warc(spark, str(tmp_path / "crawl")).collect() == []


@pytest.mark.parametrize("as_a_whole", [False, True])
def test_reads_externally_compressed_files(spark, tmp_path, as_a_whole):
    records = [record(b"first"), record(b"second")]
    members = [b"".join(records)] if as_a_whole else records
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == records
