"""Legacy archives, spelled out here byte by byte, through the converter and back."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from tankwatch.llm.web_archives import convert_arc, digest, read_arc, read_warc, with_referred

PAGE = b"<p>WARC/1.0\r\n\r\nhttp://a.org/ 1.2.3.4 20200101000000 text/html 5\n</p>"
HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def archive(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """An ARC file; a record is its url, its date and its block."""
    more = " 200 checksum - 0 old.arc" if version == 2 else ""
    body = f"{version} 0 maker\nlayout\n"
    out = f"filedesc://old.arc 0.0.0.0 20200101000000 text/plain{more} {len(body)}\n{body}\n".encode()
    for url, date, block in records:
        out += f"{url} 1.2.3.4 {date} text/html; charset=x{more} {len(block)}\n".encode() + block + b"\n"
    return out


def test_both_versions_are_converted(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    first = [
        ("http://a.org/", "20200101000000", HEAD + PAGE),
        ("http://a.org/with blank", "20200301000000", HEAD + PAGE),
        ("dns:a.org", "20200101000000", b"a.org IN A 1.2.3.4"),
        ("http://a.org/empty", "20200101000000", HEAD),
        ("http://a.org/latin", "20200101000000", HEAD + "déjà".encode("latin-1")),
    ]
    second = [("http://b.org/", "20200201000000", HEAD + PAGE), ("http://b.org/long", "20200101000000", HEAD + PAGE * 9999)]
    (tmp_path / "arc/one.arc").write_bytes(b"".join([archive(1, first), b"no header\n"]))
    # The last record is cut off, so it is left out.
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(archive(2, [*second, ("http://b.org/cut", "20200101000000", PAGE)])[:-9]))
    read = {r.uri: r for r in read_arc(spark, str(tmp_path / "arc")).collect()}
    assert {uri: r.head + r.payload for uri, r in read.items()} == {url: block for url, _, block in first + second}
    assert all(r.payload_digest == digest(r.payload) for r in read.values())

    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), archive_bytes=1000)
    found = with_referred(read_warc(spark, str(tmp_path / "warc")), F.col("uri")).collect()
    assert {r.uri: (r.record_id, r.payload_digest, r.payload_bytes) for r in found} == {
        uri: (r.record_id, r.payload_digest, len(r.payload)) for uri, r in read.items()
    }
    assert {r.uri: r.referred_key for r in found if r.type == "revisit"} == {
        "http://a.org/": "http://a.org/with blank",
        "http://b.org/": "http://a.org/with blank",
    }
    assert [r.uri for r in found if r.type == "resource"] == ["dns:a.org"]
    assert {r.date for r in found if r.uri == "http://b.org/"} == {"2020-02-01T00:00:00Z"}


def test_short_payloads_are_never_revisits(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    pages = [(f"http://a.org/{i}", "20200101000000", HEAD + b"short") for i in range(3)]
    (tmp_path / "arc/one.arc").write_bytes(archive(1, pages))
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), min_bytes=6)
    assert {r.type for r in read_warc(spark, str(tmp_path / "warc")).collect()} == {"response"}


def test_an_archive_without_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(archive(1, []))
    (tmp_path / "arc/nothing.arc").write_bytes(b"")
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0
