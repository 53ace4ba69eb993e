"""Archives written and read back; all pages are made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from strata.llm.web_archive import (
    DATA,
    INDEX,
    Member,
    digest,
    parse_record,
    read_archives,
    stored_members,
    write_archives,
)

SCHEMA = "page_id long, url string, html string, payload string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("least_bytes", [0, 6])
def test_round_trip_with_revisits(spark, scratch, least_bytes):
    rows = [(i, f"http://a.example/{i}?q=é b\n", h) for i, h in enumerate(
        ["same page", "é\r\n\r\nWARC/1.1\r\n", "same page", "", None, "short", "short", "x" * 300_000, "same page"])]
    archives = write_archives(pages(spark, rows), f"file://{scratch}/a", least_bytes=least_bytes)
    got = {r.page_id: r for r in read_archives(archives, most_bytes=1000).collect()}
    assert sum(r.records for r in archives.collect()) == len(rows) == len(got)
    html = {i: (h or "").encode() for i, _, h in rows}
    for i, r in got.items():
        first = min(j for j in html if html[j] == html[i])
        revisit = first != i and len(html[i]) >= least_bytes
        assert (r.record_type, r.refers_to) == (("revisit", first) if revisit else ("response", None))
        assert r.payload == (None if revisit else html[i])
        assert r.payload_bytes == len(html[i])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html[i]).digest()).decode()


def test_other_tools_can_open_the_archives(spark, scratch):
    path = write_archives(pages(spark, [(1, None, "a"), (None, "u", "b")]), f"file://{scratch}/b").first().path
    with zipfile.ZipFile(path.removeprefix("file://")) as archive:
        assert archive.testzip() is None and {DATA, INDEX} <= set(archive.namelist())
        assert archive.read(DATA).startswith(b"WARC/1.1\r\n")


def other_record(number, kind, http, payload, **more):
    """A record as other tools write it; the pages are made up."""
    block = (f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() if http is not None else b"") + payload
    headers = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{number}>", "WARC-Target-URI": f"http://b.example/{number}",
               "Content-Type": "text/plain" if http is None else "application/http;msgtype=response", **more,
               "content-length": str(len(block))}
    return ("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n").encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("most_bytes", [1, 100_000])
def test_archives_of_other_tools(spark, scratch, most_bytes):
    """Several files of records, some compressed, and indexes in order of address."""
    sha1 = base64.b32encode(hashlib.sha1(b"page 0").digest()).decode()
    records = {
        "one.warc.gz": [gzip.compress(other_record(0, "response", "Server:x", b"page 0", **{"WARC-Payload-Digest": f"sha1:{sha1}"})),
                        gzip.compress(other_record(1, "revisit", "server: y", b"", **{
                            "WARC-Refers-To": "<urn:uuid:0>", "WARC-Payload-Digest": f"sha1:{sha1}"})),
                        gzip.compress(other_record(2, "resource", None, b"a\r\n\r\nb" * 50_000))],
        "two.warc": [other_record(3, "response", "Transfer-Encoding: chunked", b"1\r\na\r\n0\r\n\r\n", **{
            "WARC-Payload-Digest": "sha1:OFTHEJOINEDCHUNKS"}), other_record(4, "response", "x: y", b"")]}
    lines, number = [], 0
    with zipfile.ZipFile(f"{scratch}/other.wacz", "w") as archive:
        for name, found in records.items():
            archive.writestr(f"archive/{name}", b"".join(found))
            at = 0
            for r in found:
                lines.append(f'example,b)/{number * 7 % 5} 20240101000000 '
                             f'{{"url": "u", "filename": "{name}", "offset": "{at}", "length": "{len(r)}"}}\n'.encode())
                at, number = at + len(r), number + 1
        lines.sort()
        archive.writestr("indexes/index.cdx.gz", gzip.compress(b"!meta 0 {}\n" + lines[0]) + gzip.compress(b"".join(lines[1:3])))
        archive.writestr("indexes/more.cdxj", b"".join(lines[3:]).rstrip())
        archive.writestr("indexes/index.idx", b"not a list of records")
        archive.writestr("pages/pages.jsonl", b"{}", zipfile.ZIP_DEFLATED)
    paths = spark.createDataFrame([(f"file://{scratch}/other.wacz",)], "path string")
    got = {r.record_id[10:-1]: r for r in read_archives(paths, most_bytes=most_bytes).collect()}
    assert {k: (r.record_type, r.payload) for k, r in got.items()} == {
        "0": ("response", b"page 0"), "1": ("revisit", None), "2": ("resource", b"a\r\n\r\nb" * 50_000),
        "3": ("response", b"1\r\na\r\n0\r\n\r\n"), "4": ("response", b"")}
    assert (got["1"].refers_to_record, got["1"].payload_digest, got["1"].payload_bytes) == ("<urn:uuid:0>", sha1, None)
    assert all(r.page_id is None and r.url == f"http://b.example/{k}" for k, r in got.items())


def test_damaged_payloads_are_found():
    good = other_record(0, "response", "x: y", b"page", **{"WARC-Payload-Digest": f"sha1:{digest(b'page')}"})
    assert parse_record(good)["payload"] == b"page"
    with pytest.raises(ValueError, match="damaged"):
        parse_record(good.replace(b"\r\n\r\npage", b"\r\n\r\npagE"))


def test_no_pages(spark, scratch):
    assert read_archives(write_archives(pages(spark, []), f"file://{scratch}/c")).collect() == []


def test_members_of_archives_with_wide_fields_and_comments():
    """The wide fields that only archives of over 4 GB need are forced here by hand."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("a.txt", b"first")
        archive.writestr("packed.txt", b"x" * 100, zipfile.ZIP_DEFLATED)
        archive.writestr("b.txt", b"second")
        archive.comment = b"a comment"
    plain = out.getvalue()
    members = stored_members(pa.BufferReader(plain))
    assert {k: plain[m.at:m.at + m.size] for k, m in members.items()} == {"a.txt": b"first", "b.txt": b"second"}

    limit, zipfile.ZIP64_LIMIT = zipfile.ZIP64_LIMIT, 3
    try:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as archive:
            archive.writestr("a.txt", b"first")
            archive.writestr("b.txt", b"second")
    finally:
        zipfile.ZIP64_LIMIT = limit
    wide = out.getvalue()
    assert b"PK\x06\x06" in wide
    members = stored_members(pa.BufferReader(wide))
    assert {k: wide[m.at:m.at + m.size] for k, m in members.items()} == {"a.txt": b"first", "b.txt": b"second"}
    assert all(isinstance(m, Member) for m in members.values())
    with pytest.raises(ValueError):
        stored_members(pa.BufferReader(b"no archive"))
