"""Web pages in WARC records, packaged in ZIP files and read without extraction.

An archive is a ZIP file whose members are stored, not compressed: the records
below ``archive/`` and their places below ``indexes/``. A reader
takes the directory from the end of the file (ZIP64 fields included), locates
the members, reads the index, and then fetches just the bytes of the records,
many tasks to one archive. Files are reached through ``pyarrow.fs``, so a folder
may be on a shared disk or in an object store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import in_slices, whole_text
from strata.session import stored

DATA, INDEX = "archive/data.warc", "indexes/index.cdxj"
_INDEXES = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
#: Tells zlib to expect a gzip header.
_GZIP = 31


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# --- writing --------------------------------------------------------------------------


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block))}
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _write_archive(files: fs.FileSystem, path: str, records: Iterator[bytes]) -> int:
    """Stream records into a new archive; returns their number."""
    lengths = []
    with files.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(DATA, "w", force_zip64=True) as data:
            for r in records:
                data.write(r)
                lengths.append(len(r))
        with archive.open(INDEX, "w", force_zip64=True) as index:
            at = 0
            for n in lengths:
                index.write(json.dumps({"offset": at, "length": n}).encode() + b"\n")
                at += n
    return len(lengths)


def write_archives(pages: DataFrame, folder: str, *, least_bytes: int = 0,
                   date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)`` to new archives in ``folder``.

    Of pages with the same payload of at least ``least_bytes`` bytes, that with
    the smallest page_id is a response and the others are revisits of it. A null
    html is an empty payload. Rows that repeat the smallest page_id are all
    responses. Without pages no archive is written. Returns the archives written: ``path`` and ``records``. A task
    that is run again writes another file, and only files listed here count.
    """
    keyed = pages.select("page_id", "url", whole_text("html").alias("html")).withColumn("payload", F.sha2("html", 256))
    first = stored(keyed.where(F.octet_length("html") >= least_bytes)
                   .groupBy(F.col("payload").alias("copied"))
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"),
                   "copied-payloads")
    found = keyed.join(first, F.col("payload") == F.col("copied"), "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        for batch in in_slices(batches, "html", most_bytes=64_000_000):
            name = f"pages-{uuid.uuid4().hex}.wacz"
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")))
            n = _write_archive(files, f"{root}/{name}",
                               (record(i, url, html.encode("utf-8", "surrogatepass"), to, date) for i, url, html, to in rows))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})

    return stored(found.mapInArrow(run, "path string, records bigint"), "archives")


# --- reading --------------------------------------------------------------------------


@dataclass(frozen=True)
class Member:
    """Where the bytes of a stored member begin in the archive, and how many there are."""

    at: int
    size: int


def _zip64(extra: bytes, *values: int) -> list[int]:
    """Replace each value that is all ones by the next one in the ZIP64 field."""
    at, wide = 0, b""
    while at + 4 <= len(extra):
        kind, n = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = extra[at + 4:at + 4 + n]
        at += 4 + n
    result = []
    for v in values:
        if v == 0xFFFFFFFF:
            v, wide = struct.unpack_from("<Q", wide)[0], wide[8:]
        result.append(v)
    return result


def stored_members(file: pa.NativeFile) -> dict[str, Member]:
    """Find the members of a ZIP file by its central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        wide_at = struct.unpack_from("<Q", tail, end - 12)[0]
        length, start = struct.unpack_from("<QQ", file.read_at(56, wide_at), 40)
    directory, at, members = file.read_at(length, start), 0, {}
    while at < length:
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n].decode()
        full, packed, local = _zip64(directory[at + 46 + n:at + 46 + n + n_extra], full, packed, local)
        if method == 0:
            # The data follow a local header, whose extra field may have another length.
            own = struct.unpack_from("<HH", file.read_at(30, local), 26)
            members[name] = Member(local + 30 + sum(own), full)
        at += 46 + n + n_extra + n_comment
    return members


def _blocks(file: pa.NativeFile, member: Member, packed: bool) -> Iterator[bytes]:
    """The bytes of a stored member; ``packed`` ones are a series of gzip members."""
    unzip = zlib.decompressobj(_GZIP)
    for at in range(0, member.size, 1_000_000):
        data = file.read_at(min(1_000_000, member.size - at), member.at + at)
        if not packed:
            yield data
            continue
        while data:
            yield unzip.decompress(data)
            data = unzip.unused_data
            if unzip.eof:
                unzip = zlib.decompressobj(_GZIP)


def _place(line: bytes, members: dict[str, Member]) -> tuple[int, int]:
    """Where a line of the index says that a record begins in the archive, and its length.

    A line is ``key timestamp {...}`` or just the braces. Without a file name it
    means the records that this module writes.
    """
    fields = json.loads(line[line.index(b"{"):])
    data = members[f"archive/{fields['filename']}" if "filename" in fields else DATA]
    return data.at + int(fields["offset"]), int(fields["length"])


def _ranges(file: pa.NativeFile, most_bytes: int) -> Iterator[tuple[int, list[int]]]:
    """Records by the indexes, neighbours together: where they begin, and their lengths."""
    members = stored_members(file)
    for name in filter(_INDEXES.fullmatch, members):
        rest = b""
        for block in chain(_blocks(file, members[name], name.endswith(".gz")), [b"\n"]):
            *lines, rest = (rest + block).split(b"\n")
            start = end = 0
            lengths: list[int] = []
            # Indexes are in order of address, so neighbours in the archive may stand apart.
            for at, n in sorted(_place(x, members) for x in lines if x.strip() and not x.startswith(b"!")):
                if lengths and (at != end or end - start + n > most_bytes):
                    yield start, lengths
                    lengths = []
                if not lengths:
                    start = end = at
                lengths.append(n)
                end += n
            if lengths:
                yield start, lengths


def _headers(lines: bytes) -> dict[str, str]:
    """Header fields by their names in lower case."""
    fields = (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _page(urn: str | None) -> int | None:
    """The page that a record of this module names."""
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.isdecimal() else None


def parse_record(data: bytes) -> dict:
    """The fields of a record, which may be a gzip member.

    A response's payload must have the SHA-1 that its header states, unless it
    is kept in the chunks of its transfer. Records without an HTTP message have
    their whole block as payload.
    """
    if data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)
    head, block = data.split(b"\r\n\r\n", 1)
    warc = _headers(head)
    kind, payload, http = warc["warc-type"], block[:int(warc["content-length"])], {}
    if warc.get("content-type", "").startswith("application/http"):
        lines, _, payload = payload.partition(b"\r\n\r\n")
        http = _headers(lines)
    stated = warc.get("warc-payload-digest", "")
    if kind == "revisit":
        length, payload = http.get("content-length"), None
    else:
        length, found = len(payload), f"sha1:{digest(payload)}"
        if stated.startswith("sha1:") and stated != found and "transfer-encoding" not in http:
            raise ValueError(f"payload of {warc['warc-record-id']} is damaged")
        stated = stated or found
    return {"page_id": _page(warc["warc-record-id"]), "url": warc.get("warc-target-uri"),
            "payload_bytes": None if length is None else int(length),
            "payload_digest": stated.removeprefix("sha1:") or None, "record_type": kind,
            "refers_to": _page(warc.get("warc-refers-to")), "payload": payload,
            "record_id": warc["warc-record-id"], "refers_to_record": warc.get("warc-refers-to")}


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload", pa.binary()), ("record_id", pa.string()), ("refers_to_record", pa.string())])


def read_archives(archives: DataFrame, *, most_bytes: int = 4_000_000) -> DataFrame:
    """The records of the archives at ``path``, one row each.

    Archives may come from other tools: with several files of records, records
    compressed one by one, and compressed indexes. All records that an index
    lists are read. ``page_id`` and ``refers_to`` are null for records that this
    module did not write; ``record_id`` and ``refers_to_record`` name any record.

    Revisits have no ``payload``; ``payload_bytes`` and ``payload_digest`` are
    those of the page they refer to, as far as the record states them. Each task
    reads ranges of at most ``most_bytes``, or one longer record. No archives
    give no rows.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                with files.open_input_file(name) as file:
                    for at, lengths in _ranges(file, most_bytes):
                        yield pa.RecordBatch.from_pydict({"path": [path], "at": pa.array([at], pa.int64()),
                                                          "lengths": pa.array([lengths], pa.list_(pa.int64()))})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, name = fs.FileSystem.from_uri(row["path"])
                with files.open_input_file(name) as file:
                    data = file.read_at(sum(row["lengths"]), row["at"])
                records, at = [], 0
                for n in row["lengths"]:
                    records.append(parse_record(data[at:at + n]))
                    at += n
                yield pa.RecordBatch.from_pylist(records, schema=RECORD)

    ranges = archives.select("path").mapInArrow(locate, "path string, at bigint, lengths array<bigint>")
    return ranges.repartition("path", "at").mapInArrow(
        fetch, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
               "refers_to bigint, payload binary, record_id string, refers_to_record string")
