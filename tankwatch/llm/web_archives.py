"""Converts legacy web archives (ARC) to WARC, and reads WARC files.

An ARC file starts with a version block that names the layout of its record headers: version 1
has five fields, version 2 has ten. A record is one such line and then as many bytes as the line
declares. WARC wants more: an identifier, a type, an ISO time and digests. The converter derives
these from what the ARC record says, so converting a file again gives the same records.

A payload that was captured several times is kept once. Its other captures become ``revisit``
records, which refer to the kept one and hold the HTTP headers only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankwatch.llm.frames import keep_table

#: Record headers by the version that the file declares; in front, what both versions share.
_START = rb"(?P<url>.*) (?P<ip>\S+) (?P<date>\d{14}) (?P<type>.*)"
ARC_HEADERS = {
    b"1": re.compile(_START + rb" (?P<length>\d+)\s*"),
    b"2": re.compile(_START + rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<file>\S+) (?P<length>\d+)\s*"),
}

REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
END = b"\r\n\r\n"

#: Written archives hold about so many bytes, so that a task can hold one.
ARCHIVE_BYTES = 32_000_000

# Records go from Python to Spark in batches of about so many bytes.
BATCH_BYTES = 8_000_000

ARC_COLUMNS = (
    "record_id string, uri string, ip string, date string, head binary, payload binary,"
    " payload_digest string, payload_bytes long"
)
WARC_COLUMNS = (
    "record_id string, type string, uri string, date string, payload_digest string, refers_to string,"
    " head binary, payload_bytes long"
)


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's headers, with the blank line behind them, and its payload.

    A block that is no HTTP response is all payload.
    """
    blank = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[: blank.end()], block[blank.end() :]) if blank else (b"", block)


def arc_records(stream: BinaryIO) -> Iterator[tuple[int, re.Match, bytes]]:
    """The records of one ARC file: offset, parsed header line and block.

    Lines that are no header of the declared version are skipped. A file that ends within a
    record gives the records before it.
    """
    version = re.match(rb".* (\d+)\s*$", stream.readline())
    body = stream.read(int(version[1])) if version else b""
    header = ARC_HEADERS.get(body.split(b" ", 1)[0], ARC_HEADERS[b"1"])
    offset = stream.tell()
    while line := stream.readline():
        if found := header.fullmatch(line):
            block = stream.read(int(found["length"]))
            if len(block) == int(found["length"]):
                yield offset, found, block
        offset = stream.tell()


def warc_records(stream: BinaryIO) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """The records of one WARC file: header fields by lower-cased name, and block."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.partition(b":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get(b"content-length", 0)))


def _read_files(spark: SparkSession, path: str, rows: Callable[[str, BinaryIO], Iterator[dict]], columns: str) -> DataFrame:
    """Rows that ``rows`` makes of each file at ``path``, which may be compressed with gzip."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    names = [part.split()[0] for part in columns.split(",")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
        schema = pa.schema([(n, kinds[part.split()[1]]) for n, part in zip(names, columns.split(","), strict=True)])
        for batch in batches:
            for i in range(batch.num_rows):
                content = io.BytesIO(batch.column("content")[i].as_buffer())
                packed = content.getbuffer()[:2] == b"\x1f\x8b"
                held, size = [], 0
                for row in rows(batch.column("path")[i].as_py(), gzip.open(content) if packed else content):
                    held.append(row)
                    size += 500 + sum(len(v) for v in row.values() if isinstance(v, bytes))
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return files.mapInArrow(run, columns)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the ARC files at ``path``, with the identifiers and digests that WARC needs.

    ``head`` holds the HTTP headers. ``record_id`` is derived from the file's name and the
    record's place in it. Without ``payloads`` that column is NULL, which spares moving them.
    """

    def rows(name: str, stream: BinaryIO) -> Iterator[dict]:
        name = name.rpartition("/")[2]
        for offset, header, block in arc_records(stream):
            head, payload = split_http(block)
            yield {
                "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}>",
                "uri": header["url"].decode("utf-8", "replace"),
                "ip": header["ip"].decode("utf-8", "replace"),
                "date": header["date"].decode(),
                "head": head,
                "payload": payload if payloads else None,
                "payload_digest": digest(payload),
                "payload_bytes": len(payload),
            }

    return _read_files(spark, path, rows, ARC_COLUMNS)


def find_revisits(records: DataFrame, newest: Column, min_bytes: int = 0) -> DataFrame:
    """Of captures with equal payloads, all but the one with the greatest ``newest``.

    Returns ``record_id`` and ``refers_to``, the kept capture. ``records`` has ``record_id``,
    ``payload_digest`` and ``payload_bytes``; payloads under ``min_bytes`` are always kept. A NULL
    ``newest`` is lowest, and the greatest record_id wins among equals.
    """
    long_enough = records.filter(F.col("payload_bytes") >= min_bytes)
    order = F.max(F.struct(newest.alias("newest"), F.col("record_id"))).alias("kept")
    groups = long_enough.groupBy("payload_digest").agg(order, F.count(F.lit(1)).alias("n")).filter("n > 1")
    kept = groups.select("payload_digest", F.col("kept.record_id").alias("refers_to"))
    return long_enough.join(kept, "payload_digest").filter("record_id != refers_to").select("record_id", "refers_to")


def _fields(pairs: list[tuple[str, str | None]]) -> bytes:
    lines = [f"{name}: {value}" for name, value in pairs if value]
    return "\r\n".join(["WARC/1.0", *lines]).encode() + END


def warc_record(row: dict) -> bytes:
    """One WARC record, without the two line ends behind it."""
    revisit, http = bool(row["refers_to"]), bool(row["head"])
    block = row["head"] if revisit else row["head"] + row["payload"]
    d = row["date"]
    fields = [
        ("WARC-Type", "revisit" if revisit else "response" if http else "resource"),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Date", f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"),
        ("WARC-Target-URI", row["uri"]),
        ("WARC-IP-Address", row["ip"] if row["ip"] != "0.0.0.0" else None),
        ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("WARC-Refers-To", row["refers_to"]),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("Content-Type", "application/http; msgtype=response" if http else "application/octet-stream"),
        ("Content-Length", str(len(block))),
    ]
    return _fields(fields) + block


def warc_info(first_id: str) -> bytes:
    """The record that opens a file; its identifier follows from the next record's."""
    block = b"software: tankwatch\r\nformat: WARC File Format 1.0\r\n"
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"warcinfo#{first_id}")
    fields = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{name}>"), ("Content-Type", "application/warc-fields")]
    return _fields([*fields, ("Content-Length", str(len(block)))]) + block


def pack(parts: Iterable[bytes], start: Callable[[], bytes], between: bytes, size: int) -> Iterator[bytes]:
    """Join parts into archives of about ``size`` bytes; ``start`` makes what opens each."""
    held, total = [], 0
    for part in parts:
        held = held or [start()]
        held.append(part)
        total += len(part)
        if total >= size:
            yield between.join(held)
            held, total = [], 0
    if held:
        yield between.join(held)


def write_archives(archives: DataFrame, path: str, end: str) -> None:
    """Write each row of the binary column ``archive`` as a file of its own, and ``end`` behind it.

    Spark commits the files, so a task that is tried again leaves none twice. Each file is
    compressed as a whole with gzip.
    """
    raw = archives.select(F.col("archive").cast("string").alias("value"))
    writer = raw.write.option("lineSep", end).option("maxRecordsPerFile", 1).option("compression", "gzip")
    writer.text(path)


def convert_arc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    newest: Column | None = None,
    min_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Convert the ARC files at ``arc_path`` to WARC files in the new folder ``warc_path``.

    Of captures with equal payloads of ``min_bytes`` or more, the one with the greatest
    ``newest`` stays whole; this is an expression over the columns of ``read_arc``, by default
    the capture's date.
    """
    newest = F.col("date") if newest is None else newest
    captures = read_arc(spark, arc_path, payloads=False)
    captures = captures.select("record_id", "payload_digest", "payload_bytes", newest.alias("newest"))
    captures = keep_table(captures, "captures")
    # Few captures are revisits, so Spark can send their list to all tasks while it is small.
    revisits = keep_table(find_revisits(captures, F.col("newest"), min_bytes), "revisits")
    records = read_arc(spark, arc_path).join(revisits, "record_id", "left")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = []

        def parts() -> Iterator[bytes]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                    first[:] = [row["record_id"]]
                    yield warc_record(row)

        for archive in pack(parts(), lambda: warc_info(first[0]), END, archive_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], ["archive"])

    write_archives(records.mapInArrow(write, "archive binary"), warc_path, END.decode())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Captures in the WARC files at ``path``, without their payloads.

    A revisit holds no payload: its ``payload_bytes`` are NULL, and ``refers_to`` names the
    record that has it.
    """

    def rows(name: str, stream: BinaryIO) -> Iterator[dict]:
        for fields, block in warc_records(stream):
            text = {k.decode(): v.decode("utf-8", "replace") for k, v in fields.items()}
            if text.get("warc-type") not in ("response", "resource", "revisit"):
                continue
            head, payload = split_http(block)
            yield {
                "record_id": text.get("warc-record-id"),
                "type": text["warc-type"],
                "uri": text.get("warc-target-uri"),
                "date": text.get("warc-date"),
                "payload_digest": text.get("warc-payload-digest", "").removeprefix("sha1:"),
                "refers_to": text.get("warc-refers-to"),
                "head": head,
                "payload_bytes": None if text["warc-type"] == "revisit" else len(payload),
            }

    return _read_files(spark, path, rows, WARC_COLUMNS)


def with_referred(records: DataFrame, key: Column) -> DataFrame:
    """Complete the revisits of ``read_warc`` from the records that they refer to.

    Adds ``key`` and ``referred_key``, the referred record's key (NULL if there is none), and gives
    a revisit the ``payload_bytes`` of that record.
    """
    keyed = records.withColumn("key", key)
    whole = keyed.filter("type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("key").alias("referred_key"), F.col("payload_bytes").alias("bytes")
    )
    joined = keyed.join(whole, "refers_to", "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "bytes")).drop("bytes")
