"""WARC archives in seekable Zstandard bundles.

A bundle is one file of independent Zstandard frames, each with whole WARC records,
and a seek table in a last, skippable frame that ordinary decoders pass over. An
index maps each record to its bundle, frame and offset within the frame, so reading
one record decompresses one frame. A payload that equals an earlier one is written
once; later records revisit it by reference.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import map_rows
from tidemark.llm.shared import new_folder

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: Payloads below this size are always written in full.
LEAST_SHARED = 100

# The seekable format: a skippable frame with two sizes for each frame, then a footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = struct.Struct("<II")

INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload binary, payload_digest string, payload_bytes long"


def _id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(record_id: str | None) -> int | None:
    digits = (record_id or "").rpartition(":")[2].rstrip(">")
    return int(digits) if digits else None


def encode_record(page_id, url, payload: bytes, digest: str, refers_to, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit has headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _id(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~|^`{}\"<>\\")
    if revisit:
        fields["WARC-Refers-To"] = _id(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def decode_record(record: bytes) -> tuple:
    """The columns of ``RECORDS`` from one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    return (
        _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, _page(fields.get("WARC-Refers-To")),
        payload if kind == "response" else None, fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(_fields(http)["Content-Length"]),
    )


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The last frame of a bundle, from the compressed and full size of each frame."""
    body = b"".join(ENTRY.pack(*s) for s in sizes) + FOOTER.pack(len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


class Bundle:
    """Random access to the frames of one bundle."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self.uri, self.file = uri, system.open_input_file(path)
        end = self.file.size()
        count, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        table = self.file.read_at(count * ENTRY.size, end - FOOTER.size - count * ENTRY.size)
        self.frames, start = [], 0
        for size, full in ENTRY.iter_unpack(table):
            self.frames.append((start, size, full))
            start += size

    def frame(self, number: int) -> bytes:
        start, size, full = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(size, start), max_output_size=full)


def _write_bundles(folder: str, date: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Write records to bundles of bounded size and yield the index row of each.

    Every attempt of a task writes files of its own names, so a repeated task harms none.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    compressor = zstandard.ZstdCompressor(level=3)
    row = next(rows, None)
    while row is not None:
        name, sizes, written = f"{uuid.uuid4().hex}.warc.zst", [], 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            while row is not None and written < BUNDLE_BYTES:
                frame, length = [], 0
                while row is not None and length < FRAME_BYTES:
                    record = encode_record(*row, date)
                    yield row[0], f"{folder}/{name}", len(sizes), length, len(record)
                    frame.append(record)
                    length += len(record)
                    row = next(rows, None)
                data = compressor.compress(b"".join(frame))
                out.write(data)
                sizes.append((len(data), length))
                written += len(data)
            out.write(seek_table(sizes))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a WARC record for each page to bundles in ``folder`` and return their index.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. A null html is an
    empty payload and a null url leaves out the target. Of records with equal payloads of
    at least ``LEAST_SHARED`` bytes, that with the smallest ``page_id`` is a response and
    the others revisit it; rows that repeat that ``page_id`` are responses too. The index
    (``page_id, bundle, frame, offset, length``) is stored beside the bundles and names
    only bundles of tasks that succeeded. No pages give an empty index.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = F.octet_length("payload") >= LEAST_SHARED
    first = records.where(shared).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    records = records.join(first.where("copies > 1").drop("copies"), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = records.select("page_id", "url", "payload", "digest", "first_id", revisit.alias("revisit"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = map_rows(records, lambda rows: _write_bundles(folder, date, rows), INDEX)
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that index rows point to, with the columns of ``RECORDS``.

    The payload of a revisit is null; its digest and size are those of the full payload.
    Neighbouring rows of one frame decompress it once.
    """

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        bundle, number, frame = None, None, b""
        for uri, wanted, offset, length in rows:
            if bundle is None or bundle.uri != uri:
                bundle, number = Bundle(uri), None
            if number != wanted:
                number, frame = wanted, bundle.frame(wanted)
            yield decode_record(frame[offset : offset + length])

    return map_rows(index.select("bundle", "frame", "offset", "length"), read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back, and report each record's payload and references.

    Size and digest of a response are taken from the payload that was read back.
    """
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), new_folder(spark, "archives"))
    return read_records(index).select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to",
    )
