"""WARC bundles: round trip, references, and random access. The pages are made up for the test."""

from __future__ import annotations

import hashlib

import zstandard
from pyspark.sql import functions as F

from tidemark.llm import warc
from tidemark.llm.shared import new_folder

LONG = "<p>é" + "x" * 200


def pages(spark):
    rows = [
        (5, "http://a.example/\r\nX: 1", LONG, "x"), (3, "http://b.example/", LONG, "x"), (9, None, LONG, "x"), (7, "u", None, "x"),
        (1, "u", "short", "x"), (2, "u", "short", "x"), (4, "u", "y" * 100, "x"), (4, "u", "y" * 100, "x"), (6, "u", "a\r\n\r\nb" * 300_000, "x"),
        (None, "u", "z" * 300, "x"), (None, "u", LONG, "x"),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def test_round_trip(spark):
    index = warc.write_archives(pages(spark), new_folder(spark, "test-archives"))
    got = warc.read_records(index).collect()
    by_id = {r.page_id: r for r in got}
    assert len(got) == index.count() == 11
    expected = hashlib.sha256(LONG.encode()).hexdigest()
    assert (by_id[3].record_type, by_id[3].payload.decode(), by_id[3].refers_to) == ("response", LONG, None)
    for i in (5, 9):
        assert (by_id[i].record_type, by_id[i].refers_to, by_id[i].payload_digest) == ("revisit", 3, expected)
        assert (by_id[i].payload, by_id[i].payload_bytes) == (None, len(LONG.encode()))
    assert by_id[7].payload == b"" and by_id[9].url is None and "\r" not in by_id[5].url
    assert {by_id[i].record_type for i in (1, 2, 4, 6, 7)} == {"response"}
    assert by_id[6].payload == b"a\r\n\r\nb" * 300_000
    assert sorted(r.record_type for r in got if r.page_id is None) == ["response", "revisit"]


def test_bundles_are_plain_zstandard_with_a_seek_table(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 600)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 2000)
    folder = new_folder(spark, "test-archives")
    rows = iter([(i, "u", str(i).encode() * 100, "0" * 64, None, False) for i in range(40)])
    index = list(warc._write_bundles(folder, "2025-01-01T00:00:00Z", rows))
    assert len({r[1] for r in index}) > 1
    for page_id, uri, frame, offset, length in index:
        record = warc.Bundle(uri).frame(frame)[offset : offset + length]
        assert warc.decode_record(record)[4] == str(page_id).encode() * 100
    uri = index[0][1]
    file = warc.Bundle(uri).file
    file.seek(0)
    with zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True) as reader:
        assert reader.read().count(b"WARC/1.1\r\n") == sum(r[1] == uri for r in index)


def test_no_pages(spark):
    index = warc.write_archives(pages(spark).where(F.lit(False)), new_folder(spark, "test-archives"))
    assert warc.read_records(index).count() == 0
