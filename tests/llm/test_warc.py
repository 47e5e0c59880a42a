"""WARC archives: what is read back against the pages that went in."""

import gzip
import hashlib
import io
import os

import pytest

from graphmill.llm import warc

PAGES = "page_id bigint, url string, html string, file string"
LONG = "<p>é same payload</p>" * 9
ROWS = [(1, "http://a/x y\r\nInjected: 1", LONG, ""), (7, None, LONG, ""), (3, "u", LONG, ""), (4, "u", None, ""), (5, "u", "", ""),
        (6, "u", "tiny", ""), (8, "u", "tiny", ""), (9, "u", "a\r\n\r\nWARC/1.1\r\n" * 50, ""), (10, "u", "z" * 3_000_000, ""),
        (6, "u", "tiny", "")]


def expected(rows):
    out = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        first = min(p for p, _, h, _ in rows if h == html) if len(data) >= 100 else page_id
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(),
                    *(("response", None) if first == page_id else ("revisit", first))))
    return sorted(out, key=str)


@pytest.mark.parametrize("archive_bytes", [64 << 20, 1000])
def test_round_trip(spark, scratch_dir, monkeypatch, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    pages = spark.createDataFrame(ROWS, PAGES).repartition(2)
    assert sorted(map(tuple, warc.archive_pages(pages, scratch_dir + "/a").collect()), key=str) == expected(ROWS)


def test_each_record_is_a_member_that_the_index_finds(spark, scratch_dir):
    warc.archive_pages(spark.createDataFrame(ROWS, PAGES).coalesce(1), scratch_dir + "/a")
    folder = scratch_dir + "/a/seekable"
    (index,) = (x for x in os.listdir(folder) if x.endswith(".index"))
    data = open(f"{folder}/{index.removesuffix('.index')}", "rb").read()
    lines = [x.rstrip("\n").split("\t") for x in open(f"{folder}/{index}")]
    assert len(lines) == len(ROWS) and sum(int(n) for _, n, _, _ in lines) == len(data)
    for at, length, record_id, _ in lines:
        assert f"WARC-Record-ID: {record_id}\r\n".encode() in gzip.decompress(data[int(at):int(at) + int(length)])


def test_streams_of_one_or_many_members():
    records = [warc._record(i, "u", "x" * (i * 700_000), None, "0", "d") for i in range(4)]
    for data in (gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        assert [h + b + b"\r\n\r\n" for h, b in warc.stream_records(io.BytesIO(data))] == records
    with pytest.raises(ValueError):
        list(warc.stream_records(io.BytesIO(gzip.compress(records[3][:-9]))))


def test_empty_table(spark, scratch_dir):
    assert warc.archive_pages(spark.createDataFrame([], PAGES), scratch_dir + "/a").count() == 0
