import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from railyard.llm import warc
from railyard.session import scratch_path


def pages():
    """Made-up pages: equal payloads, odd addresses, texts that look like records, and long ones."""
    pick = random.Random(5)
    long = "".join(pick.choices("abc é\r\n", k=50_000))
    rows = [(1, "http://a.example/1", long), (9, "http://a.example/9", long), (4, None, long), (None, "x y\r\nz", long)]
    rows += [(page, f"http://b.example/{page}", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * page) for page in range(10, 60)]
    rows += [(page, "http://c.example/", "q" * 999) for page in (70, 71)] + [(page, "", "r" * 1000) for page in (72, 73, 73)]
    return rows + [(80, "u", None), (81, "u", ""), (None, "v", "s" * 2000), (None, "v", "s" * 2000)]


def plain(rows):
    expected = []
    for page, _, html in rows:
        payload = (html or "").encode()
        same = [other for other, _, text in rows if text == html and other is not None] if len(payload) >= 1000 else []
        refers = max(same) if same and max(same) != page else None
        kind = "revisit" if refers is not None else "response"
        expected.append((page, len(payload), hashlib.sha1(payload).hexdigest(), kind, refers))
    return sorted(expected, key=str)


@pytest.mark.parametrize("broadcast", [100_000, 1])
def test_pages_come_back_from_their_archives(spark, monkeypatch, tmp_path, broadcast):
    monkeypatch.setattr(warc, "BROADCAST_PAYLOADS", broadcast)
    table = spark.createDataFrame(pages(), "page_id long, url string, html string").withColumn("digest", F.lit("own"))
    table.repartition(5).write.parquet(str(tmp_path / "pages.parquet"))
    found = warc.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((tuple(row) for row in found), key=str) == plain(pages())


def test_payloads_are_whole(spark):
    path = scratch_path(spark, "archives")
    table = spark.createDataFrame(pages(), "page_id long, url string, html string")
    warc.write_archives(table, path, segment_bytes=700, min_revisit_bytes=1 << 30)
    found = warc.read_archives(spark, path).select(F.col("headers")["page-id"], F.col("payload").cast("string")).collect()
    assert sorted((tuple(row) for row in found), key=str) == sorted(
        ((None if page is None else str(page), html or "") for page, _, html in pages()), key=str
    )


def test_no_pages_give_no_records(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0


def record(fields, block):
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_segments_of_foreign_archives(spark, tmp_path):
    """Made-up archives with a gzip member per record, segments out of order and over files, and broken records."""
    http = b"HTTP/1.0 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5;note=1\r\nhello\r\n6\r\n world\r\n0\r\nTrailer: x\r\n\r\n"
    message = {"Content-Type": "application/http"}

    def segment(name, number, block, total=None):
        own = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name}{number}", "WARC-Segment-Origin-ID": name}
        if number == 1:
            own = {"WARC-Type": "response", "WARC-Record-ID": name, **message}
        return record(own | {"warc-segment-number": number} | ({"WARC-Segment-Total-Length": total} if total else {}), block)

    files = [
        [record({"WARC-Type": "warcinfo", "WARC-Record-ID": "info"}, b"software: none"), segment("whole", 3, http[60:], len(http)), segment("gap", 1, http[:50])],
        [segment("whole", 2, http[50:60]), segment("gap", 3, http[60:], len(http)), segment("short", 2, http[60:], len(http))],
        [segment("whole", 1, http[:50]), segment("whole", 1, http[:50]), segment("short", 1, http[:50])],
        [record({"WARC-Type": "response", "WARC-Record-ID": "cut", **message}, http[:70])],
    ]
    for number, records in enumerate(files):
        (tmp_path / f"{number}.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    found = {row.headers["warc-record-id"]: row.payload and bytes(row.payload) for row in rows}
    assert found == {"info": b"software: none", "whole": b"hello world", "gap": None, "short": None, "cut": None}
    assert len(rows) == 5


@pytest.mark.parametrize("size", [1, 7, 1 << 20])
def test_chunked_framing_round_trip(size):
    payload = "0\r\n\r\n é".encode() * 9
    assert warc.unchunked(warc.chunked(payload, size)) == payload
    assert warc.unchunked(warc.chunked(payload, size)[:-6]) is None
    assert warc.unchunked(warc.chunked(b"")) == b""
