"""Web archives: what is written comes back, however the files are cut into ranges."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from offerlens.llm.warc import archive_pages, archived_pages, gzip_record, parse_record, read_archive, records_between
from tests.llm.conftest import prose

DATE = "2024-01-01T00:00:00Z"


def some_records() -> list[bytes]:
    """Compressed records, one of them with bytes that look like the start of a gzip file and of a record."""
    noise = random.Random(1).randbytes(40_000)
    fake = b"\x1f\x8b\x08" + noise[:200] + b"\x1f\x8b\x08\x00" + gzip.compress(b"no record") * 20
    payloads = [b"", b"<html>", prose(1, 3000).encode(), noise, fake, "é\r\n\r\nü".encode()]
    return [gzip_record(f"urn:x:{i}", "response", None, None, p, DATE) for i, p in enumerate(payloads)]


def test_each_record_belongs_to_one_range():
    records = some_records()
    data = b"padding" + b"".join(records)
    starts = [7 + sum(map(len, records[:i])) for i in range(len(records))]
    for size in (1, 2, 777, 50_000, len(data)):
        step = [(at, min(at + size, len(data))) for at in range(0, len(data), size)]
        if size < 3:  # every cut next to a record
            step = [(a, b) for a, b in step if any(abs(a - s) < 4 for s in starts)]
        found = [r for a, b in step for r in records_between(pa.BufferReader(data), a, b)]
        assert [at for at, _ in found] == starts
        assert [content for _, content in found] == [gzip.decompress(r) for r in records]


def test_damaged_records_are_reported():
    record = some_records()[2]
    for data in (record[:-20], record[:500] + b"\0" * 50 + record[550:]):
        with pytest.raises(ValueError, match="WARC record at byte 0"):
            list(records_between(pa.BufferReader(data), 0, len(data)))


def test_records_of_other_kinds():
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    assert parse_record(info) == {"record_id": "urn:x:1", "record_type": "warcinfo", "url": None, "refers_to": None,
                                  "payload_bytes": 4, "payload_digest": hashlib.sha1(b"a: b").hexdigest(), "payload": b"a: b"}


def test_pages_round_trip(spark, tmp_path):
    long, other = prose(1, 400), prose(2, 400) + " é"
    pages = [(1, "http://a/1", long), (2, "http://a/2", long), (7, None, long), (3, "http://a b/\n3", other), (4, "", None),
             (5, "http://a/5", ""), (6, "http://a/6", "short"), (8, "http://a/8", "short"), (9, "http://a/9", other),
             (9, "http://a/9", other), (None, "http://a/0", other), (None, None, "alone" * 300)]
    table = spark.createDataFrame([(*p, "x", "y") for p in pages],
                                  "page_id long, url string, html string, digest string, payload string").repartition(3)
    path = f"file://{tmp_path}/pages"
    archive_pages(table, path)
    largest = {long: 7, other: 9}
    expected = Counter()
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = html in largest and page_id != largest[html]
        expected[page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                 largest[html] if revisit else None] += 1
    assert Counter(map(tuple, archived_pages(spark, path).collect())) == expected

    records = read_archive(spark, path, range_bytes=300).collect()
    bodies = {r.record_id: r.payload for r in records if r.record_type == "response"}
    restored = Counter((r.record_id, bytes(bodies[r.refers_to or r.record_id])) for r in records)
    assert restored == Counter((f"urn:x-page:{'' if i is None else i}", (h or "").encode()) for i, _, h in pages
                               if i is not None) + Counter({("urn:x-page:", other.encode()): 1, ("urn:x-page:", ("alone" * 300).encode()): 1})
    assert [f.name for f in (tmp_path / "pages").iterdir() if not f.name.endswith((".warc.gz", ".crc"))] == []


def test_no_pages(spark, tmp_path):
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/none")
    assert archived_pages(spark, f"file://{tmp_path}/none").collect() == []
