"""WARC archives: round trips, repeated payloads, and captures in order."""

import base64
import gzip
import hashlib
import random

import pytest

from pitlane.llm import warc
from pitlane.operators.tables import new_run_dir

#: Made-up pages: null, empty and repeated payloads, text that looks like a record, odd URLs, repeated rows.
PAGES = [
    (5, "http://b.example.org/x?q=1", "<p>same</p>"), (2, "http://a.example.org/", "<p>same</p>"), (9, None, "<p>same</p>"),
    (1, "http://a.example.org/", None), (3, "http://[broken", ""), (4, "http://a.example.org/ä b\r\nX: 1", "é" * 70_000),
    (7, "HTTP://A.Example.org", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (7, "HTTP://A.Example.org", "two rows of one id"),
    (None, "http://c.example.org", "<p>same</p>"), (None, "http://c.example.org", "alone"), (None, "http://c.example.org", "alone"),
]


def archive(spark, rows, **options):
    path = new_run_dir(spark, "test-archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'clash' as refers_to", "'clash' as digest")
    warc.write_archives(pages, path, **options)
    return warc.read_captures(spark, path), path


def expected(rows, least=0):
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    out = []
    for page_id, _, html in rows:
        payload, original = (html or "").encode(), first.get(html or "")
        revisits = original is not None and len(payload) >= least and (page_id is None or page_id > original)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((None if page_id is None else str(page_id), len(payload), digest, "revisit" if revisits else "response",
                    str(original) if revisits else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [0, 12])
def test_archives_read_back(spark, least):
    captures, _ = archive(spark, PAGES, revisit_bytes=least)
    rows = captures.collect()
    found = sorted(((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=str)
    assert found == expected(PAGES, least) and all(r.intact for r in rows)
    assert archive(spark, PAGES[:0])[0].count() == 0


def test_common_and_rare_payloads_refer_to_the_smallest_id(spark):
    rng = random.Random(3)
    rows = [(i, "http://example.org", "common" if rng.random() < 0.4 else f"rare {rng.randrange(2000)}") for i in range(4000)]
    rng.shuffle(rows)
    captures, _ = archive(spark, rows, file_bytes=2000)
    found = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in captures.collect()]
    assert sorted(found, key=str) == expected(rows)
    assert captures.select("file").distinct().count() > 8


def test_each_record_is_a_stream_of_its_own(spark):
    captures, _ = archive(spark, PAGES)
    row = captures.where("record_id = '5'").first()
    data = spark.read.format("binaryFile").load(row.file).first().content
    start, content = next(iter(warc.streams(bytes(data[row.offset:]))))
    assert start == 0 and b"<urn:page:5>" in content and gzip.decompress(bytes(data)).count(b"WARC-Record-ID") >= 1


def test_plain_and_wholly_compressed_archives(spark, tmp_path):
    date = warc.datetime(2024, 1, 2, 3, 4, 5)
    plain = b"".join(warc.record(str(i), f"http://example.org/{i}", date, None, b"x" * i) for i in range(3))
    (tmp_path / "a.warc").write_bytes(plain)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(plain))
    rows = warc.read_captures(spark, str(tmp_path)).collect()
    assert sorted((r.record_id, r.payload_bytes, r.date.isoformat()[:19]) for r in rows) == [
        (str(i), i, "2024-01-02T03:04:05") for i in range(3) for _ in "ab"]
    with pytest.raises(ValueError, match="breaks off"):
        list(warc.records(gzip.compress(plain)[:-9]))


def test_a_changed_payload_is_noticed():
    data = warc.record("1", None, warc.datetime(2024, 1, 1), None, b"payload").replace(b"payload\r", b"pAyload\r")
    [(_, fields, block)] = warc.records(data)
    assert not warc.capture(fields, block)["intact"]


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_like_sorting(k):
    rng = random.Random(k)
    runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(20))) for _ in range(k)]
    assert list(warc.merged(runs)) == sorted(sum(runs, []))


def test_index_is_in_order_across_ranges(spark):
    rows = [(i, "http://hot.example.org/" if i % 3 else f"http://{i % 7}.example.org/{i}", str(i)) for i in range(900)]
    captures, _ = archive(spark, rows, file_bytes=500)
    index = warc.capture_index(captures, range_rows=100).orderBy("part", "place").collect()
    keys = [(r.url_key, r.date) for r in index]
    assert keys == sorted(keys) and len(keys) == 900
    sizes = [sum(r.part == p for r in index) for p in {r.part for r in index}]
    assert len(sizes) == 9 and max(sizes) < 300
    assert warc.capture_index(captures.limit(0)).count() == 0
