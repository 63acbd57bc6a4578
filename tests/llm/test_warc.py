"""Archives: every page comes back, and the merged index is in order."""

from __future__ import annotations

import hashlib
import random

from ledgerflow.llm import warc
from ledgerflow.llm.warc import capture_history, merge_runs


def test_round_trip(spark, tmp_path):
    rng = random.Random(7)
    long = ["<p>é " + "x" * 120, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5, "\r\n\r\n" * 40, "last one\n" * 30]
    pages = [(i, f"http://h{rng.randrange(4)}.example.org/{rng.randrange(9)}", rng.choice(long) + rng.choice(["", "", str(i)]))
             for i in range(200)]
    pages += [(300, None, None), (301, "no scheme\r\nX: y", ""), (None, "http://a.b/", long[0]), (None, None, "short"),
              (302, "http://a.b/", "short"), (303, "http://a.b/", "short"), (0, pages[0][1], pages[0][2])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    rows = capture_history(frame, str(tmp_path / "archives")).collect()
    first = {}
    for i, _, html in pages:
        if html and len(html.encode()) >= 100 and i is not None:
            first[html] = min(first.get(html, i), i)
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        again = html in first and first[html] != i
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                     first[html] if again else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    order = [(r.url_key, r.captured, r.page_id is None, r.page_id or 0) for r in rows]
    assert order == sorted(order)


def test_large_pages_and_many_captures_of_one_url(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "MERGED_ENTRIES", 20)
    pages = [(i, "http://a.b/", "x" * (warc.LARGE_PAGE - i % 2) + str(i)[:i % 3]) for i in range(6)]
    pages += [(i, "http://a.b/", f"page {i}") for i in range(6, 400)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    history = capture_history(frame, str(tmp_path / "archives"))
    rows = history.collect()
    assert [(r.page_id, r.payload_bytes) for r in rows] == [(i, len(html)) for i, _, html in pages]
    assert history.rdd.getNumPartitions() == 20
    large = [r.archive for r in rows if r.payload_bytes >= warc.LARGE_PAGE]
    assert len(set(large)) == len(large) > 0


def test_merge_runs():
    rng = random.Random(8)
    for k in range(7):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(9))) for _ in range(k)]
        assert list(merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert capture_history(none, str(tmp_path / "none")).count() == 0
