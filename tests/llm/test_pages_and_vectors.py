import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from gustline.llm.url_lists import host_of, judge_captures
from gustline.llm.warc import DICTIONARY_MAGIC, read_archives, write_archives


def test_archives_round_trip(spark, scratch):
    # Invented pages; some repeat, and one URL tries to add a header.
    page = "<p>" + "made up " * 30
    html = [None, "", "x", "x", page, page, page + "é", *(f"{page}{i}" for i in range(300))]
    rows = [(i, f"http://a.example/{i}\r\nX: 1", h, "z") for i, h in enumerate(html)] + [(5, None, page, "z"), (None, None, page, "z")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    index = write_archives(pages, f"{scratch}/a")
    got = read_archives(index).collect()
    assert len(got) == len(rows)
    for r in got:
        text = page if r.page_id is None else html[r.page_id] or ""
        revisit = r.page_id == 5
        assert (r.payload_bytes, r.payload_digest) == (len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        assert (r.record_type, r.refers_to, r.html) == (("revisit", 4, None) if revisit else ("response", None, text))
    file = index.orderBy(F.desc("offset")).head()["file"]
    with open(file.removeprefix("file:"), "rb") as f:
        assert struct.unpack("<I", f.read(4))[0] == DICTIONARY_MAGIC
    assert read_archives(write_archives(pages.limit(0), f"{scratch}/b")).count() == 0


def nearest_by_force(rows: dict[int, list[float]], query: int, k: int) -> list[tuple[int, float]]:
    apart = sorted((float(np.sqrt(((np.array(v) - np.array(rows[query])) ** 2).sum())), i) for i, v in rows.items() if i != query)
    return [(i, d) for d, i in apart[:k]]


def test_hosts(spark):
    urls = {
        "http://A.Example.com:80/x?y#z": "a.example.com", "https://u:p@b.example./": "b.example", "nonsense": None,
        "http://": None, "http://[::1]/a": "[::1]", None: None,
    }
    frame = spark.createDataFrame([(u, h) for u, h in urls.items()], "url string, host string")
    assert all(r.got == r.host for r in frame.withColumn("got", host_of(F.col("url"))).collect())


def test_the_entry_in_force_decides(spark):
    entries = [
        ("example.com", "block", "2020-01-10"), ("example.com", "off", "2020-06-01"), ("good.example.com", "allow", "2020-02-01"),
        ("twice.org", "allow", "2020-01-01"), ("twice.org", "block", "2020-01-01"), (None, "block", "2020-01-01"), ("x.org", "block", None),
    ]
    captures = [
        ("http://a.example.com", "2020-01-09", True), ("http://a.example.com", "2020-01-10", False), ("http://a.example.com", "2020-05-31", False),
        ("http://a.example.com", "2020-06-01", True), ("http://good.example.com", "2020-01-15", False), ("http://good.example.com", "2020-03-01", True),
        ("http://twice.org", "2024-01-01", False), ("http://badexample.com", "2020-02-01", True), ("http://x.org", "2020-02-01", True),
        (None, "2020-02-01", True), ("http://a.example.com", None, True),
    ]
    entries = spark.createDataFrame(entries, "host string, verdict string, day string").withColumn("listed_at", F.to_timestamp("day"))
    seen = spark.createDataFrame([(i, *c) for i, c in enumerate(captures)] * 2, "page_id bigint, url string, day string, want boolean")
    got = judge_captures(seen.withColumn("fetched_at", F.to_timestamp("day")), entries).collect()
    assert sorted((r.page_id, r.keep) for r in got) == sorted((i, c[2]) for i, c in enumerate(captures) for _ in range(2))
    assert judge_captures(seen.limit(0).withColumn("fetched_at", F.to_timestamp("day")), entries).count() == 0
