"""Round trip of pages through archives, read by this reader and by gzip."""

from __future__ import annotations

import glob
import gzip
import hashlib
import random

from callcost.config import scratch_path, unique_name
from callcost.llm import warc


def test_pages_come_back_from_the_archives(spark):
    rng = random.Random(1)
    same, big = "x" * 100, "".join(chr(rng.randrange(32, 1000)) for _ in range(300_000))
    htmls = [None, "", "short", "short", same, "é" * 50, same, "y" * 99, "y" * 99, big, same, "\r\n\r\n", big]
    pages = [(20 - i, None if i == 3 else f"http://a.example/{i}\r\n ü", h, "z") for i, h in enumerate(htmls)]
    path = scratch_path(spark, unique_name("test_archives"))
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"), path)
    found = warc.read_archives(spark, path).collect()
    payloads = {i: (h or "").encode() for i, _, h, _ in pages}
    assert len(found) == len(pages) and all(r.error is None for r in found)
    for r in found:
        payload = payloads[int(r.record_id)]
        first = min(i for i, p in payloads.items() if p == payload)
        revisit = len(payload) >= 100 and first != int(r.record_id)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", str(first)) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    files = [f for f in glob.glob(path.removeprefix("file:") + "/part-*")]
    assert sum(gzip.open(f).read().count(b"WARC/1.1\r\n") for f in files) == len(pages)


def test_records_over_16_megabytes_and_damaged_ones(tmp_path):
    big = b"ab" * (9 << 20)
    members = [warc.gzip_record(str(i), "http://a.example", "2024-01-01T00:00:00Z", p, None)
               for i, p in enumerate([b"one", big, b"three", b"four"])]
    broken = members[2][:40] + bytes([members[2][40] ^ 255]) + members[2][41:]
    archive = members[0] + members[1] + b"\0" + broken + members[3] + members[0][:50]
    rows = [{"error": e} if e else warc._parse(r, True) for _, r, e in warc._members(archive)]
    good = [r["payload"] for r in rows if not r.get("error")]
    assert good == [b"one", big, b"four"]
    assert sum(bool(r.get("error")) for r in rows) >= 2


def test_no_pages(spark):
    path = scratch_path(spark, unique_name("test_archives"))
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
