"""Removal of repeated passages against a direct search."""

from __future__ import annotations

import random
from pathlib import Path

from callcost.llm import repeats
from callcost.llm.repeats import without_repeats


def direct(docs, length=50):
    first, out = {}, {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            w = data[p:p + length]
            first[w] = min(first.get(w, doc_id), doc_id)
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < doc_id:
                gone[p:p + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), spans, bytes(c for c, g in zip(data, gone) if not g))
    return out


def test_repeats_match_a_direct_search(spark):
    rng = random.Random(3)
    words = ["the ", "été ", "of ", "a", "\n", "onre ", "x"]
    passages = ["".join(rng.choice(words) for _ in range(rng.randrange(8, 60))) for _ in range(12)]
    docs = [(0, None), (1, ""), (2, "short"), (900, "a" * 300), (901, "a" * 49), (902, "b" + "a" * 50), (903, "a" * 300)]
    for i in range(3, 90):
        parts = [rng.choice(passages) if rng.random() < .4 else "".join(rng.choice(words) for _ in range(20))
                 for _ in range(rng.randrange(1, 9))]
        docs.append((i * 7 % 89 + 3, "".join(parts)))
    docs = list(dict(docs).items())
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, block int").repartition(3)
    for batches in (1, 4):
        got = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in without_repeats(table, batches=batches, buckets=5).collect()}
        assert got == direct(docs)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_buckets_grow_with_the_text(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"{i % 50:04d} " * 40) for i in range(100)], "doc_id long, text string")
    whole = {(r.doc_id, bytes(r.kept)) for r in repeats.without_repeats(docs).select("doc_id", "kept").collect()}
    used = []
    index = repeats.RepeatIndex
    monkeypatch.setattr(repeats, "RepeatIndex", lambda *args: used.append(args[-1]) or index(*args))
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 200)
    assert {(r.doc_id, bytes(r.kept)) for r in repeats.without_repeats(docs).select("doc_id", "kept").collect()} == whole
    assert used == [100]


def test_the_index_is_small_beside_its_texts(spark, tmp_path):
    rng = random.Random(5)
    texts = [bytes(rng.choices(range(32, 127), k=400_000)).decode() for _ in range(4)]
    index = repeats.RepeatIndex(spark, f"file://{tmp_path}", buckets=8)
    index.add(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    stored = sum(p.stat().st_size for _, level in index.levels for p in Path(level.removeprefix("file://")).glob("*.parquet"))
    assert stored < sum(map(len, texts)) / 4
