"""Ranked search against scores computed one document at a time."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from callcost.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def direct_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def direct_ranking(docs, items, k):
    counted = [(i, direct_terms(text)) for i, text in docs if direct_terms(text)]
    n_docs, all_terms = len(counted), sum(len(t) for _, t in counted)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(direct_terms(text))
    out = []
    for item, terms in queries.items():
        scored = []
        for doc, words in counted:
            m, score = 10 + 90 * len(words) * n_docs // all_terms, 0
            for term in terms & set(words):
                tf, df = words.count(term), sum(term in w for _, w in counted)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score:
                scored.append((-score, doc is None, doc))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(scored[:k], 1)]
    return out


def test_best_documents_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(12)
    # Made-up texts: few words, so many documents tie; repeated rows, null ids and texts among them.
    words = ["Aa", "aa", "b9", "é", "É", "c-d", "x_y", "the", "the", "the", "İ", "日本", "`q`"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 12)))) for i in range(300)]
    docs += docs[:20] + [(None, "b9 the"), (None, None), (900, None), (901, ""), (902, "... --"), (903, "the b9 " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 5)))) for i in range(50)]
    items += items[:5] + [(3, "b9 日本"), (None, "aa"), (60, None), (61, "absent")]
    monkeypatch.setattr(ranking, "SPLIT_BYTES", 64)
    schema = "{} long, text string, score string"
    made = ranking.search(
        spark.createDataFrame([(*d, "clash") for d in docs], schema.format("doc_id")).repartition(7),
        spark.createDataFrame([(*i, "clash") for i in items], schema.format("item_id")), k=10, block_terms=9)
    assert sorted(map(tuple, made.collect()), key=repr) == sorted(direct_ranking(docs, items, 10), key=repr)


def test_products_are_exact_beyond_what_float64_holds_at_once():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 10**6, (5, 3000)), rng.integers(0, 10**8, (3000, 4))
    direct = [[sum(int(x) * int(y) for x, y in zip(row, column)) for column in b.T] for row in a]
    assert max(map(max, direct)) > 2**53
    assert ranking.exact_product(a.astype(float), b.astype(float)).tolist() == direct


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.search(docs, items.limit(0)).count() == 0
    assert ranking.search(docs.limit(0), items).count() == 0
