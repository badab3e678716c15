"""Contamination against a direct search for every window."""

from __future__ import annotations

import random
import re

from callcost.llm.contamination import contamination, without_contaminated


def direct(docs, items):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    out = {}
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(13, len(item))
            for a in range(len(item) - n + 1) if item else ():
                for b in range(len(doc) - n + 1):
                    if doc[b:b + n] == item[a:a + n]:
                        hit |= set(range(b, b + n))
                        found.add(str(item_id))
        out[doc_id] = (len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc))
    return out


def test_contamination_matches_a_direct_search(spark):
    rng = random.Random(4)
    words = ["the", "Of", "été", "Été", "ΟΔΟΣ", "x1", "and"] + [f"w{i}" for i in range(30)]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(rng.randrange(13, 40))) for i in range(8)]
    items += [(20, "Zeta"), (21, "zeta, OMEGA"), (22, "the of the"), (23, None), (24, ""), (25, "?!"),
              (26, items[0][1]), (0, items[0][1]), (0, text(15))]
    docs = [(0, None), (1, ""), (2, "zeta"), (3, "OMEGA zeta omega"), (4, "...")]
    for i in range(5, 40):
        parts = [text(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            item = rng.choice(items)[1] or ""
            parts += [item[rng.randrange(20):].upper() if rng.random() < .3 else item, text(rng.randrange(400))]
        docs.append((i, " ".join(parts)))
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, phrase string")
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(table, bench).collect()}
    expected = direct(docs, items)
    assert got == expected
    kept = without_contaminated(table, bench)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in expected.items() if not r[3]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [], False)]
    assert contamination(docs.limit(0), items).count() == 0
