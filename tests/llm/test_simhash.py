"""Fingerprints against a direct computation, and groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from callcost.llm import simhash


def direct_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(prints):
    """Smallest id reachable over pairs of at most four differing bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def test_every_pair_within_the_radius_shares_a_masked_value():
    rng = random.Random(5)
    masks = simhash.covering_masks(4)
    assert len(set(masks)) == 31 and all(28 <= m.bit_count() <= 36 for m in masks)
    for m in masks:
        hidden = ~m & (1 << 64) - 1
        assert all((hidden & ~s).bit_count() <= 17 for s in simhash.covering_masks(4, among=hidden))
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
        assert any(difference & m == 0 for m in masks)


def test_fingerprints_of_odd_texts(monkeypatch):
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 7)
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "One two", "ÉTÉ été x y z", "a b c d", "a " * 200]
    texts += [" ".join(rng.choice("ab cd Ef gh ij".split()) for _ in range(n)) for n in range(1, 40)]
    assert [simhash.text_fingerprint(t) for t in texts] == [direct_fingerprint(t) for t in texts]


def test_groups_match_all_pairs(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "  ", "lone"]
    for _ in range(8):
        base = [rng.choice(words) for _ in range(150)]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(150)] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {100 - i: direct_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in got} == prints
    expected = direct_groups(prints)
    assert {r.doc_id: r.component_id for r in got} == expected
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs).collect()}
    assert kept == set(expected.values())


def test_crowded_buckets_lose_no_link(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(150)}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    from callcost.config import scratch_root
    from callcost.operators import linked_components

    scratch_root(spark)
    found = linked_components(simhash.fingerprint_links(prints, bucket_limit=20), "a", "b").collect()
    got = {r.node: r.component for r in found}
    masked = {v: v & (1 << 64) - 1 for v in sorted(signed)}
    expected = direct_groups(masked)
    assert {v: got.get(v, v) for v in signed} == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.keep_one_per_group(docs).select(F.count("*")).first()[0] == 0
