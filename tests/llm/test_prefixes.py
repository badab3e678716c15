"""The prefix trie against one built from whole sequences in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from callcost.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def direct_trie(rows, base_of, head_of):
    stored = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [(r, t) for _, _, r, t in sorted(turns)] for c, turns in stored.items()}
    rebuilt = {c: stored.get(base_of(c), [])[:head_of(c)] + own[head_of(c):] for c, own in stored.items()}
    members = defaultdict(list)
    for conv in sorted(rebuilt):
        for depth in range(len(rebuilt[conv]) + 1):
            members[tuple(rebuilt[conv][:depth])].append(conv)
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * words(node)
    return sorted((
        (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in convs if len(rebuilt[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items()), key=repr)


def made_up_rows(seed):
    rng = random.Random(seed)
    rows = []
    for conv in [*range(0, 130), 400, 419]:
        for turn in range(rng.choice([1, 2, 3, 3, 5, 9])):
            role = rng.choice(["user", "assistant", None]) if turn else "user"
            rows.append((conv, None if turn == 0 and conv % 7 == 0 else turn, role, rng.choice(["hi  there", "", None, "a\tb c", "é"]), "x"))
    rng.shuffle(rows)
    return [r for r in rows if r[0] not in (20, 40)]


@pytest.mark.parametrize("block", [3, 4096])
def test_trie_equals_one_of_whole_sequences(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "BLOCK", block)
    rows = made_up_rows(13)
    rows += [(None, 0, "user", "nobody", "x"), rows[5], rows[5]]
    made = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA), base_id=prefixes.F.expr("conv_id - conv_id % 20"),
                                head=prefixes.F.expr("crc32(string(conv_id)) % 4"))
    expected = direct_trie(rows, lambda c: c - c % 20, lambda c: zlib.crc32(str(c).encode()) % 4)
    assert sorted(map(tuple, made.collect()), key=repr) == expected


def test_colliding_fingerprints_are_noticed_and_replaced(spark):
    # So small a prime makes different sequences collide under most bases.
    rows = [(c, t, "user", f"{c % 3} {t}", "x") for c in range(4) for t in range(2)]
    made = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA), prime=31)
    assert sorted(map(tuple, made.collect()), key=repr) == direct_trie(rows, lambda c: c, lambda c: 0)


def test_an_empty_table_has_no_nodes(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
