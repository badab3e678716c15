"""Line removal against a direct count of sites."""

from __future__ import annotations

import random

from callcost.llm.boilerplate import remove_shared_lines


def direct(docs, min_sites):
    sites, first = {}, {}
    for doc_id, text, source, _ in docs:
        for pos, line in enumerate((text or "").split("\n")):
            if line.strip():
                sites.setdefault(line.strip(), set()).add(source or "")
                first[line.strip()] = min(first.get(line.strip(), (doc_id, pos)), (doc_id, pos))
    out = {}
    for doc_id, text, _, _ in docs:
        lines = [] if text is None else text.split("\n")
        keep = [line for pos, line in enumerate(lines) if not line.strip() or len(sites[line.strip()]) < min_sites
                or first[line.strip()] == (doc_id, pos)]
        out[doc_id] = (None if text is None else "\n".join(keep), len(lines) - len(keep))
    return out


def test_lines_on_many_sites_go_except_for_the_first(spark):
    rng = random.Random(9)
    shared = {f"shared by {n}": n for n in (1, 3, 7, 8, 9, 10, 11, 12, 13, 25)}
    docs = [[i, [f"own {i}", ""], f"s{i % 30}" if i % 30 else None, i] for i in range(90)]
    for line, n in shared.items():
        for i in range(n):
            docs[i][1] += [line + " " * rng.randrange(3)] * rng.randrange(1, 3)
            docs[i + 30][1].insert(rng.randrange(2), line)
    docs = [(i, "\n".join(lines), site, n) for i, lines, site, n in docs]
    docs += [(200, None, "s1", 0), (201, "", "s2", 0), (202, "shared by 25", None, 0), (203, "\n\n", "s3", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, first long")
    got = remove_shared_lines(table, report=True)
    assert got.columns == ["doc_id", "text", "source", "first", "n_lines_removed"]
    assert {r.doc_id: (r.text, r.n_lines_removed) for r in got.collect()} == direct(docs, 10)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert remove_shared_lines(docs).count() == 0
