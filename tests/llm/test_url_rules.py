"""URL rules against a plain comparison of every URL with every rule."""

from __future__ import annotations

import random
import re

from callcost.llm import url_rules


def direct_verdict(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
    fitting = [
        (len(h + p), len(h), h + p, verdict) for h, p, verdict in rules
        if h and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fitting, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_equal_a_plain_comparison(spark):
    rng = random.Random(11)
    labels, parts = ["net", "example", "a", "b", "NET", "xn--é", ""], ["", "/", "/en", "/en/", "/english/x", "/é/", "//"]
    # Made-up URLs and rules, odd ones among them.
    urls = [
        rng.choice(["http://", "https://u:p@", "", "x://y://"]) + ".".join(rng.choices(labels, k=rng.randrange(1, 6)))
        + rng.choice(parts) + rng.choice(parts) + rng.choice(["", "?q=/en/://", "#://net/"]) for _ in range(600)
    ] + [None, "", "://", "http://net/" + "en/" * 30_000, "http://" + "a." * 3000 + "net/en/"]
    rules = {(".".join(rng.choices(labels[:4], k=rng.randrange(1, 4))), rng.choice(parts)) for _ in range(25)}
    rules = [(*r, rng.choice(["allow", "block"])) for r in sorted(rules)]
    odd_rules = [("", "/", "block"), (None, "/", "block"), ("net", None, "block"), ("a", "/", None)]
    rows = [(i if i % 50 else None, url, "clash", "clash") for i, url in enumerate(urls)] * 2
    made = url_rules.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, rule string, host string"),
        spark.createDataFrame(rules + odd_rules, "host string, path string, verdict string"))
    expected = [(i, *direct_verdict(url, rules)) for i, url, *_ in rows]
    assert sorted(map(tuple, made.collect()), key=repr) == sorted(expected, key=repr)


def test_equal_rules_block_and_longer_hosts_win(spark):
    rules = [("net", "/", "allow"), ("net", "/", "block"), ("b.org", "/", "allow"), ("org", "/aa", "block")]
    rows = [(1, "http://x.net/"), (2, "http://b.org/aa")]
    made = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                                spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: (r.rule, r.verdict) for r in made.collect()} == {1: ("net/", "block"), 2: ("b.org/", "allow")}


def test_without_rules_or_rows(spark):
    pages, no_rules = spark.createDataFrame([(1, "http://a/b")], "page_id long, url string"), spark.createDataFrame(
        [], "host string, path string, verdict string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, no_rules).collect()] == [(1, "a", "/b", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), no_rules).count() == 0
