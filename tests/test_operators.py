"""Operators checked against brute-force versions on small made-up inputs."""

from __future__ import annotations

import json
import random

import builders as b
from pyspark.sql import functions as F

from callcost.functions import date_prefix, parse_instant
from callcost.operators import connected_components, preview
from callcost.plans.bookings import distinct_invitees_approx
from callcost.plans.spend import spend_file_quarantine
from callcost.plans.webhooks import webhook_quarantine


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, c in pairs:
        ra, rc = find(a), find(c)
        if ra != rc:
            parent[max(ra, rc)] = min(ra, rc)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    membership = [(n, f"k{rng.randrange(90)}") for n in nodes for _ in range(rng.randrange(0, 3))]
    by_key = {}
    for n, k in membership:
        by_key.setdefault(k, []).append(n)
    pairs = [(ns[0], other) for ns in by_key.values() for other in ns[1:]]
    expected = _union_find(nodes, pairs)
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(membership, "node string, key string"),
        "node", "key",
    ).collect()
    assert {r.node: (r.component, r.component_size) for r in got} == expected


def test_instants_need_a_zone_and_dates_need_a_valid_prefix(spark):
    texts = ["2024-03-01T23:30:00-05:00", "2024-03-01T15:00:00.000000Z", "2024-03-01", "TBD",
             "2024-02-30T10:00:00Z", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(F.unix_micros(parse_instant("s")).alias("t"), date_prefix("s").alias("d")).collect()
    assert [r.t for r in rows] == [1709353800000000, 1709305200000000, None, None, None, None, None]
    assert [r.d.isoformat() if r.d else None for r in rows] == [
        "2024-03-01", "2024-03-01", "2024-03-01", None, None, None, None]


def test_webhook_quarantine_reasons(spark):
    # Made up for the test: broken and odd webhook texts.
    texts = [("ok", json.dumps(b.booking(1))), ("blank", "  \n"), ("cut", '{"event": "invitee.created", "pay'),
             ("list", "[]"), ("nothing", "null"), ("words", "plain words"),
             ("noevent", '{"payload": {}}'), ("numevent", '{"event": 5}')]
    got = {r.file_path.rsplit("/", 1)[-1]: r.reason for r in webhook_quarantine(b.files(spark, texts)).collect()}
    assert got == {"blank.json": "empty", "cut.json": "not_json", "list.json": "not_object",
                   "nothing.json": "not_object", "words.json": "not_json", "noevent.json": "no_event",
                   "numevent.json": "no_event"}


def test_spend_file_quarantine_reasons(spark):
    # Made up for the test: spend files that yield no entries.
    bodies = [("ok.json", '[{"date": "2024-03-01", "channel": "x", "spend": 1}]'), ("blank.json", " "),
              ("html.json", "<html></html>"), ("empty.json", "[]"), ("scalar.json", '[1, {"date": "d"}]'),
              ("cut.json", '[{"date": "2024-03-01"')]
    got = {r.source_file: r.reason for r in spend_file_quarantine(b.raw_spend(spark, bodies)).collect()}
    assert got == {"blank.json": "empty", "html.json": "not_json", "empty.json": "empty_array",
                   "scalar.json": "bad_element", "cut.json": "not_json"}


def test_distinct_invitee_sketch_is_close_to_exact(spark, sf_small):
    from callcost.jobs.common import bookings

    flat = bookings(spark, sf_small)
    approx = {(r.booking_date, r.marketing_campaign): r.approx_invitees
              for r in distinct_invitees_approx(flat).collect()}
    exact_df = (flat.where(F.col("event_start_time").isNotNull())
                .groupBy(date_prefix("event_start_time").alias("d"), "marketing_campaign")
                .agg(F.countDistinct(F.lower(F.regexp_replace("invitee_email", r"^\s+|\s+$", ""))).alias("n")))
    exact = {(r.d, r.marketing_campaign): r.n for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (1 if n < 20 else 0.05 * n)


def test_lead_time_quantiles_are_within_one_percent_of_rank(spark, data_root):
    import math

    from callcost.jobs.common import bookings
    from callcost.plans.bookings import lead_time_quantiles_approx, with_lead_time

    flat = bookings(spark, f"{data_root}/sf0.01")
    got = {r.marketing_campaign: r for r in lead_time_quantiles_approx(flat).collect()}
    values = {}
    for r in with_lead_time(flat).where(F.col("lead_hours").isNotNull()).select("marketing_campaign", "lead_hours").collect():
        values.setdefault(r.marketing_campaign, []).append(r.lead_hours)
    assert got.keys() == values.keys()
    for channel, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[channel].n == n
        for q, value in ((0.5, got[channel].p50_lead_hours), (0.9, got[channel].p90_lead_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_a_long_chain_becomes_one_component_in_few_rounds(spark, monkeypatch):
    from callcost.operators import graph

    rounds = []
    step = graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda links: (rounds.append(1), step(links))[1])
    chain = [(i, i + 1) for i in range(300)]
    found = graph.linked_components(spark.createDataFrame(chain, "a long, b long"), "a", "b")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(301)}
    assert len(rounds) <= 12


def test_preview_shows_rows_of_the_table(spark):
    table = spark.createDataFrame([(i, f"n{i}") for i in range(9)], "id int, name string")
    shown = preview(table, 4).collect()
    assert len(shown) == len(set(shown)) == 4 and set(shown) <= set(table.collect())
    assert [tuple(r) for r in preview(table, 2, columns=["name"], order_by=["name"]).collect()] == [("n0",), ("n1",)]
    assert preview(table, 20).count() == 9
