"""Attribution, funnel, campaigns, answers, retries and reconciliation against rows worked out by hand (all made up)."""

from __future__ import annotations

import datetime as dt
import json

import builders as b

from callcost.plans import ingest, people
from callcost.plans.gold import cost_per_booking_by_utm_campaign
from callcost.plans.reconciliation import layer_reconciliation
from callcost.plans.spend import campaign_entries
from callcost.plans.webhooks import booking_answers, webhook_flat
from callcost.schemas import SPEND_OBJECTS
from callcost.sources import landed_files_as_raw


def created(n, channel_type, at, **more):
    return json.dumps(b.booking(n, channel_type=channel_type, created=at, **more))


def test_credit_goes_to_first_last_and_all_touches(spark):
    # Person 1 books click, view, click; person 2 view at a tie with signup, then click without a readable time.
    texts = [
        ("a2", created(2, "view", "2024-02-02T00:00:00Z")), ("a1", created(1, "click", "2024-02-01T00:00:00Z")),
        ("a3", created(3, "click", "2024-02-03T00:00:00Z")), ("a3again", created(3, "click", "2024-02-03T00:00:00Z")),
        ("b6", created(6, "click", "soon")), ("b5", created(5, "signup", "2024-02-05T00:00:00Z")),
        ("b4", created(4, "view", "2024-02-05T01:00:00+01:00")), ("c7", created(7, "view", "2024-01-01T00:00:00Z")),
        ("none", json.dumps(b.booking(8) | {"payload": b.booking(8)["payload"] | {"uri": None}})),
    ]
    raw = landed_files_as_raw(b.files(spark, texts), b.ROOT, landed_at_col="modified_at")
    bookings = webhook_flat(raw, b.event_types(spark), carry=["landed_at"])
    uri = "https://example.test/invitees/"
    clusters = spark.createDataFrame(
        [(f"{uri}{n}", p) for p, ns in {"p1": (1, 2, 3), "p2": (4, 5, 6), "p3": (7,)}.items() for n in ns], "invitee_uri string, cluster_id string")
    rows = {r.marketing_channel: (r.persons, r.first_touch, r.last_touch, round(r.linear_credit, 9))
            for r in people.touch_attribution_by_channel(bookings, clusters).collect()}
    assert rows == {
        "facebook_paid_ads": (2, 1, 2, 1.0), "youtube_paid_ads": (3, 2, 1, round(1 / 3 + 1 / 3 + 1, 9)),
        "tiktok_paid_ads": (1, 0, 0, round(1 / 3, 9))}


def test_funnel_counts_each_invitee_once_a_stage(spark):
    moved = b.booking(1, event="invitee.canceled", channel_type="organic")
    moved["payload"]["rescheduled"] = True
    texts = [
        ("one", created(1, "click", "2024-02-01T00:00:00Z")), ("again", created(1, "click", "2024-02-01T00:00:00Z")),
        ("gone", json.dumps(moved)), ("gone again", json.dumps(moved)),
        ("two", created(2, "click", "x", start="2024-03-03T23:00:00Z")), ("three", created(3, "click", "x", start="TBD")),
        ("unpaid", created(4, "organic", "x")), ("cut", created(5, "click", "x")[:90]),
    ]
    absent = [("n1", json.dumps(b.booking(2, event="invitee_no_show.created"))), ("n2", json.dumps(b.booking(2, event="invitee_no_show.created"))),
              ("n3", json.dumps(b.booking(3, event="invitee.created"))), ("n4", json.dumps(b.booking(99, event="invitee_no_show.created")))]
    rows = people.booking_funnel_by_channel(b.files(spark, texts), b.event_types(spark), b.files(spark, absent)).collect()
    fb = "facebook_paid_ads"
    assert sorted(map(tuple, rows), key=repr) == sorted([
        (dt.date(2024, 2, 26), fb, 2, 1, 1, 1), (None, fb, 1, 0, 0, 0)], key=repr)


def test_retries_pair_the_first_failure_with_the_first_later_success(spark):
    base = "https://spend.example.test/acct-1/"
    names = ["spend_data_2024-03-01.json", "other.json", "never.json", "spend_data_2024-13-01.json"]
    body = json.dumps({"files": [{"name": n} for n in [*names, names[0]]]})
    runs = [(i, 1, base + "file_index.json", dt.datetime(2024, 3, day, 6), 200, body) for i, day in enumerate([2, 3, 4, 5])]
    index = spark.createDataFrame(
        runs, "fetch_id bigint, account_id bigint, index_url string, fetched_at timestamp, http_status int, body string")
    there = {names[0]: dt.datetime(2024, 3, 3, 18), names[1]: dt.datetime(2024, 3, 1), names[3]: dt.datetime(2024, 3, 3, 6)}
    objects = spark.createDataFrame([(base + n, 1, n, "[]", 2, at) for n, at in there.items()], SPEND_OBJECTS)
    rows = {r.url.removeprefix(base): tuple(r)[1:] for r in ingest.spend_fetch_retry_report(index, objects).collect()}
    assert rows == {
        names[0]: (dt.datetime(2024, 3, 2, 6), dt.datetime(2024, 3, 4, 6), 2, 48.0, 3),
        names[3]: (dt.datetime(2024, 3, 2, 6), dt.datetime(2024, 3, 3, 6), 1, 24.0, None)}


def test_every_raw_file_has_one_fate(spark):
    day, spend_day = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    undated = b.raw_spend(spark, [("late.json", json.dumps([b.entry(1, "x", 1.0)]))]).withColumn(
        "download_timestamp", b.F.lit(None).cast("timestamp"))
    rows = layer_reconciliation(
        b.hand_worked_webhooks(spark), b.event_types(spark), b.hand_worked_spend(spark).unionByName(undated)).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        ("webhook", day, "loaded", 5, 5), ("webhook", day, "other_event", 1, 0), ("webhook", day, "unmapped_type", 1, 0),
        ("webhook", day, "not_json", 1, 0), ("spend", spend_day, "loaded", 4, 9), ("spend", spend_day, "empty_array", 1, 0),
        ("spend", spend_day, "not_json", 1, 0), ("spend", None, "not_loaded", 1, 0)], key=repr)


def test_campaigns_meet_by_tag_whatever_its_case(spark):
    bookings = spark.createDataFrame([(" Spring ",), ("spring",), ("only%20booked",), ("",), (None,)], "utm_campaign string")
    bodies = [json.dumps([{"utm_campaign": "SPRING", "spend": 10.0}, {"utm_campaign": "spring", "spend": 10.0}, {"spend": 5.0}]),
              json.dumps({"utm_campaign": "only spent", "spend": -2.5}), json.dumps([{"utm_campaign": "unpriced", "spend": "3"}]), "<html>"]
    spend = campaign_entries(spark.createDataFrame([(t,) for t in bodies], "body string"))
    assert sorted(map(tuple, cost_per_booking_by_utm_campaign(bookings, spend).collect())) == [
        ("only spent", None, -2.5, None), ("only%20booked", 1, None, None), ("spring", 2, 20.0, 10.0), ("unpriced", None, None, None)]


def test_every_answer_is_a_row(spark):
    answers = [{"question": "Phone?", "answer": "555\n01", "position": 7}, "bare", None, {"question": "Phone?", "answer": "555\n01"}, {"answer": 3}]
    twice = created(2, "click", "x", answers=[{"answer": "a"}])[:-1] + ', "event": "invitee.created"}'
    texts = [("a", created(1, "click", "x", answers=answers)), ("twice", twice), ("none", created(3, "click", "x", answers=[])),
             ("object", created(4, "click", "x", answers={"answer": "a"})), ("unpaid", created(5, "organic", "x"))]
    raw = landed_files_as_raw(b.files(spark, texts), "")
    rows = booking_answers(raw, b.event_types(spark), carry=["source_file"]).collect()
    found = [(r.source_file.rsplit("/", 1)[1], r.position, r.question, r.answer) for r in rows]
    assert sorted(found, key=repr) == [
        ("a.json", 0, "Phone?", "555\n01"), ("a.json", 1, None, None), ("a.json", 2, None, None), ("a.json", 3, "Phone?", "555\n01"),
        ("a.json", 4, None, "3"), ("twice.json", 0, None, "a")]
