"""Hand-worked booking and spend cases through the booking table and the gold reports."""

from __future__ import annotations

import datetime as dt
import json

import builders as b
from callcost.plans import gold
from callcost.plans.spend import campaign_spend_flat, distinct_daily_spend
from callcost.plans.webhooks import webhook_flat
from callcost.schemas import WEBHOOK_FLAT_COLUMNS
from callcost.sources import landed_files_as_raw


def _bookings(spark, files=None):
    files = files if files is not None else b.hand_worked_webhooks(spark)
    return webhook_flat(landed_files_as_raw(files, b.ROOT), b.event_types(spark))


def test_booking_table_keeps_redeliveries_and_drops_other_files(spark):
    flat = _bookings(spark)
    assert flat.columns == WEBHOOK_FLAT_COLUMNS
    names = sorted(r.source_file.rsplit("/", 1)[-1] for r in flat.collect())
    assert names == ["w1.json", "w2.json", "w3.json", "w4.json", "w8.json"]


def test_booking_fields_read_as_text(spark):
    rows = {r.source_file.rsplit("/", 1)[-1]: r for r in _bookings(spark).collect()}
    w1 = rows["w1.json"]
    assert w1.is_rescheduled == "false"
    assert w1.phone_number == "555-0101"
    assert w1.marketing_campaign == "facebook_paid_ads"
    assert w1.source_file == b.ROOT + "landing/webhooks/w1.json"
    assert w1.file_size_bytes is None and w1.s3_last_modified is None
    assert rows["w8.json"].phone_number is None
    assert rows["w4.json"].event_start_time is None


def test_first_answer_is_the_phone_even_after_a_bare_string(spark):
    doc = b.booking(1, answers=[{"answer": "a"}, "s"])
    flat = _bookings(spark, b.files(spark, [("x", json.dumps(doc))]))
    assert [r.phone_number for r in flat.collect()] == ["a"]


def test_repeated_key_takes_its_first_occurrence(spark):
    # Made up for the test: a document that repeats the "event" key.
    doc = json.dumps(b.booking(1))
    text = '{"event": "invitee.created", ' + doc[1:].replace('"event": "invitee.created"', '"event": "invitee.canceled"')
    flat = _bookings(spark, b.files(spark, [("dup", text)]))
    assert [r.webhook_event_type for r in flat.collect()] == ["invitee.created"]


def test_daily_calls_use_the_written_meeting_date(spark):
    daily = gold.daily_calls_by_source(_bookings(spark))
    rows = [(r.booking_date.isoformat(), r.source, r.bookings_count) for r in daily.collect()]
    assert rows == [
        ("2024-03-02", "youtube_paid_ads", 1),
        ("2024-03-01", "facebook_paid_ads", 2),
        ("2024-03-01", "tiktok_paid_ads", 1),
    ]


def test_unreadable_start_time_counts_under_a_null_date(spark):
    docs = [json.dumps(b.booking(1, start="soon")), json.dumps(b.booking(2, start="2024-13-40T00:00:00Z"))]
    daily = gold.daily_calls_by_source(_bookings(spark, b.files(spark, [("a", docs[0]), ("b", docs[1])])))
    assert [(r.booking_date, r.bookings_count) for r in daily.collect()] == [(None, 2)]


def test_spend_files_flatten_as_documented(spark):
    rows = campaign_spend_flat(b.hand_worked_spend(spark))
    assert rows.count() == 9
    assert distinct_daily_spend(rows).count() == 8
    quoted = [r for r in rows.collect() if r.source_file == "f5.json"]
    assert len(quoted) == 1 and quoted[0].daily_spend is None


def test_cost_per_booking_matches_the_worked_example(spark):
    report = gold.cost_per_booking_by_channel(_bookings(spark), campaign_spend_flat(b.hand_worked_spend(spark)))
    rows = [tuple(r) for r in report.collect()]
    assert rows[:2] == [("youtube_paid_ads", 1, 85.0, 85.0), ("facebook_paid_ads", 3, 150.0, 50.0)]
    assert sorted(rows[2:], key=lambda r: r[0]) == [
        ("search_paid_ads", None, 40.0, None),
        ("tiktok_paid_ads", 1, None, None),
    ]


def test_repeated_downloads_leave_the_cost_report_unchanged(spark):
    spend = b.hand_worked_spend(spark)
    later = b.raw_spend(spark, [(r.source_file, r.raw_json) for r in spend.collect()],
                        ts=dt.datetime(2024, 3, 9, 6, 0, 0))
    once = gold.cost_per_booking_by_channel(_bookings(spark), campaign_spend_flat(spend)).collect()
    twice = gold.cost_per_booking_by_channel(_bookings(spark), campaign_spend_flat(spend.unionByName(later))).collect()
    assert once == twice


def test_reports_do_not_depend_on_session_zone_or_ansi(spark):
    base = sorted(gold.daily_calls_by_source(_bookings(spark)).collect())
    tz, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        other = sorted(gold.daily_calls_by_source(_bookings(spark)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert base == other
