"""Small hand-built inputs. All documents, names and addresses here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from callcost.schemas import RAW_CAMPAIGN_DATA

TYPES = "https://example.test/event_types/"
ROOT = "file:/landing/"

WEBHOOK_FILES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("raw_json", StringType()),
        StructField("file_size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)
EVENT_TYPES = StructType(
    [
        StructField("event_type_uri", StringType()),
        StructField("event_type_name", StringType()),
        StructField("marketing_channel", StringType()),
        StructField("duration_minutes", IntegerType()),
        StructField("active", BooleanType()),
    ]
)


def event_types(spark: SparkSession) -> DataFrame:
    rows = [
        (TYPES + "click", "Click call", "facebook_paid_ads", 30, True),
        (TYPES + "view", "View call", "youtube_paid_ads", 30, True),
        (TYPES + "signup", "Signup call", "tiktok_paid_ads", 30, True),
        (TYPES + "organic", "Organic", None, 15, True),
    ]
    return spark.createDataFrame(rows, EVENT_TYPES)


def booking(n: int, event: str = "invitee.created", channel_type: str | None = "click",
            start: str | None = "2024-03-01T15:00:00.000000Z", answers=None, uri: str | None = None,
            created: str = "2024-02-28T09:00:00.000000Z", email: str | None = None) -> dict:
    scheduled = {
        "uri": f"https://example.test/meetings/{n}",
        "name": "Intro call",
        "end_time": "2024-03-01T15:30:00.000000Z",
        "status": "active",
    }
    if channel_type is not None:
        scheduled["event_type"] = TYPES + channel_type
    if start is not None:
        scheduled["start_time"] = start
    return {
        "created_at": created,
        "created_by": "https://example.test/users/1",
        "event": event,
        "payload": {
            "email": email if email is not None else f"user{n}@example.test",
            "first_name": f"First{n}",
            "last_name": f"Last{n}",
            "name": f"First{n} Last{n}",
            "status": "active",
            "timezone": "UTC",
            "rescheduled": False,
            "uri": uri or f"https://example.test/invitees/{n}",
            "cancel_url": f"https://example.test/cancel/{n}",
            "reschedule_url": f"https://example.test/reschedule/{n}",
            "questions_and_answers": [{"answer": f"555-010{n}"}] if answers is None else answers,
            "tracking": {"utm_campaign": f"campaign-{n}", "utm_source": "click", "utm_medium": "paid",
                         "utm_content": f"ad-{n}", "utm_term": None},
            "scheduled_event": scheduled,
        },
    }


def files(spark: SparkSession, texts: list[tuple[str, str]], start: dt.datetime | None = None) -> DataFrame:
    """Landed files from (name, text) pairs, one minute apart."""
    t0 = start or dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = [
        (f"landing/webhooks/{name}.json", text, len(text.encode("utf-8")), t0 + dt.timedelta(minutes=i))
        for i, (name, text) in enumerate(texts)
    ]
    return spark.createDataFrame(rows, WEBHOOK_FILES)


def hand_worked_webhooks(spark: SparkSession) -> DataFrame:
    """w1-w8: redelivery, session zone, missing start, cancellation, unmapped type, truncated
    text (made up for the test) and an offset start time."""
    w1 = json.dumps(booking(1), indent=2)
    w3 = booking(3, channel_type="view", start="2024-03-02T01:30:00.000000Z")
    w4 = booking(4, start=None)
    w5 = booking(3, event="invitee.canceled", channel_type="view", start="2024-03-02T01:30:00.000000Z")
    w6 = booking(6, channel_type="purchase")
    w8 = booking(8, channel_type="signup", start="2024-03-01T23:30:00-05:00", answers=[])
    texts = [
        ("w1", w1),
        ("w2", w1),
        ("w3", json.dumps(w3)),
        ("w4", json.dumps(w4)),
        ("w5", json.dumps(w5)),
        ("w6", json.dumps(w6)),
        ("w7", json.dumps(booking(7))[:120]),
        ("w8", json.dumps(w8)),
    ]
    return files(spark, texts)


def raw_spend(spark: SparkSession, bodies: list[tuple[str, str]], ts: dt.datetime | None = None) -> DataFrame:
    """Raw spend downloads from (file name, text) pairs, all of one run."""
    t = ts or dt.datetime(2024, 3, 4, 6, 0, 0)
    rows = [
        (body, name, f"https://spend.example.test/acct-1/{name}", len(body), t, False)
        for name, body in bodies
    ]
    return spark.createDataFrame(rows, RAW_CAMPAIGN_DATA)


def entry(day: int, channel: str | None, spend) -> dict:
    return {"date": f"2024-03-{day:02d}", "channel": channel, "spend": spend}


def hand_worked_spend(spark: SparkSession) -> DataFrame:
    """f1-f6: repeat, restatement, NULL channel, empty array, not JSON, quoted amount, bare object."""
    fb, yt, se = "facebook_paid_ads", "youtube_paid_ads", "search_paid_ads"
    bodies = [
        ("f1.json", json.dumps([entry(1, fb, 100.0), entry(1, yt, 40.0)])),
        ("f2.json", json.dumps([entry(1, fb, 100.0), entry(2, fb, 50.0), entry(1, yt, 45.0),
                                entry(2, se, 30.0), entry(2, None, 9.0)])),
        ("f3.json", "[]"),
        ("f4.json", "<html>not json</html>"),
        ("f5.json", json.dumps([entry(2, yt, "12.5")])),
        ("f6.json", json.dumps(entry(3, se, 10.0))),
    ]
    return raw_spend(spark, bodies)
