"""What became of the people who booked: channel credit, and the way from booking to meeting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callcost.functions import date_prefix, parse_instant, week_start
from callcost.functions.json_paths import PARSED, webhook_field, with_parsed_webhook
from callcost.operators import broadcast_if_bounded
from callcost.plans.bookings import first_deliveries
from callcost.plans.webhooks import paid_channels
from callcost.schemas import BOOKING_CANCELED, BOOKING_CREATED

NO_SHOW = "invitee_no_show.created"


def touch_attribution_by_channel(bookings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Persons per channel, credited by first touch, last touch and equal shares.

    ``bookings`` is the booking table with ``landed_at``; ``clusters`` gives each invitee's ``cluster_id``.
    Every invitee booked is one touch, in the order of the kept delivery's creation time, unreadable ones
    last, ties by invitee. A person is reduced to one row per channel before anything is compared, so
    people with very many bookings stay small.
    """
    created = F.unix_micros(parse_instant("webhook_received_at"))
    touches = first_deliveries(bookings).where(F.col("invitee_uri").isNotNull()).select(
        "invitee_uri", F.col("marketing_campaign").alias("marketing_channel"),
        F.struct(created.isNull().alias("undated"), created.alias("at"), "invitee_uri").alias("place"))
    per_channel = touches.join(clusters.select("invitee_uri", "cluster_id"), "invitee_uri").groupBy(
        "cluster_id", "marketing_channel").agg(
        F.count("*").alias("touches"), F.min("place").alias("first"), F.max("place").alias("last"))
    person = W.partitionBy("cluster_id")
    credited = per_channel.select(
        "marketing_channel", (F.col("touches") / F.sum("touches").over(person)).alias("share"),
        (F.col("first") == F.min("first").over(person)).alias("is_first"), (F.col("last") == F.max("last").over(person)).alias("is_last"))
    return credited.groupBy("marketing_channel").agg(
        F.count("*").alias("persons"), F.count_if("is_first").alias("first_touch"), F.count_if("is_last").alias("last_touch"),
        F.sum("share").alias("linear_credit"))


def _events(raw: DataFrame, *fields: str) -> DataFrame:
    return with_parsed_webhook(raw).select(
        *[c for c in raw.columns if c != "raw_json"],
        *[webhook_field(f, parsed=PARSED) for f in ("webhook_event_type", "invitee_uri", *fields)],
    ).where(F.col("invitee_uri").isNotNull())


def booking_funnel_by_channel(webhook_files: DataFrame, event_types: DataFrame, no_show_files: DataFrame) -> DataFrame:
    """Invitees booked, canceled, rescheduled and absent, per meeting week and channel.

    Each document is parsed once. One aggregation folds an invitee's events of all feeds into its first
    booking delivery and a flag for each kind of event, so redeliveries change nothing.
    """
    events = _events(webhook_files.select("raw_json", "modified_at", "file_path"),
                     "event_type_uri", "event_start_time", "is_rescheduled")
    channels = broadcast_if_bounded(paid_channels(event_types))
    kind = F.col("webhook_event_type")
    booked = (kind == BOOKING_CREATED) & F.col("_channel").isNotNull()
    marked = events.join(channels, events["event_type_uri"] == channels["_channel_uri"], "left").select(
        "invitee_uri",
        F.when(booked, F.struct(F.col("_channel").alias("channel"), F.col("event_start_time").alias("start"))).alias("booking"),
        F.when(booked, F.struct("modified_at", "file_path")).alias("landed"),
        (kind == BOOKING_CANCELED).alias("canceled"),
        (kind.isin(BOOKING_CREATED, BOOKING_CANCELED) & (F.col("is_rescheduled") == "true")).alias("rescheduled"),
        F.lit(False).alias("no_show"))
    absent = _events(no_show_files.select("raw_json")).where(kind == NO_SHOW).select("invitee_uri", F.lit(True).alias("no_show"))
    invitees = marked.unionByName(absent, allowMissingColumns=True).groupBy("invitee_uri").agg(
        F.min_by("booking", "landed").alias("booking"), *[F.bool_or(c).alias(c) for c in ("canceled", "rescheduled", "no_show")])
    return invitees.where(F.col("booking").isNotNull()).groupBy(
        week_start(date_prefix("booking.start")).alias("week_start"), F.col("booking.channel").alias("marketing_channel"),
    ).agg(
        F.count("*").alias("bookings"), F.count_if("canceled").alias("canceled"), F.count_if("rescheduled").alias("rescheduled"),
        F.count_if("no_show").alias("no_shows"))
