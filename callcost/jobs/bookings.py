"""Jobs over landed webhook files: the booking table, its reports and webhook audits.

Each job takes a SparkSession and the folder holding the input tables, and returns a lazy
DataFrame (or writes its table first, where the job is a table build).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import Layers
from callcost.jobs.common import bookings, inputs, raw_webhooks
from callcost.operators import replace_table
from callcost.plans import bookings as bk
from callcost.plans import gold
from callcost.plans import models
from callcost.plans import people
from callcost.plans import reconciliation
from callcost.plans import state as st
from callcost.plans import webhooks as wh


def webhook_flat(spark: SparkSession, tables_dir: str, layers: Layers | None = None) -> DataFrame:
    """Rebuild the silver booking table in full and return it."""
    layers = layers or Layers.isolated(spark, "bookings")
    replace_table(bookings(spark, tables_dir), layers.webhook_flat, layers.fmt)
    return spark.table(layers.webhook_flat)


def bookings_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.bookings_by_channel(bookings(spark, tables_dir))


def daily_calls_by_source(spark: SparkSession, tables_dir: str, layers: Layers | None = None) -> DataFrame:
    """Rebuild the daily gold table in full and return it, newest day first."""
    layers = layers or Layers.isolated(spark, "daily")
    replace_table(gold.daily_calls_by_source(bookings(spark, tables_dir)), layers.daily_calls_by_source, layers.fmt)
    return spark.table(layers.daily_calls_by_source).orderBy(F.col("booking_date").desc(), F.col("source").asc())


def _cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.cancellation_files(raw_webhooks(spark, tables_dir), inputs(spark, tables_dir).event_types)


def cancellations_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.cancellations_by_channel_day(_cancellations(spark, tables_dir))


def net_bookings_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.net_bookings_by_channel(bookings(spark, tables_dir), _cancellations(spark, tables_dir))


def cancellation_rate_by_channel_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.cancellation_rate_by_channel_week(
        bookings(spark, tables_dir), wh.canceled_invitees(raw_webhooks(spark, tables_dir)))


def booking_lead_time_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.booking_lead_time_by_channel(bookings(spark, tables_dir))


def lead_time_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.lead_time_quantiles_approx(bookings(spark, tables_dir))


def bookings_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.bookings_by_weekday_hour(bookings(spark, tables_dir))


def bookings_by_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.bookings_by_timezone(bookings(spark, tables_dir))


def bookings_by_utm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.bookings_by_utm(bookings(spark, tables_dir))


def top_meetings_by_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.top_meetings_by_bookings(bookings(spark, tables_dir), k=10)


def bookings_by_email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.bookings_by_email_domain(bookings(spark, tables_dir))


def rolling_7day_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.rolling_7day_bookings(gold.daily_calls_by_source(bookings(spark, tables_dir)))


def distinct_invitees_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.distinct_invitees_approx(bookings(spark, tables_dir))


def booking_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.booking_dedup(bookings(spark, tables_dir, with_landing_time=True))


def invitee_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.invitee_identity_clusters(bookings(spark, tables_dir))


def cancellation_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on bookings before the cutoff and score the rest (redeliveries removed)."""
    kept = bk.first_deliveries(bookings(spark, tables_dir, with_landing_time=True))
    return models.cancellation_propensity(kept, wh.canceled_invitees(raw_webhooks(spark, tables_dir)))


def invitee_current_state(spark: SparkSession, tables_dir: str, layers: Layers | None = None) -> DataFrame:
    """Merge the landed files into the invitee state table (a new one without ``layers``) and return it."""
    layers = layers or Layers.isolated(spark, "invitees")
    t = inputs(spark, tables_dir)
    state = st.merge_invitee_state(
        spark, f"{layers.silver}.invitee_current_state", t.webhook_files, t.event_types, layers.fmt)
    return st.invitee_current_state(state)


def booking_answers(spark: SparkSession, tables_dir: str, layers: Layers | None = None) -> DataFrame:
    """Replace the silver table of all booking-form answers and return it."""
    layers = layers or Layers.isolated(spark, "answers")
    table = f"{layers.silver}.booking_answers"
    t = inputs(spark, tables_dir)
    files = t.webhook_files.select("*", F.lit(None).cast("string").alias("s3_last_modified"), F.col("file_path").alias("source_file"))
    replace_table(wh.booking_answers(files, t.event_types, carry=["file_path"]), table, layers.fmt)
    return spark.table(table)


def webhook_quarantine(spark: SparkSession, tables_dir: str, layers: Layers | None = None) -> DataFrame:
    """Write the quarantined files to their own table and return it."""
    layers = layers or Layers.isolated(spark, "quarantine")
    table = f"{layers.raw}.webhook_quarantine"
    replace_table(wh.webhook_quarantine(inputs(spark, tables_dir).webhook_files), table, layers.fmt)
    return spark.table(table)


def webhook_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.webhook_redeliveries(inputs(spark, tables_dir).webhook_files)


def event_type_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = inputs(spark, tables_dir)
    return wh.event_type_coverage(t.webhook_files, t.event_types)


def webhook_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.webhook_field_completeness(raw_webhooks(spark, tables_dir), inputs(spark, tables_dir).event_types)


def webhook_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.webhook_arrival_lag(inputs(spark, tables_dir).webhook_files)


def touch_attribution_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    booked = bookings(spark, tables_dir, with_landing_time=True)
    return people.touch_attribution_by_channel(booked, bk.invitee_identity_clusters(booked))


def booking_funnel_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = inputs(spark, tables_dir)
    return people.booking_funnel_by_channel(t.webhook_files, t.event_types, t.no_show_files)


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = inputs(spark, tables_dir)
    return reconciliation.layer_reconciliation(t.webhook_files, t.event_types, t.spend_downloads)
