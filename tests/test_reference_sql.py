"""Every query with reference SQL returns the same rows as the statement run in DuckDB."""

from __future__ import annotations

import pytest

from callcost.jobs import bookings as jb
from callcost.jobs import gold as jg
from callcost.jobs import ingest as ji
from callcost.jobs import refresh as jr
from callcost.jobs import spend as js
from callcost.plans.reference_sql import REFERENCE_SQL
from compare import diff, duckdb_rows, spark_rows

JOBS = {
    "cost_per_booking_by_utm_campaign": jg.cost_per_booking_by_utm_campaign,
    "booking_answers": jb.booking_answers,
    "touch_attribution_by_channel": jb.touch_attribution_by_channel,
    "booking_funnel_by_channel": jb.booking_funnel_by_channel,
    "layer_reconciliation": jb.layer_reconciliation,
    "spend_fetch_retry_report": ji.spend_fetch_retry_report,
    "monthly_layer_refresh": jr.monthly_layer_refresh,
    "bookings_by_channel": jb.bookings_by_channel,
    "daily_calls_by_source": jb.daily_calls_by_source,
    "campaign_spend_flat": js.campaign_spend_flat,
    "spend_high_water_mark": js.spend_high_water_mark,
    "distinct_daily_spend": js.distinct_daily_spend,
    "spend_by_channel": js.spend_by_channel,
    "cost_per_booking_by_channel": jg.cost_per_booking_by_channel,
    "daily_cost_per_booking": jg.daily_cost_per_booking,
    "weekly_cost_per_booking": jg.weekly_cost_per_booking,
    "spend_days_without_bookings": jg.spend_days_without_bookings,
    "bookings_by_utm": jb.bookings_by_utm,
    "cancellations_by_channel_day": jb.cancellations_by_channel_day,
    "net_bookings_by_channel": jb.net_bookings_by_channel,
    "booking_lead_time_by_channel": jb.booking_lead_time_by_channel,
    "bookings_by_weekday_hour": jb.bookings_by_weekday_hour,
    "bookings_by_timezone": jb.bookings_by_timezone,
    "top_meetings_by_bookings": jb.top_meetings_by_bookings,
    "bookings_by_email_domain": jb.bookings_by_email_domain,
    "rolling_7day_bookings": jb.rolling_7day_bookings,
    "booking_dedup": jb.booking_dedup,
    "event_type_coverage": jb.event_type_coverage,
    "webhook_arrival_lag": jb.webhook_arrival_lag,
    "webhook_redeliveries": jb.webhook_redeliveries,
    "spend_restatements": js.spend_restatements,
    "spend_repeat_downloads": js.spend_repeat_downloads,
    "spend_entry_anomalies": js.spend_entry_anomalies,
    "spend_by_account_channel": js.spend_by_account_channel,
    "spend_ingest_audit": js.spend_ingest_audit,
    "spend_index_manifest": ji.spend_index_manifest,
    "spend_fallback_manifest": ji.spend_fallback_manifest,
    "spend_file_fetch": ji.spend_file_fetch,
    "spend_ingest_run": ji.spend_ingest_run,
    "spend_index_health": ji.spend_index_health,
    "spend_objects_never_downloaded": js.spend_objects_never_downloaded,
    "webhook_field_completeness": jb.webhook_field_completeness,
    "spend_channel_variants": js.spend_channel_variants,
    "spend_latest_by_day": js.spend_latest_by_day,
    "cost_per_booking_latest_spend": jg.cost_per_booking_latest_spend,
    "invitee_current_state": jb.invitee_current_state,
    "cancellation_rate_by_channel_week": jb.cancellation_rate_by_channel_week,
    "spend_file_quarantine": js.spend_file_quarantine,
    "spend_fetch_failures": ji.spend_fetch_failures,
    "webhook_quarantine": jb.webhook_quarantine,
    "invitee_identity_clusters": jb.invitee_identity_clusters,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    problem = diff(spark_rows(JOBS[name](spark, tables)), duckdb_rows(REFERENCE_SQL[name], tables))
    assert problem is None, problem


ZONE_SENSITIVE = [
    "daily_calls_by_source", "cancellations_by_channel_day", "webhook_arrival_lag", "bookings_by_weekday_hour",
    "spend_fallback_manifest", "spend_index_health", "booking_lead_time_by_channel", "weekly_cost_per_booking",
    "spend_objects_never_downloaded", "campaign_spend_flat",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_session_zone_or_ansi(spark, data_root, name):
    tables = f"{data_root}/sf0.001"
    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        got = spark_rows(JOBS[name](spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    problem = diff(got, duckdb_rows(REFERENCE_SQL[name], tables))
    assert problem is None, problem
