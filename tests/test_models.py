"""The cancellation model scores exactly the later bookings, with exact labels and valid scores."""

from __future__ import annotations

from pyspark.sql import functions as F

from callcost.functions import parse_instant
from callcost.jobs.bookings import cancellation_propensity
from callcost.jobs.common import bookings, raw_webhooks
from callcost.plans.bookings import first_deliveries
from callcost.plans.webhooks import cancellation_files


def test_propensity_scores_later_bookings_with_exact_labels(spark, sf_small):
    scored = {r.invitee_uri: r for r in cancellation_propensity(spark, sf_small).collect()}
    kept = first_deliveries(bookings(spark, sf_small, with_landing_time=True)).where(F.col("invitee_uri").isNotNull())
    created = parse_instant("webhook_received_at")
    later = kept.where(~F.coalesce(created < parse_instant(F.lit("2024-05-01T00:00:00Z")), F.lit(False)))
    expected = {r.invitee_uri for r in later.select("invitee_uri").collect()}
    assert set(scored) == expected
    canceled = {r.invitee_uri for r in cancellation_files(
        raw_webhooks(spark, sf_small), spark.read.parquet(f"{sf_small}/event_types.parquet")).collect()}
    assert all(r.label == int(uri in canceled) for uri, r in scored.items())
    assert all(0.0 <= r.score <= 1.0 for r in scored.values())
