"""Physical plans: no Python evaluation, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from callcost.jobs import bookings, gold, ingest, spend
from callcost.plans.spend import campaign_spend_flat
from callcost.sources import read_input

# Jobs that write tables return a read of the table; their plans are checked elsewhere.
WRITERS = {
    "webhook_flat", "daily_calls_by_source", "cost_per_booking_by_channel", "campaign_spend_flat",
    "spend_ingest_run", "invitee_current_state", "spend_latest_by_day", "webhook_quarantine",
    "cost_report_csv_export", "cancellation_propensity", "invitee_identity_clusters",
}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _pure_jobs():
    for module in (bookings, spend, ingest, gold):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in WRITERS:
                yield name, fn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", sorted(_pure_jobs()))
def test_plans_stay_in_the_jvm_without_cross_products(spark, sf_small, name, job):
    plan = _plan(job(spark, sf_small))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_spend_load_pushes_the_mark_into_the_scan(spark, sf_small):
    raw = read_input(spark, sf_small, "spend_downloads")
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = campaign_spend_flat(raw, 1_700_000_000_000_000)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "GreaterThan(download_timestamp" in plan
    assert "ReadSchema: struct<raw_json:string,source_file:string,file_url:string,file_size_bytes:bigint,download_timestamp:timestamp>" in plan


def test_broadcast_needs_a_bound(spark, sf_small):
    from pyspark.sql import functions as F

    from callcost.operators.joins import broadcast_if_bounded

    small = spark.read.parquet(f"{sf_small}/event_types.parquet")
    big = spark.range(0, 1000).withColumn("pad", F.lit("x" * 100))

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(broadcast_if_bounded(small))
    assert hinted(broadcast_if_bounded(big, max_rows=5000, max_estimate_bytes=10))
    assert not hinted(broadcast_if_bounded(big, max_rows=10, max_estimate_bytes=10))
