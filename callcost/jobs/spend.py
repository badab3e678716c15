"""Jobs over raw spend downloads: silver spend, its mark, and spend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import Layers
from callcost.jobs.common import inputs, spend_rows
from callcost.operators import ingest_audit, preview
from callcost.plans import ingest as ig
from callcost.plans import spend as sp
from callcost.plans.spend import load_campaign_spend_flat
from callcost.sources import read_input


def campaign_spend_flat(spark: SparkSession, tables_dir: str, layers: Layers | None = None) -> DataFrame:
    """One incremental load into the silver spend table; returns the appended rows.

    Without ``layers`` the table is a new one. A second load right after finds nothing past the mark and
    appends nothing.
    """
    layers = layers or Layers.isolated(spark, "spend")
    return load_campaign_spend_flat(
        spark, inputs(spark, tables_dir).spend_downloads, layers.campaign_spend_flat, layers.fmt)


def spend_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spend_mark(spend_rows(spark, tables_dir))


def distinct_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.distinct_daily_spend(spend_rows(spark, tables_dir))


def spend_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spend_by_channel(sp.distinct_daily_spend(spend_rows(spark, tables_dir)))


def spend_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spend_restatements(spend_rows(spark, tables_dir))


def spend_repeat_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spend_repeat_downloads(inputs(spark, tables_dir).spend_downloads)


def spend_channel_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spend_channel_variants(
        sp.distinct_daily_spend(spend_rows(spark, tables_dir)), inputs(spark, tables_dir).event_types
    )


def spend_entry_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spend_entry_anomalies(spend_rows(spark, tables_dir))


def spend_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spend_file_quarantine(inputs(spark, tables_dir).spend_downloads)


def spend_by_account_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spend_by_account_channel(spend_rows(spark, tables_dir))


def spend_latest_by_day(spark: SparkSession, tables_dir: str, layers: Layers | None = None) -> DataFrame:
    """Merge the downloads into the latest-spend table (a new one without ``layers``) and return it.

    Rows without a download time are never eligible.
    """
    layers = layers or Layers.isolated(spark, "latest")
    table = f"{layers.silver}.spend_latest_by_day"
    return sp.spend_latest_view(sp.merge_latest_spend(spark, table, spend_rows(spark, tables_dir), layers.fmt))


def daily_spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.daily_spend_forecast(sp.distinct_daily_spend(spend_rows(spark, tables_dir)))


def spend_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_audit(read_input(spark, tables_dir, "spend_downloads"))


def spend_download_sample(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A few raw downloads with name, stored size, text length and fallback flag."""
    # Read as stored: a sample needs no spreading of the table over the cores.
    raw = read_input(spark, tables_dir, "spend_downloads").select(
        "source_file",
        "file_size_bytes",
        F.length("raw_json").cast("int").alias("json_length"),
        "is_fallback_generated",
    )
    return preview(raw, n)


def spend_objects_never_downloaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.spend_objects_never_downloaded(
        read_input(spark, tables_dir, "spend_objects"), read_input(spark, tables_dir, "spend_downloads")
    )
