"""Jobs for the cost reports and their export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import Layers, scratch_path, unique_name
from callcost.jobs.common import bookings, spend_rows
from callcost.operators import export_csv, read_csv_as_text, replace_table
from callcost.plans import bookings as bk
from callcost.plans import gold
from callcost.plans import spend as sp
from callcost.sources import read_input

COST_COLUMNS = ["marketing_channel", "total_booked_calls", "total_spend", "cost_per_booking"]


def cost_per_booking_by_channel(spark: SparkSession, tables_dir: str, layers: Layers | None = None) -> DataFrame:
    """Rebuild the flagship gold table and return it, most expensive channel first."""
    layers = layers or Layers.isolated(spark, "cost")
    report = gold.cost_per_booking_by_channel(bookings(spark, tables_dir), spend_rows(spark, tables_dir))
    replace_table(report, layers.cost_per_booking_by_channel, layers.fmt)
    return spark.table(layers.cost_per_booking_by_channel).orderBy(F.col("cost_per_booking").desc_nulls_last())


def cost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report as a lazy frame, without writing the gold table."""
    return gold.cost_per_booking_by_channel(bookings(spark, tables_dir), spend_rows(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return gold.daily_calls_by_source(bookings(spark, tables_dir)), spend_rows(spark, tables_dir)


def daily_cost_per_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.daily_cost_per_booking(*_daily(spark, tables_dir))


def weekly_cost_per_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.weekly_cost_per_booking(gold.daily_cost_per_booking(*_daily(spark, tables_dir)))


def spend_days_without_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.spend_days_without_bookings(*_daily(spark, tables_dir))


def cost_per_booking_latest_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = bk.booking_dedup(bookings(spark, tables_dir, with_landing_time=True))
    latest = sp.spend_latest_by_day(spend_rows(spark, tables_dir))
    return gold.cost_per_booking_latest_spend(deduped, latest)


def cost_report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cost report as a CSV folder with a header and read it back as text.

    The report has one row per channel, so it is written as a single part file.
    """
    path = scratch_path(spark, "exports", unique_name("cost_per_booking"))
    export_csv(cost_report(spark, tables_dir), path, single_file=True)
    return read_csv_as_text(spark, path, COST_COLUMNS)


def cost_per_booking_by_utm_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    spend = sp.campaign_entries(read_input(spark, tables_dir, "campaign_spend_objects"))
    return gold.cost_per_booking_by_utm_campaign(bookings(spark, tables_dir), spend)
