"""Commands that keep lasting tables: each works on the same databases every time it runs.

``--layers`` is a prefix of the database names and ``--location`` the folder that holds them. With a
location, later sessions find the tables there even without a shared metastore.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import Layers
from callcost.jobs.refresh import monthly_layer_refresh, raw_webhooks_compaction
from callcost.plans.erasure import erase_invitee
from callcost.plans.ingest import ingest_live_spend
from callcost.plans.spend import repair_campaign_spend_flat
from callcost.streaming.cost import cost_per_booking_stream, run_until_stopped
from callcost.streaming.landing import land_webhooks


def add_layer_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--layers", default="", help="prefix of the database names")
    parser.add_argument("--location", help="folder of the databases; the session's warehouse by default")


def layers_of(spark: SparkSession, args: argparse.Namespace) -> Layers:
    layers = Layers.named(args.layers, args.location)
    layers.create(spark)
    return layers


def moment(text: str) -> int:
    """Epoch microseconds of an ISO-8601 date or time, taken as UTC unless it says otherwise."""
    at = dt.datetime.fromisoformat(text)
    at = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    return (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _ingest_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--index-url", action="append", default=[], help="address of an account's file index; may repeat")
    parser.add_argument("--index-list", help="text file with one such address on each line")
    parser.add_argument("--requests", type=int, default=32, help="requests at a time")
    parser.add_argument("--timeout", type=float, default=30.0, help="seconds to wait for an answer")


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Request every account's spend files, append them to raw spend and show the table's audit."""
    given = spark.createDataFrame([(u,) for u in args.index_url], "index_url string")
    if args.index_list:
        given = given.unionByName(spark.read.text(args.index_list).select(F.trim("value").alias("index_url")))
    accounts = given.where(F.col("index_url") != "").distinct().select("index_url", F.current_timestamp().alias("run_at"))
    layers = layers_of(spark, args)
    result = ingest_live_spend(spark, accounts, layers.raw_campaign_data, args.requests, args.timeout, fmt=layers.fmt)
    return result.failures if result.audit is None else result.audit


def _refresh_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--as-of", type=moment, help="only refresh as of this time, not at each month's end")


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh all layers as of a point in time and show the cost reports published so far."""
    return monthly_layer_refresh(spark, args.tables_dir, layers_of(spark, args), args.as_of)


def _land_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("landing", help="folder in which webhook files arrive")
    parser.add_argument("checkpoint", help="folder for the stream's progress")
    parser.add_argument("--bounded", action="store_true", help="land what is there and stop")


def land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land webhook files in the raw table as they arrive, until stopped."""
    layers = layers_of(spark, args)
    land_webhooks(spark, args.landing, layers.raw_webhooks, args.checkpoint, args.bounded, fmt=layers.fmt).awaitTermination()
    spark.catalog.refreshTable(layers.raw_webhooks)
    return spark.table(layers.raw_webhooks).select(F.count("*").alias("landed_files"))


def _report_arguments(parser: argparse.ArgumentParser) -> None:
    _land_arguments(parser)
    parser.add_argument("spend", help="folder to which raw spend downloads are added as Parquet files")
    parser.add_argument("event_types", help="the meeting-type catalog, a Parquet dataset")


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land webhooks and keep the cost report current every minute, until stopped."""
    layers = layers_of(spark, args)
    queries = cost_per_booking_stream(
        spark, args.landing, args.spend, spark.read.parquet(args.event_types), layers, args.checkpoint, args.bounded)
    run_until_stopped(spark, queries)
    spark.catalog.refreshTable(layers.cost_per_booking_by_channel)
    return spark.table(layers.cost_per_booking_by_channel)


def _erase_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("address", help="e-mail address of the person")


def erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase everything that mentions a person's address from all layers and show how many rows changed."""
    return erase_invitee(spark, layers_of(spark, args), args.address)


def _compact_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("tables_dir", help="folder holding the table of landed files")


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pack landed webhook files into few archive files a day and check them against the originals."""
    return raw_webhooks_compaction(spark, args.tables_dir, layers_of(spark, args))


def repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add raw spend that incremental loads skipped to silver spend and show how many entries were missing."""
    layers = layers_of(spark, args)
    added = repair_campaign_spend_flat(spark, spark.table(layers.raw_campaign_data), layers.campaign_spend_flat, layers.fmt)
    return added.select(F.count("*").alias("added_entries"))


COMMANDS: dict[str, tuple[Callable, Callable]] = {
    "compact": (_compact_arguments, compact),
    "erase": (_erase_arguments, erase),
    "ingest": (_ingest_arguments, ingest),
    "land": (_land_arguments, land),
    "repair-spend": (lambda parser: None, repair),
    "report": (_report_arguments, report),
    "refresh": (_refresh_arguments, refresh),
}
