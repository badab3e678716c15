"""Where every raw file went: into silver, with how many rows, or why not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callcost.functions import utc_date
from callcost.functions.json_paths import PARSED, webhook_field, with_parsed_webhook
from callcost.operators import broadcast_if_bounded, parse_json_array
from callcost.operators.tables import FLOOR_MARK_MICROS, mark_literal
from callcost.plans.spend import spend_quarantine_reason
from callcost.plans.webhooks import paid_channels, quarantine_reason
from callcost.schemas import BOOKING_CREATED, SPEND_ENTRY


def webhook_fates(webhook_files: DataFrame, event_types: DataFrame) -> DataFrame:
    """One row per landed file: the reason for quarantine, 'other_event', 'unmapped_type' or 'loaded'."""
    parsed = with_parsed_webhook(webhook_files.select("raw_json", "modified_at")).select(
        "raw_json", "modified_at", webhook_field("webhook_event_type", parsed=PARSED), webhook_field("event_type_uri", parsed=PARSED))
    channels = broadcast_if_bounded(paid_channels(event_types).groupBy("_channel_uri").agg(F.count("*").alias("_rows")))
    joined = parsed.join(channels, parsed["event_type_uri"] == channels["_channel_uri"], "left")
    created = F.coalesce(F.col("webhook_event_type") == BOOKING_CREATED, F.lit(False))
    # A created event on a paid type is in silver whatever else is odd about the file.
    fate = F.when(created & F.col("_rows").isNotNull(), F.lit("loaded")).otherwise(F.coalesce(
        quarantine_reason(), F.when(created, F.lit("unmapped_type")).otherwise(F.lit("other_event"))))
    return joined.select(
        F.lit("webhook").alias("feed"), utc_date("modified_at").alias("landed_on"), fate.alias("fate"),
        F.when(created, F.coalesce("_rows", F.lit(0))).otherwise(0).alias("silver_rows"))


def spend_fates(raw_spend: DataFrame) -> DataFrame:
    """One row per download: the reason for quarantine, 'loaded', or 'not_loaded' when its time is
    missing or before the mark of an empty target."""
    dated = F.coalesce(F.col("download_timestamp") > mark_literal(FLOOR_MARK_MICROS), F.lit(False))
    fate = F.coalesce(spend_quarantine_reason(), F.when(dated, F.lit("loaded")).otherwise(F.lit("not_loaded")))
    return raw_spend.select(
        F.lit("spend").alias("feed"), utc_date("download_timestamp").alias("landed_on"), fate.alias("fate"),
        F.size(parse_json_array("raw_json", SPEND_ENTRY)).alias("entries"),
    ).select("feed", "landed_on", "fate", F.when(F.col("fate") == "loaded", F.col("entries")).otherwise(0).alias("silver_rows"))


def layer_reconciliation(webhook_files: DataFrame, event_types: DataFrame, raw_spend: DataFrame) -> DataFrame:
    """Files and the silver rows they gave, per feed, UTC landing day and fate.

    Per feed the files add up to the raw table's rows, and the silver rows to the silver table's.
    """
    fates = webhook_fates(webhook_files, event_types).unionByName(spend_fates(raw_spend))
    return fates.groupBy("feed", "landed_on", "fate").agg(
        F.count("*").alias("files"), F.sum("silver_rows").cast("bigint").alias("silver_rows"))
