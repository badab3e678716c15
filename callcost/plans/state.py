"""Current state per invitee, kept by merging booking and cancellation webhooks.

The latest event wins: ordered by the creation instant (unreadable times first), then a
cancellation above a creation, then the larger file path. That order is total, so the
winner of a merge does not depend on how files are batched.

Two tables are kept: ``<table>_events`` records every booking and cancellation with its file, and the
state is computed from that record. A merge first records, then replaces the parts of the state that its
files touch. Files count once however often they are recorded, so a merge that was cut short anywhere is
completed by repeating it, and repeating a finished one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.functions import parse_instant
from callcost.functions.json_paths import PARSED, webhook_field, with_parsed_webhook
from callcost.operators import append_table, broadcast_if_bounded, replace_partitions, table_exists
from callcost.schemas import BOOKING_CANCELED, BOOKING_CREATED, OTHER_CHANNEL

STATE_COLUMNS = [
    "invitee_uri",
    "state",
    "event_uri",
    "event_start_time",
    "invitee_email",
    "event_type_uri",
    "marketing_channel",
    "deliveries",
    "last_event_at",
]

# Sort key for an unreadable creation time: before every real instant.
_EARLIEST = -(2**63)

# Both tables are partitioned by a hash bucket of the invitee URI, so a merge reads and rewrites only
# the buckets its files touch. Size it to the state: a few hundred MB per bucket.
STATE_BUCKETS = 64
BUCKET = "_bucket"


def invitee_events(webhook_files: DataFrame, event_types: DataFrame, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Booking and cancellation files with an invitee, as one-file states.

    ``webhook_files`` needs ``file_path`` and ``raw_json``. The channel comes from the meeting
    type catalog ('other' when the type has no paid channel).
    """
    parsed = with_parsed_webhook(webhook_files.select("file_path", "raw_json"))
    events = parsed.select(
        "file_path",
        webhook_field("webhook_event_type", parsed=PARSED),
        webhook_field("invitee_uri", parsed=PARSED),
        webhook_field("event_uri", parsed=PARSED),
        webhook_field("event_start_time", parsed=PARSED),
        webhook_field("invitee_email", parsed=PARSED),
        webhook_field("event_type_uri", parsed=PARSED),
        webhook_field("webhook_received_at", parsed=PARSED).alias("last_event_at"),
    ).where(
        F.col("webhook_event_type").isin(BOOKING_CREATED, BOOKING_CANCELED)
        & F.col("invitee_uri").isNotNull()
    )
    catalog = broadcast_if_bounded(
        event_types.select(F.col("event_type_uri").alias("_uri"), F.col("marketing_channel").alias("_ch"))
    )
    labelled = events.join(catalog, events["event_type_uri"] == catalog["_uri"], "left")
    return labelled.select(
        "invitee_uri",
        F.when(F.col("webhook_event_type") == F.lit(BOOKING_CANCELED), F.lit("canceled"))
        .otherwise(F.lit("booked"))
        .alias("state"),
        "event_uri",
        "event_start_time",
        "invitee_email",
        "event_type_uri",
        F.coalesce("_ch", F.lit(OTHER_CHANNEL)).alias("marketing_channel"),
        F.lit(1).cast("bigint").alias("deliveries"),
        "last_event_at",
        F.coalesce(F.unix_micros(parse_instant("last_event_at")), F.lit(_EARLIEST)).alias("_order_time"),
        F.when(F.col("webhook_event_type") == F.lit(BOOKING_CANCELED), 1).otherwise(0).alias("_order_cancel"),
        F.col("file_path").alias("_order_path"),
        F.pmod(F.xxhash64("invitee_uri"), F.lit(buckets)).cast("int").alias(BUCKET),
    )


def combine_states(rows: DataFrame) -> DataFrame:
    """Merge states per invitee: the latest event's fields and the summed deliveries."""
    payload = [c for c in STATE_COLUMNS if c not in ("invitee_uri", "deliveries")]
    order = F.struct("_order_time", "_order_cancel", "_order_path")
    winner = F.max_by(F.struct(*payload, "_order_time", "_order_cancel", "_order_path"), order)
    return rows.groupBy("invitee_uri", BUCKET).agg(
        winner.alias("_w"), F.sum("deliveries").cast("bigint").alias("deliveries")
    ).select(
        "invitee_uri",
        *[F.col(f"_w.{c}").alias(c) for c in payload],
        "deliveries",
        *[F.col(f"_w.{c}").alias(c) for c in ("_order_time", "_order_cancel", "_order_path")],
        BUCKET,
    ).select(*STATE_COLUMNS, "_order_time", "_order_cancel", "_order_path", BUCKET)


def merge_invitee_state(
    spark: SparkSession,
    table: str,
    webhook_files: DataFrame,
    event_types: DataFrame,
    fmt: str = "parquet",
) -> DataFrame:
    """Upsert a batch of landed files (``file_path``, ``raw_json``) into the invitee state table.

    Returns the state table.
    """
    scratch_root(spark)
    record = f"{table}_events"
    # Only the extracted events are frozen, not the documents.
    batch = invitee_events(webhook_files, event_types).checkpoint(eager=True)
    if table_exists(spark, table) and batch.isEmpty():
        return spark.table(table)
    touched = batch.select(F.col(BUCKET).alias("_touched")).distinct()

    def of_touched(name: str) -> DataFrame:
        spark.catalog.refreshTable(name)
        return spark.table(name).join(touched, F.col(BUCKET) == F.col("_touched"), "left_semi")

    new = batch
    if table_exists(spark, record):
        new = batch.join(of_touched(record).select("_order_path"), "_order_path", "left_anti").select(*batch.columns)
    append_table(new.repartition(BUCKET), record, fmt, partition_by=[BUCKET])

    # An append that was cut short may have left a file's event twice.
    once = of_touched(record).select(*batch.columns).dropDuplicates(["_order_path"])
    replace_partitions(spark, table, combine_states(once).hint("rebalance", F.col(BUCKET)), BUCKET, fmt)
    return spark.table(table)


def invitee_current_state(state: DataFrame) -> DataFrame:
    """Published columns of the invitee state table."""
    return state.select(*STATE_COLUMNS)
