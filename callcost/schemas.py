"""Schemas of the layer tables and of the JSON documents they carry."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Booking webhook fields: output column and JSON path, in the column order of webhook_flat.
# marketing_campaign is derived, not read, and sits between event_type_uri and phone_number.
WEBHOOK_PATHS: list[tuple[str, str]] = [
    ("webhook_received_at", "$.created_at"),
    ("webhook_created_by", "$.created_by"),
    ("webhook_event_type", "$.event"),
    ("invitee_email", "$.payload.email"),
    ("invitee_first_name", "$.payload.first_name"),
    ("invitee_last_name", "$.payload.last_name"),
    ("invitee_full_name", "$.payload.name"),
    ("invitee_status", "$.payload.status"),
    ("invitee_timezone", "$.payload.timezone"),
    ("is_rescheduled", "$.payload.rescheduled"),
    ("event_uri", "$.payload.scheduled_event.uri"),
    ("event_name", "$.payload.scheduled_event.name"),
    ("event_start_time", "$.payload.scheduled_event.start_time"),
    ("event_end_time", "$.payload.scheduled_event.end_time"),
    ("event_status", "$.payload.scheduled_event.status"),
    ("event_type_uri", "$.payload.scheduled_event.event_type"),
    ("phone_number", "$.payload.questions_and_answers[0].answer"),
    ("utm_campaign", "$.payload.tracking.utm_campaign"),
    ("utm_source", "$.payload.tracking.utm_source"),
    ("utm_medium", "$.payload.tracking.utm_medium"),
    ("utm_content", "$.payload.tracking.utm_content"),
    ("utm_term", "$.payload.tracking.utm_term"),
    ("cancel_url", "$.payload.cancel_url"),
    ("reschedule_url", "$.payload.reschedule_url"),
    ("invitee_uri", "$.payload.uri"),
]
WEBHOOK_PATH = dict(WEBHOOK_PATHS)

# Webhook event names the pipeline distinguishes.
BOOKING_CREATED = "invitee.created"
BOOKING_CANCELED = "invitee.canceled"

# Label for meeting types that belong to no paid channel.
OTHER_CHANNEL = "other"

WEBHOOK_FLAT_COLUMNS: list[str] = (
    [name for name, _ in WEBHOOK_PATHS[:16]]
    + ["marketing_campaign"]
    + [name for name, _ in WEBHOOK_PATHS[16:]]
    + ["source_file", "file_size_bytes", "s3_last_modified"]
)

RAW_WEBHOOKS = StructType(
    [
        StructField("raw_json", StringType()),
        StructField("source_file", StringType()),
        StructField("file_size_bytes", LongType()),
        StructField("s3_last_modified", StringType()),
    ]
)

RAW_CAMPAIGN_DATA = StructType(
    [
        StructField("raw_json", StringType()),
        StructField("source_file", StringType()),
        StructField("file_url", StringType()),
        StructField("file_size_bytes", LongType()),
        StructField("download_timestamp", TimestampType()),
        StructField("is_fallback_generated", BooleanType()),
    ]
)

# One element of a spend file: other fields of the element are ignored.
SPEND_ENTRY = StructType(
    [
        StructField("date", StringType()),
        StructField("channel", StringType()),
        StructField("spend", DoubleType()),
    ]
)
SPEND_FILE = ArrayType(SPEND_ENTRY)

# The same of a campaign-level spend file, which also names the ads' tracking tag.
CAMPAIGN_SPEND_ENTRY = StructType([*SPEND_ENTRY.fields, StructField("utm_campaign", StringType())])

CAMPAIGN_SPEND_FLAT = StructType(
    [
        StructField("spend_date", StringType()),
        StructField("marketing_channel", StringType()),
        StructField("daily_spend", DoubleType()),
        StructField("source_file", StringType()),
        StructField("file_url", StringType()),
        StructField("file_size_bytes", LongType()),
        StructField("download_timestamp", TimestampType()),
    ]
)

# One entry of a spend file index.
INDEX_ENTRY = StructType(
    [
        StructField("name", StringType()),
        StructField("url", StringType()),
        StructField("last_modified", StringType()),
        StructField("fallback_generated", StringType()),
    ]
)

MANIFEST = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("account_id", LongType()),
        StructField("name", StringType()),
        StructField("url", StringType()),
        StructField("is_fallback_generated", BooleanType()),
    ]
)

SPEND_OBJECTS = StructType(
    [
        StructField("object_url", StringType()),
        StructField("account_id", LongType()),
        StructField("object_name", StringType()),
        StructField("body", StringType()),
        StructField("content_length", LongType()),
        StructField("last_modified", TimestampType()),
    ]
)

LAYER_SUMMARY = StructType(
    [
        StructField("table_name", StringType()),
        StructField("table_exists", BooleanType()),
        StructField("row_count", LongType()),
        StructField("column_count", IntegerType()),
    ]
)
