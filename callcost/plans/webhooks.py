"""Webhook documents into the booking table, plus audits of the landed files.

The booking table (``webhook_flat``) keeps one row per landed ``invitee.created`` delivery
whose meeting type belongs to a paid channel. Field values follow first-occurrence JSON path
semantics. Each document is parsed once and every field is read from that parse (see
``functions.json_paths``); the two fields that decide membership are read before the channel
join and the other twenty-three after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callcost.functions import is_blank, is_json, json_path, parse_instant, sha256_hex, utc_date
from callcost.functions.json_paths import PARSED, webhook_field, with_parsed_webhook
from callcost.operators import broadcast_if_bounded
from callcost.schemas import (
    BOOKING_CANCELED,
    BOOKING_CREATED,
    OTHER_CHANNEL,
    WEBHOOK_FLAT_COLUMNS,
    WEBHOOK_PATHS,
)

LINEAGE = ["source_file", "file_size_bytes", "s3_last_modified"]


def paid_channels(event_types: DataFrame) -> DataFrame:
    """Meeting types dedicated to a paid channel: ``(event_type_uri, marketing_channel)``."""
    return event_types.where(F.col("marketing_channel").isNotNull()).select(
        F.col("event_type_uri").alias("_channel_uri"), F.col("marketing_channel").alias("_channel")
    )


def label_channel(df: DataFrame, col: str, event_types: DataFrame, default: str = OTHER_CHANNEL) -> DataFrame:
    """Add ``marketing_channel`` and ``in_catalog`` for the meeting-type URI in ``col``.

    The catalog is joined by exact URI (broadcast behind a size check); a URI outside it, or
    one whose type has no paid channel, is labelled ``default``.
    """
    catalog = broadcast_if_bounded(
        event_types.select(F.col("event_type_uri").alias("_uri"), F.col("marketing_channel").alias("_ch"))
    )
    joined = df.join(catalog, df[col] == catalog["_uri"], "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce("_ch", F.lit(default)).alias("marketing_channel"),
        F.col("_uri").isNotNull().alias("in_catalog"),
    )


def select_deliveries(raw: DataFrame, event_types: DataFrame, event: str, carry: Sequence[str] = ()) -> DataFrame:
    """Deliveries of ``event`` on a paid-channel meeting type, with the parsed document.

    Each document is parsed once (``PARSED``); the two membership fields are read before the
    broadcast join with the channel catalog, everything else after it.
    """
    parsed = with_parsed_webhook(raw.select("raw_json", *LINEAGE, *carry))
    keyed = parsed.select(
        "*",
        webhook_field("webhook_event_type", parsed=PARSED),
        webhook_field("event_type_uri", parsed=PARSED),
    ).where(F.col("webhook_event_type") == F.lit(event))
    channels = broadcast_if_bounded(paid_channels(event_types))
    return keyed.join(channels, keyed["event_type_uri"] == channels["_channel_uri"], "inner")


def webhook_flat(raw: DataFrame, event_types: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The 29-column booking table from raw webhook rows.

    ``raw`` has ``raw_json`` and the lineage columns of the raw webhook table; ``carry`` names
    extra raw columns (such as a landing time) to keep after the 29.
    """
    joined = select_deliveries(raw, event_types, BOOKING_CREATED, carry)
    cols: list[Column] = []
    for name in WEBHOOK_FLAT_COLUMNS:
        if name in ("webhook_event_type", "event_type_uri", *LINEAGE):
            cols.append(F.col(name))
        elif name == "marketing_campaign":
            cols.append(F.col("_channel").alias(name))
        else:
            cols.append(webhook_field(name, parsed=PARSED))
    return joined.select(*cols, *carry)


def booking_answers(raw: DataFrame, event_types: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every answer of the booking forms: one row per element of a booking's answers array.

    ``position`` is the element's place, from 0. Elements that are no objects have NULL for both texts.
    """
    joined = select_deliveries(raw, event_types, BOOKING_CREATED, carry)
    path = "$.payload.questions_and_answers"
    text = F.get_json_object("raw_json", path)
    by_path = F.when(F.json_array_length(text).isNotNull(), F.from_json(text, "array<string>"))
    answers = F.when(F.col(f"{PARSED}.strict"), F.col(f"{PARSED}.doc.payload.questions_and_answers")).otherwise(by_path)
    listed = joined.select(
        *carry, webhook_field("invitee_uri", parsed=PARSED), F.col("_channel").alias("marketing_channel"),
        F.posexplode(answers).alias("position", "_element"))
    return listed.select(
        *carry, "invitee_uri", "marketing_channel", "position", F.get_json_object("_element", "$.question").alias("question"),
        F.get_json_object("_element", "$.answer").alias("answer"))


def cancellation_files(raw: DataFrame, event_types: DataFrame) -> DataFrame:
    """Cancellation deliveries on paid-channel meeting types, read like the booking table.

    Columns: created_at text, marketing_channel, invitee_uri, source_file.
    """
    joined = select_deliveries(raw, event_types, BOOKING_CANCELED, ())
    return joined.select(
        webhook_field("webhook_received_at", parsed=PARSED),
        F.col("_channel").alias("marketing_channel"),
        webhook_field("invitee_uri", parsed=PARSED),
        "source_file",
    )


def canceled_invitees(raw: DataFrame) -> DataFrame:
    """``invitee_uri`` of every cancellation delivery, whatever the meeting type."""
    parsed = with_parsed_webhook(raw.select("raw_json"))
    return parsed.where(webhook_field("webhook_event_type", parsed=PARSED) == BOOKING_CANCELED).select(
        webhook_field("invitee_uri", parsed=PARSED)
    )


def cancellations_by_channel_day(cancellations: DataFrame) -> DataFrame:
    """Cancellation deliveries per UTC day of ``created_at`` and channel.

    An absent or unparsable creation time gives a NULL day that is still counted.
    """
    return (
        cancellations.select(
            utc_date(parse_instant("webhook_received_at")).alias("cancel_date"),
            "marketing_channel",
            "invitee_uri",
        )
        .groupBy("cancel_date", "marketing_channel")
        .agg(
            F.count(F.lit(1)).alias("cancellations"),
            F.countDistinct("invitee_uri").alias("distinct_invitees"),
        )
    )


# --- JSON shape checks -------------------------------------------------------------------

def json_kind(col: str | Column) -> Column:
    """'object', 'array', 'null' or 'scalar' for a text holding one JSON value; NULL otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    kind = (
        F.when(F.json_object_keys(c).isNotNull(), F.lit("object"))
        .when(F.json_array_length(c).isNotNull(), F.lit("array"))
        .when(F.trim(c) == F.lit("null"), F.lit("null"))
        .otherwise(F.lit("scalar"))
    )
    return F.when(is_json(c), kind)


# A JSON path value as text that is a number, boolean, object or array rather than a string.
_NON_STRING_TEXT = r"^(true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|\{.*|\[.*)$"


def has_string_field(col: str | Column, path: str) -> Column:
    """True when the value at ``path`` (first occurrence) is a JSON string.

    Documents that parse as variants answer exactly from the variant's type; documents with
    repeated keys (which variants reject) fall back to the text form of the value.
    """
    c = F.col(col) if isinstance(col, str) else col
    variant_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json(c), path, "variant"))
    text = json_path(c, path)
    by_text = text.isNotNull() & ~text.rlike(_NON_STRING_TEXT)
    return F.coalesce(
        F.when(F.try_parse_json(c).isNotNull(), variant_type == F.lit("STRING")), by_text
    )


def quarantine_reason() -> Column:
    """The first structural reason for which a landed file cannot become a booking, else NULL.

    'empty' (only white space), 'not_json' (not one JSON value), 'not_object' (valid, but not
    an object), 'no_event' (no string ``event`` field).
    """
    kind = json_kind("raw_json")
    return (
        F.when(is_blank("raw_json"), F.lit("empty"))
        .when(kind.isNull(), F.lit("not_json"))
        .when(kind != F.lit("object"), F.lit("not_object"))
        .when(~F.coalesce(has_string_field("raw_json", "$.event"), F.lit(False)), F.lit("no_event"))
    )


def webhook_quarantine(webhook_files: DataFrame) -> DataFrame:
    """Landed files that cannot become bookings, with the reason. Files passing every check are absent."""
    return (
        webhook_files.select("file_path", quarantine_reason().alias("reason"), "file_size_bytes", "modified_at")
        .where(F.col("reason").isNotNull())
    )


def webhook_redeliveries(webhook_files: DataFrame) -> DataFrame:
    """Texts delivered by two or more files, byte for byte, with first and last landing.

    Files are grouped on the SHA-256 of their text, so the shuffle carries a fixed-size key
    instead of whole documents; every aggregate is partial, so a text copied into a large share
    of all files is combined map-side.
    """
    keyed = webhook_files.where(~is_blank("raw_json")).select(
        sha256_hex("raw_json").alias("raw_json_sha256"),
        "file_path",
        "modified_at",
        F.unix_micros("modified_at").alias("_t"),
    )
    first = F.struct(F.col("_t"), F.col("file_path"))
    last = F.struct((-F.col("_t")).alias("_nt"), F.col("file_path"))
    return (
        keyed.groupBy("raw_json_sha256")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min_by("file_path", first).alias("first_path"),
            F.min_by("file_path", last).alias("last_path"),
            F.min("modified_at").alias("first_landed"),
            F.max("modified_at").alias("last_landed"),
        )
        .where(F.col("copies") >= 2)
    )


def event_type_coverage(webhook_files: DataFrame, event_types: DataFrame) -> DataFrame:
    """Files per meeting-type URI (NULL included), its channel or 'other', and catalog presence.

    Files are aggregated per URI first; only the per-URI counts meet the catalog.
    """
    per_uri = (
        with_parsed_webhook(webhook_files.select("raw_json"))
        .select(webhook_field("event_type_uri", parsed=PARSED), webhook_field("webhook_event_type", parsed=PARSED))
        .groupBy("event_type_uri")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum(F.when(F.col("webhook_event_type") == F.lit(BOOKING_CREATED), 1).otherwise(0))
            .cast("bigint")
            .alias("created_files"),
        )
    )
    labelled = label_channel(per_uri, "event_type_uri", event_types)
    return labelled.select("event_type_uri", "marketing_channel", "in_catalog", "files", "created_files")


PROFILED_FIELDS = [name for name, _ in WEBHOOK_PATHS]


def webhook_field_completeness(raw: DataFrame, event_types: DataFrame) -> DataFrame:
    """How often each of the 25 extracted fields is present in all files and in bookings.

    One pass over the files: each document is parsed once, flagged as a booking when it is a
    paid-channel creation (broadcast catalog join), and a single aggregate counts every field
    twice, over all files and over bookings.
    """
    parsed = with_parsed_webhook(raw.select("raw_json"))
    fields = parsed.select(*[webhook_field(n, parsed=PARSED) for n in PROFILED_FIELDS])
    channels = broadcast_if_bounded(paid_channels(event_types))
    flagged = fields.join(channels, fields["event_type_uri"] == channels["_channel_uri"], "left").select(
        *PROFILED_FIELDS,
        ((F.col("webhook_event_type") == F.lit(BOOKING_CREATED)) & F.col("_channel").isNotNull()).alias("_booking"),
    )
    booking = F.coalesce(F.col("_booking"), F.lit(False))
    wide = flagged.agg(
        F.count(F.lit(1)).alias("_files_total"),
        F.count(F.when(booking, F.lit(1))).alias("_bookings_total"),
        *[F.count(F.col(f)).alias(f"f_{f}") for f in PROFILED_FIELDS],
        *[F.count(F.when(booking, F.col(f))).alias(f"b_{f}") for f in PROFILED_FIELDS],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"f_{f}").alias("files"), F.col(f"b_{f}").alias("bookings"))
            for f in PROFILED_FIELDS
        ]
    )
    return wide.select("_files_total", "_bookings_total", F.inline(pairs)).select(
        "field",
        F.col("_files_total").cast("bigint").alias("files_total"),
        F.col("files").cast("bigint").alias("files_non_null"),
        F.col("_bookings_total").cast("bigint").alias("bookings_total"),
        F.col("bookings").cast("bigint").alias("bookings_non_null"),
    )


def webhook_arrival_lag(webhook_files: DataFrame) -> DataFrame:
    """Per UTC landing day: files, late and early counts, largest and mean lag in seconds.

    Lags are summed as integer microseconds, so the mean does not depend on how rows are
    partitioned.
    """
    created = parse_instant(json_path("raw_json", "$.created_at"))
    lagged = webhook_files.select(
        utc_date("modified_at").alias("landing_date"),
        (F.unix_micros("modified_at") - F.unix_micros(created)).alias("lag_us"),
    ).where(F.col("lag_us").isNotNull())
    second = 1_000_000
    return lagged.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("lag_us") > 3600 * second, F.lit(1))).alias("late_1h"),
        F.count(F.when(F.col("lag_us") > 86400 * second, F.lit(1))).alias("late_1d"),
        F.count(F.when(F.col("lag_us") < 0, F.lit(1))).alias("early"),
        (F.max("lag_us") / F.lit(float(second))).alias("max_lag_seconds"),
        (F.sum(F.col("lag_us").cast("decimal(20,0)")).cast("double") / F.count(F.lit(1)) / F.lit(float(second))).alias("avg_lag_seconds"),
    )
