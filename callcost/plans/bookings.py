"""Booking analytics over the booking table (``webhook_flat``).

Every function takes the booking table (or a derived report) and returns an aggregate; the
booking table is read with column pruning, so each report parses or reads only its fields.
Counts are partial aggregates, which absorb hot keys such as one webinar holding a large
share of all bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callcost.functions import (
    date_prefix,
    email_domain,
    iso_weekday,
    lower_stripped,
    normalized_email,
    normalized_phone,
    parse_instant,
    utc_date,
    utc_hour,
    week_start,
)
from callcost.operators import connected_components, drop_hub_keys

# Exact percentile for dashboards is not needed: 1 / accuracy bounds the rank error.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def bookings_by_utm(bookings: DataFrame) -> DataFrame:
    """Bookings per channel and UTM source, medium and campaign, with the share of the channel."""
    keys = ["marketing_campaign", "utm_source", "utm_medium", "utm_campaign"]
    per_key = bookings.groupBy(*keys).agg(F.count(F.lit(1)).alias("bookings"))
    # Channel totals are re-aggregated from the per-key counts, so both branches share one
    # scan of the bookings (the per-key exchange is reused) instead of reading them twice.
    # There is one total per channel; adaptive execution sees that from the shuffle size at
    # run time and broadcasts it, without an extra pass to count it beforehand.
    totals = per_key.groupBy(F.col("marketing_campaign").alias("_ch")).agg(F.sum("bookings").alias("_total"))
    joined = per_key.join(totals, per_key["marketing_campaign"].eqNullSafe(totals["_ch"]), "left")
    return joined.select(*keys, "bookings", (F.col("bookings") / F.col("_total")).alias("share_of_channel"))


def net_bookings_by_channel(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Deliveries, distinct invitees, invitees later canceled (any channel) and those standing.

    Bookings are first reduced to one row per (channel, invitee); only those rows meet the
    distinct set of canceled invitees, so neither side of the join repeats a key.
    """
    per_invitee = bookings.groupBy("marketing_campaign", "invitee_uri").agg(
        F.count(F.lit(1)).alias("_deliveries")
    )
    canceled = (
        cancellations.where(F.col("invitee_uri").isNotNull())
        .select(F.col("invitee_uri").alias("_canceled_uri"))
        .distinct()
    )
    flagged = per_invitee.join(canceled, per_invitee["invitee_uri"] == canceled["_canceled_uri"], "left")
    out = flagged.groupBy("marketing_campaign").agg(
        F.sum("_deliveries").cast("bigint").alias("deliveries"),
        F.count("invitee_uri").alias("distinct_invitees"),
        F.count("_canceled_uri").alias("canceled_invitees"),
    )
    return out.withColumn("net_invitees", F.col("distinct_invitees") - F.col("canceled_invitees"))


def cancellation_rate_by_channel_week(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per ISO week of the meeting date and channel: invitees booked, and how many canceled.

    An invitee counts once per week and channel however often the booking was delivered; it
    counts as canceled when its URI appears in any cancellation file. Bookings without a
    readable meeting date or an invitee URI are left out. Both sides are made distinct before
    the join, so no key repeats on either side.
    """
    booked = (
        bookings.select(
            week_start(date_prefix("event_start_time")).alias("week_start"), "marketing_campaign", "invitee_uri"
        )
        .where(F.col("week_start").isNotNull() & F.col("invitee_uri").isNotNull())
        .distinct()
    )
    canceled = (
        cancellations.where(F.col("invitee_uri").isNotNull())
        .select(F.col("invitee_uri").alias("_canceled_uri"))
        .distinct()
    )
    flagged = booked.join(canceled, booked["invitee_uri"] == canceled["_canceled_uri"], "left")
    out = flagged.groupBy("week_start", "marketing_campaign").agg(
        F.count(F.lit(1)).alias("booked_invitees"), F.count("_canceled_uri").alias("canceled_invitees")
    )
    return out.withColumn("cancellation_rate", F.col("canceled_invitees") / F.col("booked_invitees"))


MICROS_PER_HOUR = 3_600_000_000.0


def with_lead_time(bookings: DataFrame) -> DataFrame:
    """Bookings with ``lead_us`` and ``lead_hours``: time from creation to meeting start, when
    both are instants."""
    lead_us = F.unix_micros(parse_instant("event_start_time")) - F.unix_micros(parse_instant("webhook_received_at"))
    return bookings.select("*", lead_us.alias("lead_us")).withColumn(
        "lead_hours", F.col("lead_us") / F.lit(MICROS_PER_HOUR)
    )


def booking_lead_time_by_channel(bookings: DataFrame) -> DataFrame:
    """Per channel: bookings, usable rows, and mean, least and greatest lead time in hours.

    Lead times are summed as integer microseconds, so the mean does not depend on how rows are
    partitioned.
    """
    return (
        with_lead_time(bookings)
        .groupBy("marketing_campaign")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count("lead_us").alias("usable"),
            (F.sum(F.col("lead_us").cast("decimal(20,0)")).cast("double") / F.count("lead_us") / F.lit(MICROS_PER_HOUR)).alias("avg_lead_hours"),
            (F.min("lead_us") / F.lit(MICROS_PER_HOUR)).alias("min_lead_hours"),
            (F.max("lead_us") / F.lit(MICROS_PER_HOUR)).alias("max_lead_hours"),
        )
        .where(F.col("usable") > 0)
    )


def lead_time_quantiles_approx(bookings: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of lead time per channel (mergeable sketches)."""
    usable = with_lead_time(bookings).where(F.col("lead_hours").isNotNull())
    q = F.percentile_approx("lead_hours", [0.5, 0.9], PERCENTILE_ACCURACY)
    return usable.groupBy("marketing_campaign").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "marketing_campaign",
        "n",
        F.col("_q")[0].alias("p50_lead_hours"),
        F.col("_q")[1].alias("p90_lead_hours"),
    )


def bookings_by_weekday_hour(bookings: DataFrame) -> DataFrame:
    """Bookings per channel, ISO weekday and hour of the meeting start in UTC."""
    start = parse_instant("event_start_time")
    return (
        bookings.select("marketing_campaign", start.alias("_start"))
        .where(F.col("_start").isNotNull())
        .groupBy(
            "marketing_campaign",
            iso_weekday(utc_date("_start")).alias("weekday"),
            utc_hour("_start").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


def bookings_by_timezone(bookings: DataFrame) -> DataFrame:
    """Bookings and distinct invitees per invitee time zone and channel."""
    return bookings.groupBy("invitee_timezone", "marketing_campaign").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("invitee_uri").alias("distinct_invitees"),
    )


def top_meetings_by_bookings(bookings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` meetings with the most booking deliveries, ranked from 1.

    The ranking is a top-k (each partition keeps its best k before the final merge), not a
    global sort; the rank is numbered over the k survivors only.
    """
    per_meeting = (
        bookings.where(F.col("event_uri").isNotNull())
        .groupBy("event_uri")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.countDistinct("invitee_uri").alias("distinct_invitees"),
            F.min("marketing_campaign").alias("marketing_campaign"),
        )
    )
    order = [F.col("bookings").desc(), F.col("event_uri").asc()]
    top = per_meeting.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "event_uri", "marketing_campaign", "bookings", "distinct_invitees")


def bookings_by_email_domain(bookings: DataFrame) -> DataFrame:
    """Bookings and distinct emails per email domain (case and spaces ignored) and channel."""
    email = lower_stripped("invitee_email")
    return (
        bookings.select("marketing_campaign", email.alias("_email"))
        .groupBy(email_domain("_email").alias("domain"), "marketing_campaign")
        .agg(F.count(F.lit(1)).alias("bookings"), F.countDistinct("_email").alias("distinct_emails"))
    )


def rolling_7day_bookings(daily_calls: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day bookings per channel over every calendar day of its span.

    Each channel's span is expanded into calendar days with ``sequence`` (no cross join), so
    the window frame counts days, not rows.
    """
    daily = daily_calls.where(F.col("booking_date").isNotNull()).select(
        "source", F.col("booking_date").alias("day"), F.col("bookings_count").alias("_n")
    )
    spans = daily.groupBy("source").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = spans.select("source", F.explode(F.sequence("_first", "_last")).alias("day"))
    filled = calendar.join(daily, ["source", "day"], "left").select(
        "source", "day", F.coalesce("_n", F.lit(0)).cast("bigint").alias("bookings")
    )
    w = Window.partitionBy("source").orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.withColumn("bookings_7d", F.sum("bookings").over(w).cast("bigint"))


def distinct_invitees_approx(bookings: DataFrame) -> DataFrame:
    """Approximate distinct invitee emails per meeting day and channel (HyperLogLog++)."""
    email = lower_stripped("invitee_email")
    return (
        bookings.where(F.col("event_start_time").isNotNull())
        .select(date_prefix("event_start_time").alias("booking_date"), "marketing_campaign", email.alias("_e"))
        .groupBy("booking_date", "marketing_campaign")
        .agg(F.approx_count_distinct("_e", DISTINCT_RSD).alias("approx_invitees"))
    )


# --- redelivery removal --------------------------------------------------------------------

def first_deliveries(bookings: DataFrame, landed_col: str = "landed_at") -> DataFrame:
    """One booking row per invitee: the earliest landed delivery (ties by smaller file).

    Rows without an invitee are all kept, each counting one delivery: they are grouped by
    their own file. The choice is a ``min_by`` aggregate in a single pass, which combines
    map-side, so an invitee with very many redeliveries never gathers its rows in one task.
    """
    cols = [c for c in bookings.columns if c != "invitee_uri"]
    loose = F.when(F.col("invitee_uri").isNull(), F.col("source_file")).alias("_loose")
    order = F.struct(F.col(landed_col), F.col("source_file"))
    return (
        bookings.groupBy("invitee_uri", loose)
        .agg(F.min_by(F.struct(*cols), order).alias("_row"), F.count(F.lit(1)).alias("deliveries"))
        .select("invitee_uri", "_row.*", "deliveries")
    )


def booking_dedup(bookings: DataFrame, landed_col: str = "landed_at") -> DataFrame:
    """Bookings without redeliveries, in the published columns."""
    return first_deliveries(bookings, landed_col).select(
        "invitee_uri",
        "marketing_campaign",
        "event_uri",
        "event_start_time",
        "utm_source",
        "utm_campaign",
        F.col("deliveries").cast("bigint"),
    )


# --- identity ------------------------------------------------------------------------------

def invitee_identity_clusters(bookings: DataFrame, max_invitees_per_key: int = 20) -> DataFrame:
    """Cluster invitees that share a normalised email or phone number.

    Keys held by more than ``max_invitees_per_key`` invitees are placeholders and never link.
    Clusters are connected components; the id is the smallest invitee URI in the cluster.
    """
    # The normalised keys are computed once and checkpointed: the loop below reads them
    # every round, and the booking table may itself be an expensive parse of raw files.
    people = (
        bookings.where(F.col("invitee_uri").isNotNull())
        .select(
            "invitee_uri",
            F.concat(F.lit("e:"), normalized_email("invitee_email")).alias("_email"),
            F.concat(F.lit("p:"), normalized_phone("phone_number")).alias("_phone"),
        )
        .checkpoint(eager=True)
    )
    membership = people.select("invitee_uri", F.col("_email").alias("key")).unionByName(
        people.select("invitee_uri", F.col("_phone").alias("key"))
    )
    links = drop_hub_keys(membership, "invitee_uri", "key", max_invitees_per_key)
    comps = connected_components(people.select("invitee_uri"), links, "invitee_uri", "key")
    return comps.select(
        "invitee_uri", F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size")
    )
