"""Gold reports: bookings per day and channel, and what a booking costs per channel.

Both sides are aggregated before they meet, so the only join in the cost reports is between
per-channel (or per-day-and-channel) totals, never between raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callcost.functions import date_prefix, lower_stripped, week_start
from callcost.operators import full_outer_by_key, ratio_when_positive
from callcost.plans.spend import daily_spend, distinct_daily_spend, spend_by_channel
from callcost.schemas import OTHER_CHANNEL


def count_bookings(bookings: DataFrame, keys: list, name: str) -> DataFrame:
    """Row count per key (a partial count before the shuffle, so hot keys combine map-side)."""
    return bookings.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def bookings_by_channel(bookings: DataFrame) -> DataFrame:
    """All-time booking deliveries per channel; redeliveries count, cancellations are ignored."""
    return count_bookings(bookings, ["marketing_campaign"], "total_booked_calls")


def dated_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with a start time and a paid channel, with the meeting's written date."""
    return bookings.where(
        F.col("event_start_time").isNotNull()
        & (F.col("marketing_campaign") != F.lit(OTHER_CHANNEL))
    ).select(date_prefix("event_start_time").alias("booking_date"), "*")


def daily_calls_by_source(bookings: DataFrame) -> DataFrame:
    """Booked calls per meeting day and channel, newest day first, then channel."""
    counts = count_bookings(
        dated_bookings(bookings), ["booking_date", F.col("marketing_campaign").alias("source")], "bookings_count"
    )
    return counts.orderBy(F.col("booking_date").desc(), F.col("source").asc())


def cost_per_booking(bookings_per_channel: DataFrame, spend_per_channel: DataFrame) -> DataFrame:
    """Spend / bookings per channel, keeping channels seen on one side only (NULL, never 0)."""
    joined = full_outer_by_key(
        spend_per_channel, bookings_per_channel, "marketing_channel", "marketing_campaign", "marketing_channel"
    )
    return joined.select(
        "marketing_channel",
        F.col("total_booked_calls").cast("bigint"),
        F.col("total_spend").cast("double"),
        ratio_when_positive("total_spend", "total_booked_calls").cast("double").alias("cost_per_booking"),
    ).orderBy(F.col("cost_per_booking").desc_nulls_last())


def cost_per_booking_by_channel(bookings: DataFrame, spend_rows: DataFrame) -> DataFrame:
    """The flagship report: all-time deduplicated spend over all-time bookings per channel."""
    return cost_per_booking(
        bookings_by_channel(bookings), spend_by_channel(distinct_daily_spend(spend_rows))
    )


def daily_sides(daily_calls: DataFrame, spend_rows: DataFrame) -> DataFrame:
    """Per-day spend and bookings side by side, with a flag for the presence of each side."""
    spend = daily_spend(distinct_daily_spend(spend_rows)).withColumn("_has_spend", F.lit(True))
    calls = daily_calls.where(F.col("booking_date").isNotNull()).select(
        F.col("booking_date").alias("day"),
        F.col("source").alias("marketing_channel"),
        F.col("bookings_count").alias("bookings"),
        F.lit(True).alias("_has_bookings"),
    )
    return spend.join(calls, ["day", "marketing_channel"], "full_outer")


def daily_cost_per_booking(daily_calls: DataFrame, spend_rows: DataFrame) -> DataFrame:
    """Date-aligned cost per booking per calendar day and channel."""
    return daily_sides(daily_calls, spend_rows).select(
        "day",
        "marketing_channel",
        F.col("bookings").cast("bigint"),
        F.col("spend").cast("double"),
        ratio_when_positive("spend", "bookings").cast("double").alias("cost_per_booking"),
    )


def weekly_cost_per_booking(daily_cost: DataFrame) -> DataFrame:
    """Daily cost rows rolled up to ISO weeks (Monday start) per channel."""
    weekly = daily_cost.groupBy(week_start("day").alias("week_start"), "marketing_channel").agg(
        F.sum("bookings").alias("bookings"), F.sum("spend").alias("spend")
    )
    return weekly.select(
        "week_start",
        "marketing_channel",
        F.col("bookings").cast("bigint"),
        F.col("spend").cast("double"),
        ratio_when_positive("spend", "bookings").cast("double").alias("cost_per_booking"),
    )


def spend_days_without_bookings(daily_calls: DataFrame, spend_rows: DataFrame) -> DataFrame:
    """Days and channels present on exactly one side: spend without bookings, or the reverse."""
    sides = daily_sides(daily_calls, spend_rows)
    has_spend = F.coalesce(F.col("_has_spend"), F.lit(False))
    has_bookings = F.coalesce(F.col("_has_bookings"), F.lit(False))
    return sides.where(has_spend != has_bookings).select(
        "day",
        "marketing_channel",
        F.when(has_spend, F.lit("spend_only")).otherwise(F.lit("bookings_only")).alias("side"),
        F.col("spend").cast("double"),
        F.col("bookings").cast("bigint"),
    )


def cost_per_booking_latest_spend(deduped_bookings: DataFrame, latest_spend: DataFrame) -> DataFrame:
    """Cost per booking from latest restated spend and redelivery-free bookings."""
    spend = latest_spend.groupBy("marketing_channel").agg(F.sum("daily_spend").alias("total_spend"))
    booked = deduped_bookings.groupBy("marketing_campaign").agg(F.count(F.lit(1)).alias("bookings"))
    joined = full_outer_by_key(spend, booked, "marketing_channel", "marketing_campaign", "marketing_channel")
    return joined.select(
        "marketing_channel",
        F.col("bookings").cast("bigint"),
        F.col("total_spend").cast("double"),
        ratio_when_positive("total_spend", "bookings").cast("double").alias("cost_per_booking"),
    )


def cost_per_booking_by_utm_campaign(bookings: DataFrame, campaign_spend: DataFrame) -> DataFrame:
    """What a booking costs per tracked ad campaign, by the tag that links and spend files share.

    Tags are compared without case and surrounding spaces; rows without one are left out. Each side is
    totalled per tag before they meet. Campaigns seen on one side only get NULL for the other, never 0.
    """
    tagged = lambda rows: rows.withColumn("utm_campaign", lower_stripped("utm_campaign")).where(F.col("utm_campaign") != "")
    booked = count_bookings(tagged(bookings), ["utm_campaign"], "total_booked_calls")
    spent = tagged(campaign_spend).groupBy("utm_campaign").agg(F.sum("daily_spend").alias("total_spend"))
    return booked.join(spent, "utm_campaign", "full_outer").withColumn(
        "cost_per_booking", ratio_when_positive("total_spend", "total_booked_calls"))
