"""Raw spend downloads into daily spend entries, and the spend reports built on them.

Each raw row is one downloaded file: a JSON array of ``{date, channel, spend}`` entries.
Silver spend holds one row per entry per download, so repeated downloads repeat entries;
reports undo that with a distinct on (day, channel, amount).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.functions import folder_of, is_blank, is_json, iso_date, normalized_label
from callcost.operators import (
    append_table,
    broadcast_if_bounded,
    explode_records,
    finite_or_null,
    merge_into,
    newer_than_mark,
    parse_json_array,
    read_mark,
)
from callcost.schemas import CAMPAIGN_SPEND_ENTRY, SPEND_ENTRY

SPEND_LINEAGE = ["source_file", "file_url", "file_size_bytes", "download_timestamp"]
ENTRY_FIELDS = {"date": "spend_date", "channel": "marketing_channel", "spend": "daily_spend"}


def spend_entries(raw_spend: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per array element of each raw file, fields as written (no trimming).

    A bare object counts as a one-element array; a non-number amount is NULL but keeps its
    entry; a JSON null element is an all-NULL entry; text that is not JSON, an array holding a
    scalar, or an empty array yields nothing.
    """
    keep = SPEND_LINEAGE if keep is None else keep
    parsed = raw_spend.select(parse_json_array("raw_json", SPEND_ENTRY).alias("_entries"), *keep)
    exploded = explode_records(parsed, "_entries", ENTRY_FIELDS, keep)
    return exploded.withColumn("daily_spend", finite_or_null("daily_spend").cast("double"))


def campaign_spend_flat(raw_spend: DataFrame, mark: int | None = None) -> DataFrame:
    """Silver spend rows for raw rows strictly newer than ``mark`` (epoch microseconds;
    1900-01-01 when None)."""
    return spend_entries(newer_than_mark(raw_spend, "download_timestamp", mark))


def load_campaign_spend_flat(
    spark: SparkSession, raw_spend: str | DataFrame, target: str, fmt: str = "parquet"
) -> DataFrame:
    """Incrementally append to silver spend: only raw rows (a table's name, or its rows) past the
    target's current mark.

    The mark is read before the load; the first run creates the target; a rerun with no newer
    raw rows appends nothing. Returns the rows this run appended.
    """
    mark = read_mark(spark, target, "download_timestamp")
    if isinstance(raw_spend, str):
        spark.catalog.refreshTable(raw_spend)
        raw_spend = spark.table(raw_spend)
    append_table(campaign_spend_flat(raw_spend, mark), target, fmt)
    spark.catalog.refreshTable(target)
    # Every row present before this run is at or below the old mark, so the rows past it are
    # exactly the ones just appended.
    return newer_than_mark(spark.table(target), "download_timestamp", mark)


def repair_campaign_spend_flat(spark: SparkSession, raw_spend: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Append the entries of raw spend that silver spend lacks, whatever their download time; returns them.

    Incremental loads skip raw rows whose time is missing or not past the mark. Both sides are compared as
    they are, repeats included: where raw gives an entry three times and silver has it once, two are
    added. A second repair adds nothing, and neither does an incremental load after it.
    """
    scratch_root(spark)
    spark.catalog.refreshTable(target)
    silver = spark.table(target)
    missing = spend_entries(raw_spend).select(*silver.columns).exceptAll(silver).checkpoint(eager=True)
    append_table(missing, target, fmt)
    spark.catalog.refreshTable(target)
    return missing


def campaign_entries(spend_objects: DataFrame) -> DataFrame:
    """``(utm_campaign, daily_spend)`` of every entry of campaign-level spend files."""
    parsed = spend_objects.select(parse_json_array("body", CAMPAIGN_SPEND_ENTRY).alias("_entries"))
    entries = explode_records(parsed, "_entries", {"utm_campaign": "utm_campaign", "spend": "daily_spend"}, [])
    return entries.withColumn("daily_spend", finite_or_null("daily_spend").cast("double"))


def spend_mark(spend_rows: DataFrame) -> DataFrame:
    """The mark after loading ``spend_rows``: latest download time among produced entries."""
    return spend_rows.agg(F.max("download_timestamp").alias("mark"))


def distinct_daily_spend(spend_rows: DataFrame) -> DataFrame:
    """Distinct (day, channel, amount): undoes repeated downloads; restatements stay apart."""
    return spend_rows.select("spend_date", "marketing_channel", "daily_spend").distinct()


def spend_by_channel(distinct_spend: DataFrame) -> DataFrame:
    """All-time spend per non-NULL channel; NULL when every amount of the channel is NULL."""
    return (
        distinct_spend.where(F.col("marketing_channel").isNotNull())
        .groupBy("marketing_channel")
        .agg(F.sum("daily_spend").alias("total_spend"))
    )


def daily_spend(distinct_spend: DataFrame) -> DataFrame:
    """Spend per valid yyyy-MM-dd day and non-NULL channel (other date formats left out)."""
    return (
        distinct_spend.where(F.col("marketing_channel").isNotNull())
        .select(iso_date("spend_date").alias("day"), "marketing_channel", "daily_spend")
        .where(F.col("day").isNotNull())
        .groupBy("day", "marketing_channel")
        .agg(F.sum("daily_spend").alias("spend"))
    )


def spend_restatements(spend_rows: DataFrame) -> DataFrame:
    """Days and channels with two or more distinct amounts, which the report adds together."""
    distinct = (
        spend_rows.where(F.col("marketing_channel").isNotNull() & F.col("daily_spend").isNotNull())
        .select("spend_date", "marketing_channel", "daily_spend")
        .distinct()
    )
    return (
        distinct.groupBy("spend_date", "marketing_channel")
        .agg(
            F.sort_array(F.collect_list("daily_spend")).alias("amounts"),
            F.min("daily_spend").alias("min_spend"),
            F.max("daily_spend").alias("max_spend"),
            F.sum("daily_spend").alias("counted_total"),
            F.count(F.lit(1)).alias("_versions"),
        )
        .where(F.col("_versions") >= 2)
        .drop("_versions")
    )


def spend_repeat_downloads(raw_spend: DataFrame) -> DataFrame:
    """Downloads per file URL, distinct texts (by SHA-256), fallback downloads, first and last."""
    return raw_spend.groupBy("file_url").agg(
        F.count(F.lit(1)).alias("downloads"),
        F.countDistinct(F.sha2("raw_json", 256)).alias("distinct_texts"),
        F.sum(F.when(F.col("is_fallback_generated"), 1).otherwise(0)).cast("bigint").alias("fallback_downloads"),
        F.min("download_timestamp").alias("first_download"),
        F.max("download_timestamp").alias("last_download"),
    )


def spend_channel_variants(distinct_spend: DataFrame, event_types: DataFrame) -> DataFrame:
    """Channel labels that are not exactly a known paid channel, with their spend."""
    known = broadcast_if_bounded(
        event_types.where(F.col("marketing_channel").isNotNull())
        .select(F.col("marketing_channel").alias("_known"))
        .distinct()
    )
    per_label = distinct_spend.groupBy("marketing_channel").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("daily_spend").alias("total_spend")
    )
    unknown = per_label.join(known, per_label["marketing_channel"] == known["_known"], "left_anti")
    with_norm = unknown.select("*", normalized_label("marketing_channel").alias("normalized"))
    matched = with_norm.join(
        known.withColumnRenamed("_known", "_match"), with_norm["normalized"] == F.col("_match"), "left"
    )
    return matched.select(
        "marketing_channel",
        "normalized",
        F.col("_match").isNotNull().alias("matches_known_after_normalizing"),
        "entries",
        "total_spend",
    )


def spend_entry_anomalies(spend_rows: DataFrame) -> DataFrame:
    """Entries failing a check, with the first failing reason."""
    reason = (
        F.when(F.col("marketing_channel").isNull(), F.lit("null_channel"))
        .when(F.col("daily_spend").isNull(), F.lit("null_spend"))
        .when(F.col("daily_spend") < 0, F.lit("negative_spend"))
        .when(iso_date("spend_date").isNull(), F.lit("bad_date"))
    )
    return spend_rows.select(
        "spend_date",
        "marketing_channel",
        "daily_spend",
        "source_file",
        "download_timestamp",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def spend_quarantine_reason() -> Column:
    """Why a raw download's text yields no entries; NULL when it yields some.

    'empty' (only white space), 'not_json' (not valid JSON), 'empty_array' ([]),
    'bad_element' (an array holding a non-object element), 'not_array' (valid JSON that is
    neither an array nor an object, such as a bare scalar or null).
    """
    parsed = parse_json_array("raw_json", SPEND_ENTRY)
    n_entries = F.size(parsed)
    valid = F.json_array_length("raw_json").isNotNull() | F.json_object_keys("raw_json").isNotNull()
    reason = (
        F.when(is_blank("raw_json"), F.lit("empty"))
        .when(~is_json("raw_json"), F.lit("not_json"))
        .when(F.json_array_length("raw_json") == 0, F.lit("empty_array"))
        .when(valid, F.lit("bad_element"))
        .otherwise(F.lit("not_array"))
    )
    return F.when(F.coalesce(n_entries, F.lit(-1)) <= 0, reason)


def spend_file_quarantine(raw_spend: DataFrame) -> DataFrame:
    """Raw downloads whose text yields no entries, with the reason."""
    return raw_spend.select(
        "source_file",
        "file_url",
        "download_timestamp",
        "is_fallback_generated",
        spend_quarantine_reason().alias("reason"),
    ).where(F.col("reason").isNotNull())


def spend_by_account_channel(spend_rows_with_url: DataFrame) -> DataFrame:
    """Distinct spend per account folder and channel, with the number of distinct days."""
    distinct = (
        spend_rows_with_url.select(
            folder_of("file_url").alias("account"), "spend_date", "marketing_channel", "daily_spend"
        )
        .where(F.col("marketing_channel").isNotNull())
        .distinct()
    )
    return distinct.groupBy("account", "marketing_channel").agg(
        F.sum("daily_spend").alias("total_spend"),
        F.countDistinct("spend_date").alias("days"),
    )


# --- latest restated spend, kept by upsert -----------------------------------------------

LATEST_KEY = ["spend_date", "marketing_channel"]
# Partition of the latest-spend table: the first seven characters of the spend date (the
# month for ISO dates). Restatements touch recent days, so a merge rewrites few partitions.
LATEST_PARTITION = "spend_month"


def latest_spend_updates(spend_rows: DataFrame) -> DataFrame:
    """Entries eligible for the latest-spend table, shaped as one-entry states.

    Stored tables cannot tell an empty partition value from NULL, so entries with either kind of
    date share a named partition.
    """
    month = F.substring("spend_date", 1, 7)
    return spend_rows.where(
        F.col("download_timestamp").isNotNull()
        & F.col("marketing_channel").isNotNull()
        & F.col("daily_spend").isNotNull()
    ).select(
        *LATEST_KEY,
        "daily_spend",
        "download_timestamp",
        "source_file",
        F.array("daily_spend").alias("amounts"),
        F.when(month != "", month).otherwise("none").alias(LATEST_PARTITION),
    )


def combine_latest_spend(rows: DataFrame) -> DataFrame:
    """Per day and channel: the entry of the latest download (then latest file name, then
    largest amount) and the set of distinct amounts seen. Associative and idempotent.

    One aggregation computes both, so NULL keys group like any other value; the amount sets
    are small (one entry per restatement of a day).
    """
    order = F.struct("download_timestamp", "source_file", "daily_spend")
    merged = rows.groupBy(*LATEST_KEY, LATEST_PARTITION).agg(
        F.max_by(F.struct("daily_spend", "download_timestamp", "source_file"), order).alias("_w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("amounts")))).alias("amounts"),
    )
    return merged.select(
        *LATEST_KEY,
        F.col("_w.daily_spend").alias("daily_spend"),
        F.col("_w.download_timestamp").alias("download_timestamp"),
        F.col("_w.source_file").alias("source_file"),
        "amounts",
        LATEST_PARTITION,
    )


def merge_latest_spend(spark: SparkSession, table: str, spend_rows: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Upsert a load into the latest-spend table; older downloads never overwrite newer ones."""
    return merge_into(
        spark, table, latest_spend_updates(spend_rows), combine_latest_spend, fmt, partition_by=LATEST_PARTITION
    )


def spend_latest_view(latest: DataFrame) -> DataFrame:
    """Published columns of the latest-spend table."""
    return latest.select(
        *LATEST_KEY,
        "daily_spend",
        "download_timestamp",
        "source_file",
        F.size("amounts").cast("bigint").alias("versions"),
    )


def spend_latest_by_day(spend_rows: DataFrame) -> DataFrame:
    """The latest-spend table computed in one pass, without a stored state."""
    return spend_latest_view(combine_latest_spend(latest_spend_updates(spend_rows)))


# --- forecast ------------------------------------------------------------------------------

def daily_spend_forecast(distinct_spend: DataFrame, horizon: int = 7, history_days: int = 28) -> DataFrame:
    """Next ``horizon`` days of spend per channel from its recent daily history.

    The forecast for each of the next days is the median daily spend over the channel's last
    ``history_days`` days (days without an entry are unknown, not zero), with the 25th and
    75th percentiles as a band. In rolling-origin backtests on the spend history the median
    beat same-weekday means, trailing means and the last value (lowest absolute error
    relative to actual spend). Each channel's history is a few dozen values, aggregated in
    one grouped pass.
    """
    daily = daily_spend(distinct_spend).where(F.col("spend").isNotNull())
    last = daily.groupBy("marketing_channel").agg(F.max("day").alias("last_actual_day"))
    recent = daily.join(last, "marketing_channel").where(
        F.col("day") > F.date_sub("last_actual_day", history_days)
    )
    stats = recent.groupBy("marketing_channel", "last_actual_day").agg(
        F.median("spend").alias("forecast_spend"),
        F.percentile("spend", 0.25).alias("forecast_low"),
        F.percentile("spend", 0.75).alias("forecast_high"),
        F.count(F.lit(1)).alias("history_days"),
    )
    future = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("days_ahead"))
    return future.select(
        "marketing_channel",
        F.date_add("last_actual_day", F.col("days_ahead")).alias("forecast_date"),
        F.col("days_ahead").cast("int"),
        F.col("forecast_spend").cast("double"),
        F.col("forecast_low").cast("double"),
        F.col("forecast_high").cast("double"),
        F.col("history_days").cast("bigint"),
        "last_actual_day",
    )
