"""Daily spend ingestion: list or fall back, download, append raw rows, audit.

All runs (one per index fetch) are processed together as one distributed job: the manifests of every
run are built with DataFrame operations and their files fetched, from an object listing
(``ingest_spend``) or over the wire (``ingest_live_spend``). What arrived is appended in one write.
Nothing passes through the driver but the decision whether anything arrived at all.

Every ingestion leaves a record beside the raw table: ``<raw table>_failures`` has a row for each run
with the files it listed, fetched and missed, and ``<raw table>_audits`` the raw table's totals after
each write.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.functions import hours_between, iso_date, utc_date
from callcost.operators import append_table, ingest_audit, preview, table_exists
from callcost.sources.requests import Opener, http_get, request_all
from callcost.sources.spend import (
    SPEND_FILE_PREFIX,
    SPEND_FILE_SUFFIX,
    classify_fetches,
    fallback_manifest,
    fetch_from_listing,
    fetch_urls,
    index_manifest,
    run_manifest,
)


def spend_index_manifest(spend_index: DataFrame) -> DataFrame:
    return index_manifest(spend_index).drop("index_url", "fetched_at")


def spend_fallback_manifest(spend_index: DataFrame) -> DataFrame:
    return fallback_manifest(spend_index).drop("index_url", "fetched_at")


def spend_file_fetch(spend_index: DataFrame, spend_objects: DataFrame) -> DataFrame:
    """Every manifest row of every run with the downloaded text or the failure reason."""
    fetched = fetch_from_listing(run_manifest(spend_index), spend_objects)
    return fetched.select("fetch_id", "name", "url", "is_fallback_generated", "body", "error")


def fetched_to_raw(fetched: DataFrame) -> DataFrame:
    """Successful downloads as raw spend rows; size counts characters, the time is the run's."""
    return fetched.where(F.col("error").isNull()).select(
        F.col("body").alias("raw_json"),
        F.col("name").alias("source_file"),
        F.col("url").alias("file_url"),
        F.length("body").cast("bigint").alias("file_size_bytes"),
        F.col("fetched_at").alias("download_timestamp"),
        F.col("is_fallback_generated"),
    )


def spend_ingest_rows(spend_index: DataFrame, spend_objects: DataFrame) -> DataFrame:
    """Raw rows all runs append: one per fetched manifest row (repeats kept)."""
    return fetched_to_raw(fetch_from_listing(run_manifest(spend_index), spend_objects))


def spend_fetch_failures(spend_index: DataFrame, spend_objects: DataFrame) -> DataFrame:
    """Per run with a non-empty manifest: listed, fetched and failed counts and failed names."""
    return spend_fetch_failures_from(fetch_from_listing(run_manifest(spend_index), spend_objects))


@dataclass
class IngestResult:
    """Outcome of an ingestion: every listed file, what was appended, what failed per run, the audit."""

    fetched: DataFrame
    appended: DataFrame
    failures: DataFrame
    audit: DataFrame | None
    sample: DataFrame | None
    wrote: bool


def ingest_spend(
    spark: SparkSession,
    spend_index: DataFrame,
    spend_objects: DataFrame,
    raw_table: str,
    fmt: str = "parquet",
) -> IngestResult:
    """Run ingestion for every index fetch against an object listing, and record it."""
    return record_ingest(spark, fetch_from_listing(run_manifest(spend_index), spend_objects), raw_table, fmt)


def request_indexes(accounts: DataFrame, partitions: int, timeout: float = 30.0, opener: Opener = http_get) -> DataFrame:
    """Request the file index of every account by its address; one index fetch each.

    ``accounts`` has ``index_url`` and ``run_at``, the time that the run goes by. An address that does not
    answer is a failed fetch with status 0.
    """
    answers = request_all(accounts.select(F.col("index_url").alias("url")), partitions, timeout, opener)
    return accounts.join(answers, accounts["index_url"] == answers["url"], "left").select(
        F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit(None).cast("bigint").alias("account_id"),
        "index_url",
        F.col("run_at").alias("fetched_at"),
        F.coalesce("http_status", F.lit(0)).alias("http_status"),
        "body",
    )


def ingest_live_spend(
    spark: SparkSession,
    accounts: DataFrame,
    raw_table: str,
    partitions: int,
    timeout: float = 30.0,
    opener: Opener = http_get,
    fmt: str = "parquet",
) -> IngestResult:
    """Ingest spend over the wire: each account's index first, then the files it names.

    An index that can't be had or read is replaced by the seven daily file names before the run. The
    answers of the first step are stored before the second reads them, so no address is asked twice.
    """
    scratch_root(spark)
    indexes = request_indexes(accounts, partitions, timeout, opener).checkpoint(eager=True)
    return record_ingest(spark, fetch_urls(run_manifest(indexes), partitions, timeout, opener), raw_table, fmt)


def record_ingest(spark: SparkSession, fetched: DataFrame, raw_table: str, fmt: str = "parquet") -> IngestResult:
    """Append what arrived to the raw spend table, then record each run's failures and the table's audit.

    The fetched rows are checkpointed first: fetching is a side effect, and several steps use them.
    Runs with no download append nothing; when no run has one, the raw table is not touched at all.
    """
    fetched = fetched.checkpoint(eager=True)
    rows = fetched_to_raw(fetched)
    failures = fetch_report(fetched, ["index_url", F.col("fetched_at").alias("run_at")])
    wrote = not rows.isEmpty()
    if wrote:
        append_table(rows, raw_table, fmt)
        spark.catalog.refreshTable(raw_table)
    append_table(failures, f"{raw_table}_failures", fmt)
    audit = sample = None
    if table_exists(spark, raw_table):
        table = spark.table(raw_table)
        audit = ingest_audit(table)
        append_table(audit.select(F.current_timestamp().alias("audited_at"), "*"), f"{raw_table}_audits", fmt)
        sample = preview(
            table.select(
                "source_file",
                "file_size_bytes",
                F.length("raw_json").cast("int").alias("json_length"),
                "is_fallback_generated",
            ),
            5,
        )
    return IngestResult(fetched, rows, failures, audit, sample, wrote)


def fetch_report(fetched: DataFrame, run: list) -> DataFrame:
    """Files listed, fetched and failed for each ``run``; failed names sorted, NULLs first."""
    failed_name = F.when(F.col("error").isNotNull(), F.struct(F.col("name").alias("n")))
    per_run = fetched.groupBy(*run).agg(
        F.bool_or("used_fallback").alias("is_fallback"),
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("fetched"),
        F.collect_list(failed_name).alias("_failed"),
    )
    return per_run.select(
        *per_run.columns[:-1],
        (F.col("listed") - F.col("fetched")).alias("failed"),
        F.transform(F.array_sort("_failed"), lambda s: s["n"]).alias("failed_names"),
    )


def spend_fetch_failures_from(fetched: DataFrame) -> DataFrame:
    """Failure report of already fetched manifest rows, by index fetch."""
    return fetch_report(fetched, ["fetch_id", "account_id"])


def spend_index_health(spend_index: DataFrame) -> DataFrame:
    """Per account: fetches, failures, empty listings, last success and the latest status."""
    c = classify_fetches(spend_index)
    empty = F.col("ok") & F.coalesce(F.size("files") == 0, F.lit(True))
    return c.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("failed"),
        F.count(F.when(empty, F.lit(1))).alias("empty_listings"),
        F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_success_at"),
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).cast("int").alias("last_status"),
    )


def spend_objects_never_downloaded(spend_objects: DataFrame, raw_spend: DataFrame) -> DataFrame:
    """Objects in the accounts' folders that no run has downloaded, and how long they waited."""
    downloaded = raw_spend.select(F.col("file_url").alias("object_url")).distinct()
    # Latest download over the whole table, planned as an uncorrelated scalar subquery.
    latest = raw_spend.select(F.max("download_timestamp")).scalar()
    waiting = spend_objects.join(downloaded, "object_url", "left_anti").withColumn("_latest", latest)
    days = F.floor(
        (F.unix_micros("_latest") - F.unix_micros("last_modified")) / F.lit(86_400_000_000)
    ).cast("int")
    return waiting.select(
        "object_url",
        "account_id",
        "object_name",
        "last_modified",
        F.when(F.col("_latest") >= F.col("last_modified"), days).alias("days_waiting"),
    )


def spend_fetch_retry_report(spend_index: DataFrame, spend_objects: DataFrame) -> DataFrame:
    """Files that one run could not find and a later run fetched, with the delay.

    One row per URL: its first failure, the first success after it and the number of runs that failed in
    between. A URL's runs meet in one shuffle, as one row each.
    """
    fetched = fetch_from_listing(run_manifest(spend_index), spend_objects)
    runs = fetched.where(F.col("url").isNotNull()).groupBy("url", "fetch_id", "fetched_at").agg(
        F.bool_or(F.coalesce(F.col("error") == "not_found", F.lit(False))).alias("missed"),
        F.bool_or(F.col("error").isNull()).alias("arrived"))
    of_url = Window.partitionBy("url")
    failed = runs.withColumn("first_failed_at", F.min(F.when(F.col("missed"), F.col("fetched_at"))).over(of_url))
    later = F.col("arrived") & (F.col("fetched_at") > F.col("first_failed_at"))
    ended = failed.withColumn("arrived_at", F.min(F.when(later, F.col("fetched_at"))).over(of_url))
    report = ended.where(F.col("missed") & (F.col("fetched_at") < F.col("arrived_at"))).groupBy(
        "url", "first_failed_at", "arrived_at").agg(F.count_distinct("fetch_id").alias("failed_runs"))
    day = F.regexp_extract("url", rf"(?:^|/){SPEND_FILE_PREFIX}(\d{{4}}-\d{{2}}-\d{{2}}){re.escape(SPEND_FILE_SUFFIX)}$", 1)
    return report.select(
        "url", "first_failed_at", "arrived_at", "failed_runs",
        hours_between("first_failed_at", "arrived_at").alias("delay_hours"),
        F.datediff(utc_date("arrived_at"), iso_date(day)).alias("lookback_days"))
