"""Spend file listing and download.

An ingestion run starts from one fetch of an account's file index. A readable index lists the
files to download; an unreadable one falls back to the seven daily file names before the run
day. The download is a join against the object listing (a table of what sits in the
accounts' folders) or, for live stores, requests made on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callcost.functions import folder_of, is_json_object, utc_date
from callcost.sources.requests import Opener, http_get, request_all, request_succeeded

# Elements are parsed one by one, so one that is no object can't spoil the listing.
INDEX_DOCUMENT = "files array<string>"
INDEX_ENTRY = "name string, url string, last_modified string, fallback_generated boolean"

# Days looked back by the date fallback, and the daily file name around the date.
FALLBACK_DAYS = 7
SPEND_FILE_PREFIX = "spend_data_"
SPEND_FILE_SUFFIX = ".json"


def index_succeeded() -> F.Column:
    """A fetch succeeds when it returned 200 and its body is a JSON object."""
    return (F.col("http_status") == 200) & F.coalesce(is_json_object(F.col("body")), F.lit(False))


def classify_fetches(spend_index: DataFrame) -> DataFrame:
    """Index fetches with ``ok`` (succeeded), the account base URL and the parsed files array."""
    return spend_index.select(
        "*",
        index_succeeded().alias("ok"),
        folder_of("index_url").alias("base_url"),
        F.from_json("body", INDEX_DOCUMENT).getField("files").alias("files"),
    )


def index_manifest(spend_index: DataFrame) -> DataFrame:
    """One row per element of the ``files`` array of each successful fetch.

    ``url`` defaults to the account base followed by ``name``; the fallback flag is true only
    when the element says JSON true. Failed fetches contribute nothing.
    """
    ok = classify_fetches(spend_index).where("ok")
    entries = ok.select(
        "fetch_id", "account_id", "index_url", "base_url", "fetched_at", F.explode("files").alias("entry")
    ).withColumn("f", F.from_json("entry", INDEX_ENTRY))
    return entries.select(
        "fetch_id",
        "account_id",
        F.col("f.name").alias("name"),
        F.coalesce(F.col("f.url"), F.concat(F.col("base_url"), F.col("f.name"))).alias("url"),
        F.col("f.last_modified").alias("last_modified"),
        F.coalesce(F.col("f.fallback_generated"), F.lit(False)).alias("is_fallback_generated"),
        "index_url",
        "fetched_at",
    )


def fallback_manifest(spend_index: DataFrame, days: int = FALLBACK_DAYS) -> DataFrame:
    """For each failed fetch, the daily file names of the ``days`` days before its UTC date."""
    failed = classify_fetches(spend_index).where(~F.col("ok"))
    per_day = failed.select(
        "fetch_id",
        "account_id",
        "index_url",
        "base_url",
        "fetched_at",
        F.explode(F.sequence(F.lit(1), F.lit(days))).alias("days_back"),
    )
    name = F.concat(
        F.lit(SPEND_FILE_PREFIX),
        F.date_format(F.date_sub(utc_date("fetched_at"), F.col("days_back")), "yyyy-MM-dd"),
        F.lit(SPEND_FILE_SUFFIX),
    )
    return per_day.select(
        "fetch_id",
        "account_id",
        F.col("days_back").cast("int"),
        name.alias("name"),
        F.concat(F.col("base_url"), name).alias("url"),
        F.lit(True).alias("is_fallback_generated"),
        "index_url",
        "fetched_at",
    )


def run_manifest(spend_index: DataFrame) -> DataFrame:
    """Every run's file list: the index entries, or the date fallback when the index failed.

    ``used_fallback`` says which of the two the run had; single index entries may be flagged as
    generated by a fallback all the same.
    """
    cols = ["fetch_id", "account_id", "index_url", "name", "url", "is_fallback_generated", "fetched_at"]
    listed = index_manifest(spend_index).select(*cols, F.lit(False).alias("used_fallback"))
    return listed.unionByName(fallback_manifest(spend_index).select(*cols, F.lit(True).alias("used_fallback")))


def fetch_from_listing(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Download each manifest row from an object listing; failures become an ``error``.

    An object is available to a run when its URL equals the listed one exactly and it was
    modified at or before the run. ``error`` is 'no_name' for an entry without a name,
    'not_found' when nothing is available, else NULL with the object's text in ``body``.
    One failure never affects other rows. The join is an equi-join on the URL (the time
    condition is evaluated per match), so a URL listed by many runs is spread by adaptive
    skew handling rather than pinned to one task.
    """
    m = manifest.alias("m")
    o = objects.select("object_url", "body", F.col("last_modified").alias("object_modified")).alias("o")
    joined = m.join(
        o,
        (F.col("m.url") == F.col("o.object_url")) & (F.col("o.object_modified") <= F.col("m.fetched_at")),
        "left",
    )
    error = (
        F.when(F.col("m.name").isNull(), F.lit("no_name"))
        .when(F.col("o.object_url").isNull(), F.lit("not_found"))
    )
    return joined.select(
        *[F.col(f"m.{c}") for c in manifest.columns],
        F.when(error.isNull(), F.col("o.body")).alias("body"),
        error.alias("error"),
    )


def fetch_urls(
    manifest: DataFrame, partitions: int, timeout: float = 30.0, opener: Opener = http_get
) -> DataFrame:
    """Request every distinct manifest URL on the executors, then join the texts back.

    ``error`` is 'no_name' for an entry without a name, 'not_found' when its request failed, else NULL
    with the text in ``body``; ``failure`` says what went wrong. One failure never affects other rows.
    Requests are a side effect, so callers should checkpoint the result before using it twice.
    """
    answers = request_all(manifest.where(F.col("name").isNotNull()).select("url"), partitions, timeout, opener)
    joined = manifest.join(answers, "url", "left")
    error = F.when(F.col("name").isNull(), F.lit("no_name")).when(~request_succeeded(), F.lit("not_found"))
    return joined.select(
        *manifest.columns,
        F.when(error.isNull(), F.col("body")).alias("body"),
        error.alias("error"),
        F.when(error == "not_found", F.coalesce("failure", F.concat(F.lit("status "), "http_status"))).alias("failure"),
    )
