"""Shared inputs of the jobs: the raw layers as Spark derives them from the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callcost.plans.spend import campaign_spend_flat
from callcost.plans.webhooks import webhook_flat
from callcost.sources import InputTables, landed_files_as_raw


def as_uri(path: str) -> str:
    """A folder as a URI with a trailing slash (local paths become ``file:`` URIs)."""
    if "://" in path or path.startswith("file:"):
        uri = path
    else:
        uri = "file:" + os.path.abspath(path)
    return uri if uri.endswith("/") else uri + "/"


def inputs(spark: SparkSession, tables_dir: str) -> InputTables:
    return InputTables(spark, tables_dir)


def raw_webhooks(spark: SparkSession, tables_dir: str, with_landing_time: bool = False) -> DataFrame:
    """The raw webhook table for the landed-files table, the files listed under the data folder.

    ``with_landing_time`` adds ``landed_at``, the file's modification time.
    """
    files = inputs(spark, tables_dir).webhook_files
    landed_at = "modified_at" if with_landing_time else None
    return landed_files_as_raw(files, as_uri(tables_dir), landed_at_col=landed_at)


def bookings(spark: SparkSession, tables_dir: str, with_landing_time: bool = False) -> DataFrame:
    """The booking table (``webhook_flat``) over all landed webhook files."""
    raw = raw_webhooks(spark, tables_dir, with_landing_time)
    carry = ["landed_at"] if with_landing_time else []
    return webhook_flat(raw, inputs(spark, tables_dir).event_types, carry=carry)


def spend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver spend as one load from an empty target over the raw spend downloads."""
    return campaign_spend_flat(inputs(spark, tables_dir).spend_downloads)
