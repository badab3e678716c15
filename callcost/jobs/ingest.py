"""Jobs over spend index fetches and the accounts' object listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callcost.config import Layers
from callcost.jobs.common import inputs
from callcost.plans import ingest as ig


def spend_index_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.spend_index_manifest(inputs(spark, tables_dir).spend_index)


def spend_fallback_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.spend_fallback_manifest(inputs(spark, tables_dir).spend_index)


def spend_file_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = inputs(spark, tables_dir)
    return ig.spend_file_fetch(t.spend_index, t.spend_objects)


def spend_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = inputs(spark, tables_dir)
    return ig.spend_fetch_failures(t.spend_index, t.spend_objects)


def spend_fetch_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = inputs(spark, tables_dir)
    return ig.spend_fetch_retry_report(t.spend_index, t.spend_objects)


def spend_index_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.spend_index_health(inputs(spark, tables_dir).spend_index)


def spend_ingest_run(spark: SparkSession, tables_dir: str, layers: Layers | None = None) -> DataFrame:
    """Ingest every index fetch into the raw spend table (a new one without ``layers``) and return it.

    Tables beside it keep each run's failures and the audit made after the write.
    """
    t = inputs(spark, tables_dir)
    layers = layers or Layers.isolated(spark, "ingest")
    result = ig.ingest_spend(spark, t.spend_index, t.spend_objects, layers.raw_campaign_data, layers.fmt)
    if not result.wrote:
        return result.appended.limit(0)
    return spark.table(layers.raw_campaign_data)
