"""Jobs that bring lasting tables up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callcost.config import Layers
from callcost.jobs.common import as_uri
from callcost.plans import refresh
from callcost.plans.archive import archive_summary, archive_webhooks
from callcost.sources import read_input


def monthly_layer_refresh(
    spark: SparkSession, tables_dir: str, layers: Layers | None = None, as_of: int | None = None
) -> DataFrame:
    """Refresh the layers at the end of each month with input, on the same tables; return the cost
    report as published each time.

    With ``as_of`` (epoch microseconds) only the refresh of that moment runs.
    """
    layers = layers or Layers.isolated(spark, "monthly")
    files, types, spend = (read_input(spark, tables_dir, n) for n in ("webhook_files", "event_types", "spend_downloads"))
    for moment in refresh.month_ends(files, spend) if as_of is None else [as_of]:
        refresh.refresh_as_of(spark, layers, files, types, spend, as_uri(tables_dir), moment)
    return spark.table(layers.published_cost_reports)


def raw_webhooks_compaction(spark: SparkSession, tables_dir: str, layers: Layers | None = None) -> DataFrame:
    """Pack the landed webhook files into the archive table, verify it, and describe each day of it."""
    layers = layers or Layers.isolated(spark, "archive")
    archive_webhooks(spark, read_input(spark, tables_dir, "webhook_files"), layers.raw_webhooks_archive, layers.fmt)
    return archive_summary(spark.table(layers.raw_webhooks_archive))
