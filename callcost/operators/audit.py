"""Audits of layer tables: totals, existence and size summaries, previews."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.schemas import LAYER_SUMMARY


def ingest_audit(raw_spend: DataFrame) -> DataFrame:
    """One row: file count, total size in bytes and MiB, and files from the date fallback.

    On an empty table the count is 0 and the three sums are NULL (a SUM over a CASE, not a
    count_if, which would give 0).
    """
    size = F.sum("file_size_bytes")
    return raw_spend.agg(
        F.count(F.lit(1)).alias("total_files"),
        size.cast("bigint").alias("total_size_bytes"),
        (size / F.lit(1024) / F.lit(1024)).cast("double").alias("total_size_mb"),
        F.sum(F.when(F.col("is_fallback_generated"), 1).otherwise(0)).cast("bigint").alias("fallback_files"),
    )


def table_summary(spark: SparkSession, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Existence, row count and column count of each ``(label, qualified table name)``.

    The counts are Spark aggregates over each table, unioned into one lazy result; a missing
    table gives ``table_exists`` false and NULL counts.
    """
    parts = []
    for label, name in tables:
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)
            t = spark.table(name)
            parts.append(
                t.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(label).alias("table_name"),
                    F.lit(True).alias("table_exists"),
                    F.col("row_count").cast("bigint"),
                    F.lit(len(t.columns)).cast("int").alias("column_count"),
                )
            )
        else:
            parts.append(spark.createDataFrame([(label, False, None, None)], LAYER_SUMMARY))
    return reduce(DataFrame.unionByName, parts)


def preview(
    df: DataFrame,
    n: int = 5,
    columns: Sequence[str] | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Up to ``n`` rows; with ``order_by`` the choice is repeatable (a top-n, not a full sort)."""
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)
