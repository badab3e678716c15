"""Catalog table sinks and reads: append, full replace, high-water marks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Stand-in for the mark of an empty or missing target: 1900-01-01 00:00:00 UTC, in epoch
# microseconds. Marks travel as integers so that no local time zone can shift them.
FLOOR_MARK_MICROS = -2208988800 * 1_000_000


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def append_table(
    df: DataFrame, name: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Append to a table, creating it and its database on the first write."""
    if "." in name and not table_exists(df.sparkSession, name):
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def replace_table(
    df: DataFrame, name: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Replace a table in full with the rows of ``df``.

    ``df`` must not read the table it replaces; cut its lineage first (see ``merge``). A table that
    keeps its files outside the database's folder stays where it is.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if table_exists(df.sparkSession, name) and df.sparkSession.catalog.getTable(name).tableType == "EXTERNAL":
        writer = writer.option("path", table_location(df.sparkSession, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def high_water_mark(df: DataFrame, col: str) -> DataFrame:
    """One row, column ``mark``: the maximum of ``col``; NULL when there are no rows."""
    return df.agg(F.max(col).alias("mark"))


def read_mark(spark: SparkSession, table: str, col: str) -> int | None:
    """Current mark of a target table in epoch microseconds, evaluated now; None when the
    table is missing or empty.

    Evaluating the scalar before the load matters: a lazy subquery over the target would see
    the rows the load itself appends.
    """
    if not table_exists(spark, table):
        return None
    spark.catalog.refreshTable(table)
    return spark.table(table).agg(F.unix_micros(F.max(col)).alias("mark")).first()["mark"]


def mark_literal(micros: int) -> Column:
    """A timestamp literal from epoch microseconds (constant-folded by Catalyst)."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def newer_than_mark(df: DataFrame, col: str, mark: int | Column | None) -> DataFrame:
    """Rows strictly newer than the mark (epoch microseconds or a timestamp column); a NULL
    time never qualifies.

    With a literal mark the comparison reaches the Parquet reader as a pushed filter, and a
    table partitioned on a coarser time can prune whole folders.
    """
    floor = mark_literal(FLOOR_MARK_MICROS)
    if mark is None:
        bound = floor
    elif isinstance(mark, Column):
        bound = F.coalesce(mark, floor)
    else:
        bound = mark_literal(mark)
    return df.where(F.col(col) > bound)
