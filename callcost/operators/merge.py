"""Upserts into plain file tables.

Without a transactional table format, an upsert reads the current state, combines it with the
new rows, and replaces the table (or, for a partitioned table, only the touched partitions).
The combined result is first checkpointed to the shared checkpoint folder, which cuts its
lineage to the files it is about to overwrite and gives a durable copy should the job die
half-way through the replace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.operators.tables import append_table, replace_table, table_exists, table_location


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, partition_by: str, fmt: str = "parquet") -> None:
    """Replace just those partitions of ``table`` that ``rows`` has; the others stay untouched.

    ``rows`` must not read the partitions it replaces. Missing tables are created.
    """
    if not table_exists(spark, table):
        append_table(rows, table, fmt, partition_by=[partition_by])
    else:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by)
            .format(fmt)
            .save(table_location(spark, table))
        )
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def merge_into(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Upsert ``updates`` into ``table``.

    ``combine`` receives the union of the current rows and the updates (same columns) and
    returns the new state, one row per key. It must be associative and commutative for merges
    in any batches and order to agree, and idempotent for reruns to change nothing.

    With ``partition_by`` (a column that is a function of the key) the table is partitioned on
    it and a merge reads and rewrites only the partitions the updates touch: the current rows
    are semi-joined to the touched values (dynamic partition pruning) and the result replaces
    just those partitions (dynamic partition overwrite), so a merge costs what it touches, not
    the size of the table.
    """
    scratch_root(spark)

    def by_partition(df: DataFrame) -> DataFrame:
        # Few files per partition value; adaptive execution splits values with many rows.
        return df.hint("rebalance", F.col(partition_by)) if partition_by else df

    if not table_exists(spark, table):
        append_table(by_partition(combine(updates)), table, fmt, partition_by=[partition_by] if partition_by else ())
    else:
        spark.catalog.refreshTable(table)
        current = spark.table(table).select(*updates.columns)
        if partition_by:
            # Null-safe: a NULL partition value is a partition too and must be read back.
            touched = updates.select(F.col(partition_by).alias("_touched")).distinct()
            current = current.join(touched, current[partition_by].eqNullSafe(touched["_touched"]), "left_semi")
        state = combine(current.unionByName(updates)).checkpoint(eager=True)
        if partition_by:
            replace_partitions(spark, table, by_partition(state), partition_by, fmt)
        else:
            replace_table(state, table, fmt)
    spark.catalog.refreshTable(table)
    return spark.table(table)
