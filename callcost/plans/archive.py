"""Pack the many small landed webhook files into few archive files for each landing day.

The archive has the landed files' columns and is partitioned by landing day. A day gets one data file
for every started 64 MiB of text, so files are neither tiny nor too large to read in one task. A rerun
adds only files that the archive lacks and writes only their days anew.

After every write the archive is compared, day by day, with the landed files: number, bytes and the sum
of the texts' CRC-32. A lost, doubled or altered file makes the job fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.functions import utc_date
from callcost.operators import append_table, replace_partitions, table_exists

DAY = "landing_date"
FILE_COLUMNS = ["file_path", "raw_json", "file_size_bytes", "modified_at"]
ARCHIVE_FILE_BYTES = 64 * 1024 * 1024


class ArchiveMismatch(Exception):
    """The archive does not hold exactly the landed files."""


def day_checks(files: DataFrame) -> DataFrame:
    """Per landing day what must be equal in the archive and the landed files."""
    return files.groupBy(DAY).agg(
        F.count("*").alias("files"), F.sum("file_size_bytes").alias("total_bytes"),
        F.sum(F.crc32("raw_json")).alias("checksum"))


def _in_few_files(rows: DataFrame, file_bytes: int) -> DataFrame:
    """Deal each day's rows over as many tasks as it may have data files.

    Tasks that get several parts of a day write them as one file, so the number is an upper bound.
    """
    sizes = rows.groupBy(DAY).agg((F.floor(F.sum("file_size_bytes") / file_bytes) + 1).alias("_files"))
    sized = rows.join(sizes.withColumnRenamed(DAY, "_day"), F.col(DAY).eqNullSafe(F.col("_day")))
    part = F.pmod(F.xxhash64("file_path"), F.col("_files"))
    return sized.withColumn("_part", part).repartition(DAY, "_part").select(*FILE_COLUMNS, DAY)


def archive_webhooks(
    spark: SparkSession, landed: DataFrame, table: str, fmt: str = "parquet", file_bytes: int = ARCHIVE_FILE_BYTES
) -> None:
    """Add landed files that the archive table lacks, then compare it with all landed files.

    Raises ``ArchiveMismatch`` when they differ.
    """
    scratch_root(spark)
    landed = landed.select(*FILE_COLUMNS, utc_date("modified_at").alias(DAY))
    if not table_exists(spark, table):
        append_table(_in_few_files(landed, file_bytes), table, fmt, partition_by=[DAY])
    else:
        spark.catalog.refreshTable(table)
        archived = spark.table(table).select(*FILE_COLUMNS, DAY)
        new = landed.join(archived.select("file_path"), "file_path", "left_anti").select(*archived.columns).checkpoint(eager=True)
        if not new.isEmpty():
            days = new.select(F.col(DAY).alias("_day")).distinct()
            same_days = archived.join(days, F.col(DAY).eqNullSafe(F.col("_day")), "left_semi")
            # The rows are read from the partitions that they replace, so they are stored in between.
            whole = _in_few_files(same_days.unionByName(new).checkpoint(eager=True), file_bytes)
            replace_partitions(spark, table, whole, DAY, fmt)
    spark.catalog.refreshTable(table)
    check_archive(landed, spark.table(table))


def check_archive(landed: DataFrame, archive: DataFrame) -> None:
    """Raise ``ArchiveMismatch`` unless both hold the same files on every day."""
    wanted, found = day_checks(landed), day_checks(archive)
    differing = wanted.exceptAll(found).unionByName(found.exceptAll(wanted)).select(F.col(DAY).cast("string")).distinct()
    first = [r[0] for r in differing.orderBy(DAY).limit(10).collect()]
    if first:
        raise ArchiveMismatch(f"archive and landed files differ on {', '.join(map(str, first))}")


def archive_summary(archive: DataFrame) -> DataFrame:
    """Each day of the archive as read back, with the number of data files that hold it."""
    stored = archive.select(*FILE_COLUMNS, DAY, F.col("_metadata.file_path").alias("_stored_in"))
    data_files = stored.select(DAY, "_stored_in").distinct().groupBy(F.col(DAY).alias("_day")).agg(
        F.count("*").alias("archive_files"))
    return day_checks(stored).join(data_files, F.col(DAY).eqNullSafe(F.col("_day"))).drop("_day")
