"""Packing landed files by day, with made-up files of odd content."""

from __future__ import annotations

import datetime as dt
import zlib

import builders as b
import pytest
from compare import diff, duckdb_rows, spark_rows
from pyspark.sql import functions as F

from callcost.config import Layers
from callcost.jobs.refresh import raw_webhooks_compaction
from callcost.plans.archive import ArchiveMismatch, archive_summary, archive_webhooks
from callcost.plans.reference_sql import RAW_WEBHOOKS_DAYS_SQL


def summary(spark, table):
    return {r.landing_date: (r.files, r.total_bytes, r.checksum, r.archive_files) for r in archive_summary(spark.table(table)).collect()}


def expected(files):
    days = {}
    for r in files.collect():
        data = r.raw_json.encode()
        n, size, crc = days.get(r.modified_at.date(), (0, 0, 0))
        days[r.modified_at.date()] = (n + 1, size + len(data), crc + zlib.crc32(data))
    return days


def test_archive_holds_every_file_in_few_data_files(spark):
    table, limit = Layers.isolated(spark, "t_archive").raw_webhooks_archive, 1000
    first = b.files(spark, [(f"a{i}", text) for i, text in enumerate(["", "é😀", "{broken", "same", "same", "\n"] + ["x" * 90] * 40)],
                    dt.datetime(2024, 3, 1, 23, 30))
    archive_webhooks(spark, first.repartition(8), table, file_bytes=limit)
    late = b.files(spark, [(f"b{i}", "y" * 300) for i in range(9)], dt.datetime(2024, 3, 2, 5))
    for landed in (first, first.unionByName(late), first.unionByName(late)):
        archive_webhooks(spark, landed.repartition(8), table, file_bytes=limit)
        found = summary(spark, table)
        assert {day: figures[:3] for day, figures in found.items()} == expected(landed)
        assert all(1 <= files <= 1 + size // limit for _, size, _, files in found.values())
    assert spark.table(table).drop("landing_date").exceptAll(first.unionByName(late)).count() == 0


def test_a_changed_byte_or_a_lost_file_fails(spark):
    table = Layers.isolated(spark, "t_archive_bad").raw_webhooks_archive
    files = b.files(spark, [("a", "one"), ("b", "two")])
    archive_webhooks(spark, files, table)
    with pytest.raises(ArchiveMismatch, match="2024-03-01"):
        archive_webhooks(spark, files.withColumn("raw_json", F.replace("raw_json", F.lit("two"), F.lit("twO"))), table)
    with pytest.raises(ArchiveMismatch):
        archive_webhooks(spark, files.limit(1), table)


def test_days_of_the_landed_table_match_reference_sql(spark, sf_small):
    days = raw_webhooks_compaction(spark, sf_small).select("landing_date", "files", "total_bytes")
    assert diff(spark_rows(days), duckdb_rows(RAW_WEBHOOKS_DAYS_SQL, sf_small)) is None
