"""The running cost report equals the batch report however its input arrives (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os

import builders as b
import pytest
from compare import diff, spark_rows

from callcost.__main__ import main
from callcost.config import Layers
from callcost.plans.gold import cost_per_booking_by_channel
from callcost.plans.spend import spend_entries
from callcost.plans.webhooks import webhook_flat
from callcost.sources import landed_files_as_raw
from callcost.streaming import cost_per_booking_stream, run_until_stopped


def land(folder, rows):
    os.makedirs(folder, exist_ok=True)
    for row in rows:
        with open(os.path.join(folder, os.path.basename(row.file_path)), "w", encoding="utf-8") as out:
            out.write(row.raw_json)


def spend_batches(spark):
    """Repeats and a restatement far apart, and downloads without a time."""
    fb = "facebook_paid_ads"
    late = b.raw_spend(spark, [("late.json", json.dumps([b.entry(1, fb, 100.0), b.entry(9, "search_paid_ads", None)]))],
                       dt.datetime(2020, 1, 1))
    return [b.hand_worked_spend(spark), late, b.hand_worked_spend(spark).withColumn("download_timestamp", b.F.lit(None).cast("timestamp"))]


@pytest.mark.parametrize("order, files_at_once", [("wswsws", None), ("wwwsss", 1), ("sssw", 2)])
def test_any_arrival_gives_the_batch_report(spark, tmp_path, order, files_at_once):
    landing, spend, types = str(tmp_path / "landing"), str(tmp_path / "spend"), b.event_types(spark)
    files = b.hand_worked_webhooks(spark).collect()
    batches = spend_batches(spark)
    parts = order.count("w")
    waves = iter([files[i::parts] for i in range(parts)])
    layers = Layers.isolated(spark, "t_cost_stream")
    os.makedirs(landing)
    os.makedirs(spend)
    arriving = iter(batches)
    for kind in order:
        if kind == "w":
            land(landing, next(waves))
        else:
            next(arriving).coalesce(1).write.mode("append").parquet(spend)
        run_until_stopped(spark, cost_per_booking_stream(
            spark, landing, spend, types, layers, str(tmp_path / "progress"), bounded=True, max_files_per_trigger=files_at_once))
    all_spend = batches[0].unionByName(batches[1]).unionByName(batches[2])
    expected = cost_per_booking_by_channel(
        webhook_flat(landed_files_as_raw(b.hand_worked_webhooks(spark), b.ROOT), types), spend_entries(all_spend))
    for table in (layers.cost_per_booking_by_channel, layers.raw_webhooks):
        spark.catalog.refreshTable(table)
    assert diff(spark_rows(spark.table(layers.cost_per_booking_by_channel)), spark_rows(expected)) is None
    assert spark.table(layers.raw_webhooks).count() == len(files)


def test_the_report_can_be_started_from_the_command_line(spark, tmp_path, capsys):
    landing, spend = str(tmp_path / "landing"), str(tmp_path / "spend")
    land(landing, b.hand_worked_webhooks(spark).collect())
    b.hand_worked_spend(spark).write.parquet(spend)
    b.event_types(spark).write.parquet(str(tmp_path / "types"))
    assert main(["report", landing, str(tmp_path / "progress"), spend, str(tmp_path / "types"), "--bounded",
                 "--layers", "t_report_", "--location", str(tmp_path / "db")]) == 0
    assert "facebook_paid_ads" in capsys.readouterr().out
