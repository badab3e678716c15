"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

from callcost.__main__ import available_jobs, main


def test_cli_lists_every_job(capsys):
    jobs = available_jobs()
    assert {"cost_per_booking_by_channel", "webhook_flat", "spend_ingest_run", "daily_spend_forecast"} <= set(jobs)
    assert main(["list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(jobs)


def test_cli_writes_a_job_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "spend")
    assert main(["spend_by_channel", sf_small, "--output", out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).count() > 0
