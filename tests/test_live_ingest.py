"""Spend requested by address: index first, then its files, with a made-up store answering."""

from __future__ import annotations

import datetime as dt
import json

from callcost.__main__ import main
from callcost.config import Layers
from callcost.plans.ingest import ingest_live_spend
from callcost.sources import requests

BASE = "https://spend.example.test/"
RUN = dt.datetime(2024, 3, 2, 6, 30)


def store(answers):
    """An opener that knows these addresses only."""

    def opener(address, timeout):
        if address not in answers:
            raise ConnectionError(f"no answer from {address}")
        return answers[address]

    return opener


def test_index_fallback_and_failures(spark, monkeypatch):
    # One text at a time fills a batch, so answers come back in many.
    monkeypatch.setattr(requests, "BATCH_CHARACTERS", 1)
    good, broken, silent = BASE + "good/file_index.json", BASE + "broken/file_index.json", BASE + "silent/file_index.json"
    index = {"files": [{"name": "a.json"}, {"name": "a.json"}, {"name": "gone.json"}, {"url": BASE + "good/a.json"},
                       {"name": "down.json"}]}
    answers = {
        good: (200, json.dumps(index)), broken: (503, json.dumps(index)), BASE + "good/a.json": (200, "[é]"),
        BASE + "good/down.json": (500, "sorry"), BASE + "broken/spend_data_2024-02-29.json": (200, ""),
    }
    accounts = spark.createDataFrame([(u, RUN) for u in (good, broken, silent)], "index_url string, run_at timestamp")
    table = Layers.isolated(spark, "t_live").raw_campaign_data
    result = ingest_live_spend(spark, accounts, table, partitions=3, opener=store(answers))

    rows = sorted([(r.url.removeprefix(BASE), r.name, r.error, r.body) for r in result.fetched.collect() if "good" in r.url], key=repr)
    assert rows == [
        ("good/a.json", "a.json", None, "[é]"), ("good/a.json", "a.json", None, "[é]"), ("good/a.json", None, "no_name", None),
        ("good/down.json", "down.json", "not_found", None), ("good/gone.json", "gone.json", "not_found", None)]
    reasons = {r.name: r.failure for r in result.fetched.where("error = 'not_found' and url like '%good%'").collect()}
    assert reasons["down.json"] == "status 500" and reasons["gone.json"].startswith("ConnectionError")

    kept = sorted(map(tuple, spark.table(table).select("source_file", "file_size_bytes", "download_timestamp", "is_fallback_generated").collect()))
    assert kept == [("a.json", 3, RUN, False), ("a.json", 3, RUN, False), ("spend_data_2024-02-29.json", 0, RUN, True)]
    failures = {r.index_url: (r.is_fallback, r.listed, r.fetched, r.failed) for r in spark.table(f"{table}_failures").collect()}
    assert failures == {good: (False, 5, 2, 3), broken: (True, 7, 1, 6), silent: (True, 7, 0, 7)}
    (audit,) = spark.table(f"{table}_audits").collect()
    assert (audit.total_files, audit.total_size_bytes, audit.fallback_files) == (3, 6, 1)


def test_ingestion_from_the_command_line(spark, tmp_path, capsys):
    # Made-up account folder, addressed by file URLs.
    (tmp_path / "acct").mkdir()
    (tmp_path / "acct" / "file_index.json").write_text(json.dumps({"files": [{"name": "day.json"}, {"name": "gone.json"}]}))
    (tmp_path / "acct" / "day.json").write_text('[{"date": "2024-03-01", "channel": "x", "spend": 1.5}]')
    listed = tmp_path / "accounts.txt"
    listed.write_text((tmp_path / "acct" / "file_index.json").as_uri() + "\n\n")
    command = ["ingest", "--index-list", str(listed), "--requests", "2", "--layers", "t_cli_", "--location", str(tmp_path / "db")]
    assert main(command) == 0 and main(command) == 0
    assert "total_files" in capsys.readouterr().out
    assert [r.source_file for r in spark.table("t_cli_raw.raw_campaign_data").collect()] == ["day.json"] * 2
    assert [r.total_files for r in spark.table("t_cli_raw.raw_campaign_data_audits").orderBy("audited_at").collect()] == [1, 2]
