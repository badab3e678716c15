"""Input that must not be lost: late files, odd listings, odd dates; and sums past 64 bits."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from callcost.config import Layers, unique_name
from callcost.functions.instants import parse_instant
from callcost.functions.json_paths import is_json
from callcost.operators import export_csv, read_csv_as_text
from callcost.plans.access import run_sql
from callcost.plans.spend import merge_latest_spend
from callcost.plans.webhooks import webhook_quarantine
from callcost.sources import read_json_documents
from callcost.sources.spend import index_manifest


def test_a_scalar_in_the_index_spares_the_other_files(spark):
    body = '{"files": [{"name": "f.json"}, 5, {"name": "g.json", "url": "http://x.example/g"}]}'
    rows = [(1, 7, "http://a.example/d/file_index.json", dt.datetime(2024, 3, 1), 200, body)]
    fetched = spark.createDataFrame(
        rows, "fetch_id long, account_id long, index_url string, fetched_at timestamp, http_status int, body string")
    found = {(r.name, r.url) for r in index_manifest(fetched).collect()}
    assert found == {("f.json", "http://a.example/d/f.json"), (None, None), ("g.json", "http://x.example/g")}


def test_entries_without_a_date_survive_later_merges(spark):
    table = unique_name("latest_spend")
    schema = "spend_date string, marketing_channel string, daily_spend double, download_timestamp timestamp, source_file string"
    for day, amount in (("", 1.0), (None, 2.0), ("", 1.0), ("2024-03-01", 3.0)):
        merge_latest_spend(spark, table, spark.createDataFrame([(day, "a", amount, dt.datetime(2024, 3, 2), "f")], schema))
    found = {(r.spend_date, r.daily_spend) for r in spark.table(table).collect()}
    assert found == {("", 1.0), (None, 2.0), ("2024-03-01", 3.0)}


def test_instants_without_seconds_and_braces_in_sql(spark):
    at = spark.range(1).select(F.unix_seconds(parse_instant(F.lit("2024-03-01T10:00Z")))).first()[0]
    assert at == 1709287200
    assert run_sql(spark, "SELECT '2024' RLIKE '^[0-9]{4}$' AS year", Layers()).first().year


def test_mean_lead_time_of_bookings_whose_sum_passes_64_bits(spark):
    from callcost.plans.bookings import booking_lead_time_by_channel

    many = spark.range(2000).select(
        F.lit("c").alias("marketing_campaign"), F.lit("9999-01-01T00:00:00Z").alias("event_start_time"),
        F.lit("0001-01-02T00:00:00Z").alias("webhook_received_at"))
    row = booking_lead_time_by_channel(many).first()
    assert row.avg_lead_hours == row.max_lead_hours > 8e7


def test_line_breaks_in_csv_fields_stay_in_their_row(spark, tmp_path):
    export_csv(spark.createDataFrame([("a\nb", "1")], "label string, n string"), str(tmp_path / "out"))
    assert [tuple(r) for r in read_csv_as_text(spark, str(tmp_path / "out"), ["label", "n"]).collect()] == [("a\nb", "1")]


def test_only_one_whole_json_value_counts_as_json(spark):
    good = ['{"event": "x"}', ' [1, 2] ', "null", '"a"', "3", '{"a": 1, "a": 2}', "{}", "[]"]
    bad = ["", " ", "{'event': 'x'}", '{"event": "x"} trailing', '{"event": "a\nb"}', '{"a": 1}, {"b": 2}',
           '{"a": 1}, "k": 2', '{"a": 1}] x', '{"a": 1}} x', "1, 2", '{"a": NaN}', "{", "x"]
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "raw_json string, valid boolean")
    assert [r.raw_json for r in rows.where(is_json("raw_json") != F.col("valid")).collect()] == []
    files = rows.selectExpr("raw_json", "raw_json AS file_path", "1L AS file_size_bytes", "current_timestamp() AS modified_at")
    reasons = {r.file_path: r.reason for r in webhook_quarantine(files).collect()}
    assert {t for t, reason in reasons.items() if reason == "not_json"} == {t for t in bad if t.strip()}


def test_documents_with_repeated_keys_are_scanned(spark, tmp_path):
    texts = ['{"event": "a", "n": 1}', '{"event": "b", "event": "c"}', '[{"event": "d"}, {"event": "e"}]', "not json"]
    (tmp_path / "in").mkdir()
    for k, text in enumerate(texts):
        (tmp_path / "in" / f"{k}.json").write_text(text, encoding="utf-8")
    rows = read_json_documents(spark, str(tmp_path / "in"), str(tmp_path / "staging")).collect()
    assert sorted((r.event or "", r._corrupt_record or "") for r in rows) == [
        ("", "not json"), ("a", ""), ("c", ""), ("d", ""), ("e", "")]
