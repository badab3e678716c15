"""Incremental loads, upserts and ingestion runs on hand-built inputs (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import builders as b
import pytest
from pyspark.sql import functions as F

from callcost.__main__ import main
from callcost.config import Layers
from callcost.operators import append_table, ingest_audit
from callcost.plans import ingest as ig
from callcost.sources import fetch_urls
from callcost.plans import spend as sp
from callcost.plans import state as st
from callcost.schemas import RAW_CAMPAIGN_DATA, SPEND_OBJECTS

SPEND_INDEX = "fetch_id bigint, account_id bigint, index_url string, fetched_at timestamp, http_status int, body string"
BASE = "https://spend.example.test/acct-7/"


def test_incremental_spend_load_appends_only_past_the_mark(spark):
    layers = Layers.isolated(spark, "t_incr")
    first = b.hand_worked_spend(spark)
    append_table(first, layers.raw_campaign_data)
    loaded = sp.load_campaign_spend_flat(spark, layers.raw_campaign_data, layers.campaign_spend_flat)
    assert loaded.count() == 9
    again = sp.load_campaign_spend_flat(spark, layers.raw_campaign_data, layers.campaign_spend_flat)
    assert again.count() == 0
    # A late row stamped exactly at the mark is never loaded; a newer one is.
    mark = first.first().download_timestamp
    body = json.dumps([b.entry(5, "facebook_paid_ads", 7.0)])
    append_table(b.raw_spend(spark, [("late.json", body)], ts=mark), layers.raw_campaign_data)
    append_table(b.raw_spend(spark, [("new.json", body)], ts=mark + dt.timedelta(hours=1)), layers.raw_campaign_data)
    third = sp.load_campaign_spend_flat(spark, layers.raw_campaign_data, layers.campaign_spend_flat)
    assert [r.source_file for r in third.collect()] == ["new.json"]
    assert spark.table(layers.campaign_spend_flat).count() == 10


def test_empty_table_audit_has_zero_files_and_null_sums(spark):
    empty = spark.createDataFrame([], RAW_CAMPAIGN_DATA)
    assert tuple(ingest_audit(empty).first()) == (0, None, None, None)


def _index(spark, rows):
    return spark.createDataFrame(rows, SPEND_INDEX)


def _objects(spark, names, modified=dt.datetime(2024, 3, 2, 0, 0)):
    rows = [(BASE + n, 7, n, f'[{{"date": "2024-03-01", "channel": "x", "spend": {i}}}]', 40, modified)
            for i, n in enumerate(names)]
    return spark.createDataFrame(rows, SPEND_OBJECTS)


def test_broken_index_falls_back_to_seven_days(spark):
    fetched = dt.datetime(2024, 3, 2, 6, 30)
    index = _index(spark, [(1, 7, BASE + "file_index.json", fetched, 200, '{"files": [')])
    names = [r.name for r in ig.spend_fallback_manifest(index).orderBy("days_back").collect()]
    assert names == [f"spend_data_2024-{d}.json" for d in
                     ["03-01", "02-29", "02-28", "02-27", "02-26", "02-25", "02-24"]]
    assert ig.spend_index_manifest(index).count() == 0


def test_empty_index_is_not_a_failure(spark):
    fetched = dt.datetime(2024, 3, 2, 6, 30)
    index = _index(spark, [(1, 7, BASE + "file_index.json", fetched, 200, "{}"),
                           (2, 7, BASE + "file_index.json", fetched, 200, '{"files": []}')])
    assert ig.spend_fallback_manifest(index).count() == 0
    assert ig.spend_index_manifest(index).count() == 0


def test_entries_without_url_or_name_and_missing_files(spark):
    fetched = dt.datetime(2024, 3, 3, 6, 30)
    body = json.dumps({"files": [{"name": "a.json"}, {"url": BASE + "b.json"},
                                 {"name": "c.json", "url": BASE + "c.json"}, {"name": "gone.json"}]})
    index = _index(spark, [(1, 7, BASE + "file_index.json", fetched, 200, body)])
    objects = _objects(spark, ["a.json", "b.json", "c.json"])
    got = {(r.name, r.url, r.error) for r in ig.spend_file_fetch(index, objects).collect()}
    assert got == {("a.json", BASE + "a.json", None), (None, BASE + "b.json", "no_name"),
                   ("c.json", BASE + "c.json", None), ("gone.json", BASE + "gone.json", "not_found")}
    failures = ig.spend_fetch_failures(index, objects).first()
    assert (failures.listed, failures.fetched, failures.failed) == (4, 2, 2)
    assert failures.failed_names == [None, "gone.json"]


def test_ingestion_writes_nothing_when_every_file_is_missing(spark):
    layers = Layers.isolated(spark, "t_ingest")
    fetched = dt.datetime(2024, 3, 3, 6, 30)
    index = _index(spark, [(1, 7, BASE + "file_index.json", fetched, 500, None)])
    result = ig.ingest_spend(spark, index, _objects(spark, []), layers.raw_campaign_data)
    assert not result.wrote
    assert not spark.catalog.tableExists(layers.raw_campaign_data)


def test_ingested_size_counts_characters(spark):
    layers = Layers.isolated(spark, "t_chars")
    fetched = dt.datetime(2024, 3, 3, 6, 30)
    index = _index(spark, [(1, 7, BASE + "file_index.json", fetched, 200, '{"files": [{"name": "u.json"}]}')])
    objects = spark.createDataFrame([(BASE + "u.json", 7, "u.json", "é😀", 6, dt.datetime(2024, 3, 1))], SPEND_OBJECTS)
    result = ig.ingest_spend(spark, index, objects, layers.raw_campaign_data)
    assert result.wrote
    assert [r.file_size_bytes for r in spark.table(layers.raw_campaign_data).collect()] == [2]


def test_invitee_state_merges_in_any_batches_and_ignores_reruns(spark):
    files = b.hand_worked_webhooks(spark)
    etypes = b.event_types(spark)
    one = Layers.isolated(spark, "t_state_a")
    table_a = f"{one.silver}.invitees"
    st.merge_invitee_state(spark, table_a, files, etypes)
    paths = [r.file_path for r in files.select("file_path").collect()]
    two = Layers.isolated(spark, "t_state_b")
    table_b = f"{two.silver}.invitees"
    for part in (paths[4:], paths[:4], paths[:4]):
        st.merge_invitee_state(spark, table_b, files.where(F.col("file_path").isin(part)), etypes)
    a = sorted(st.invitee_current_state(spark.table(table_a)).collect())
    bb = sorted(st.invitee_current_state(spark.table(table_b)).collect())
    assert a == bb
    by_uri = {r.invitee_uri: r for r in a}
    canceled = by_uri["https://example.test/invitees/3"]
    assert canceled.state == "canceled" and canceled.deliveries == 2
    assert by_uri["https://example.test/invitees/1"].deliveries == 2


def test_repair_adds_what_incremental_loads_skipped_once(spark, tmp_path, capsys):
    layers = Layers.named("t_repair_", str(tmp_path / "db"))
    layers.create(spark)
    body = json.dumps([b.entry(5, "facebook_paid_ads", 7.0), b.entry(5, None, None)])
    loaded = b.raw_spend(spark, [("a.json", body)], dt.datetime(2024, 3, 9))
    undated = b.raw_spend(spark, [("none.json", body)]).withColumn("download_timestamp", F.lit(None).cast("timestamp"))
    old = b.raw_spend(spark, [("old.json", body), ("empty.json", "[]")], dt.datetime(1800, 1, 1))
    append_table(loaded, layers.raw_campaign_data)
    sp.load_campaign_spend_flat(spark, layers.raw_campaign_data, layers.campaign_spend_flat)
    # The loaded file was downloaded twice more in the same run, which the mark hides.
    for late in (loaded, loaded, undated, old):
        append_table(late, layers.raw_campaign_data)
    command = ["repair-spend", "--layers", "t_repair_", "--location", str(tmp_path / "db")]
    assert main(command) == 0
    files = [r.source_file for r in spark.table(layers.campaign_spend_flat).collect()]
    assert {f: files.count(f) for f in files} == {"a.json": 6, "none.json": 2, "old.json": 2}
    assert main(command) == 0
    assert sp.load_campaign_spend_flat(spark, layers.raw_campaign_data, layers.campaign_spend_flat).count() == 0
    assert spark.table(layers.campaign_spend_flat).count() == 10
    assert "added_entries" in capsys.readouterr().out


def test_an_interrupted_invitee_merge_is_completed_by_repeating_it(spark, monkeypatch):
    files, etypes = b.hand_worked_webhooks(spark), b.event_types(spark)
    clean = f"{Layers.isolated(spark, 't_state_clean').silver}.invitees"
    expected = sorted(st.invitee_current_state(st.merge_invitee_state(spark, clean, files, etypes)).collect())
    for step in ("append_table", "replace_partitions"):
        table = f"{Layers.isolated(spark, 't_state_cut').silver}.invitees"
        st.merge_invitee_state(spark, table, files.limit(3), etypes)
        write = getattr(st, step)

        def cut_short(*args, **kwargs):
            write(*args, **kwargs)
            raise RuntimeError("cut short for the test")

        with monkeypatch.context() as m:
            m.setattr(st, step, cut_short)
            with pytest.raises(RuntimeError):
                st.merge_invitee_state(spark, table, files, etypes)
        for _ in range(2):
            merged = st.merge_invitee_state(spark, table, files, etypes)
            assert sorted(st.invitee_current_state(merged).collect()) == expected, step


def test_latest_spend_keeps_the_newest_download(spark):
    fb = "facebook_paid_ads"
    old = b.raw_spend(spark, [("d1.json", json.dumps([b.entry(1, fb, 10.0)]))], ts=dt.datetime(2024, 3, 2))
    new = b.raw_spend(spark, [("d2.json", json.dumps([b.entry(1, fb, 12.0)]))], ts=dt.datetime(2024, 3, 3))
    layers = Layers.isolated(spark, "t_latest")
    table = f"{layers.silver}.latest"
    sp.merge_latest_spend(spark, table, sp.campaign_spend_flat(new))
    sp.merge_latest_spend(spark, table, sp.campaign_spend_flat(old))
    rows = sp.spend_latest_view(spark.table(table)).collect()
    assert [(r.daily_spend, r.source_file, r.versions) for r in rows] == [(12.0, "d2.json", 2)]


def test_latest_spend_merges_touch_only_their_partitions_and_keep_null_dates(spark):
    fb = "facebook_paid_ads"
    undated = json.dumps([{"date": None, "channel": fb, "spend": 5.0}, b.entry(1, fb, 10.0)])
    april = json.dumps([{"date": "2024-04-02", "channel": fb, "spend": 7.0}])
    first = b.raw_spend(spark, [("d1.json", undated)], ts=dt.datetime(2024, 3, 2))
    second = b.raw_spend(spark, [("d2.json", april)], ts=dt.datetime(2024, 4, 3))
    third = b.raw_spend(spark, [("d3.json", json.dumps([{"date": None, "channel": fb, "spend": 6.0}]))],
                        ts=dt.datetime(2024, 4, 4))
    layers = Layers.isolated(spark, "t_parts")
    table = f"{layers.silver}.latest"
    for batch in (first, second, third):
        sp.merge_latest_spend(spark, table, sp.campaign_spend_flat(batch))
    rows = {r.spend_date: (r.daily_spend, r.versions) for r in sp.spend_latest_view(spark.table(table)).collect()}
    assert rows == {None: (6.0, 2), "2024-03-01": (10.0, 1), "2024-04-02": (7.0, 1)}


def test_url_fetch_downloads_on_executors_and_reports_failures(spark, tmp_path):
    good = tmp_path / "spend_data_2024-03-01.json"
    good.write_text('[{"date": "2024-03-01", "channel": "x", "spend": 1.5}]', encoding="utf-8")
    rows = [(1, 7, good.name, good.as_uri(), False), (1, 7, "missing.json", (tmp_path / "missing.json").as_uri(), False),
            (1, 7, None, good.as_uri(), False)]
    manifest = spark.createDataFrame(rows, "fetch_id bigint, account_id bigint, name string, url string, "
                                           "is_fallback_generated boolean")
    got = {(r.name, r.error is None, r.body) for r in fetch_urls(manifest, partitions=2).collect()}
    assert (good.name, True, good.read_text(encoding="utf-8")) in got
    assert ("missing.json", False, None) in got
    assert (None, False, None) in got
