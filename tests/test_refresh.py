"""Point-in-time refreshes of lasting tables, on hand-built inputs (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import builders as b
import pytest

from callcost.__main__ import main
from callcost.config import Layers
from callcost.jobs.refresh import monthly_layer_refresh


@pytest.fixture
def tables(spark, tmp_path):
    """A booking landed in March, one in April and one late that month; spend downloaded in both."""
    root = str(tmp_path / "tables")
    march = b.files(spark, [("a", json.dumps(b.booking(1)))], dt.datetime(2024, 3, 31, 23, 59))
    april = b.files(spark, [("b", json.dumps(b.booking(2))), ("c", json.dumps(b.booking(3, channel_type="view")))],
                    dt.datetime(2024, 4, 1))
    march.unionByName(april).write.parquet(f"{root}/webhook_files.parquet")
    b.event_types(spark).write.parquet(f"{root}/event_types.parquet")
    fb = "facebook_paid_ads"
    spend = [b.raw_spend(spark, [("d1.json", json.dumps([b.entry(1, fb, 30.0)]))], dt.datetime(2024, 3, 2)),
             b.raw_spend(spark, [("d2.json", json.dumps([b.entry(1, fb, 30.0), b.entry(2, fb, 10.0)]))], dt.datetime(2024, 4, 3))]
    spend[0].unionByName(spend[1]).write.parquet(f"{root}/spend_downloads.parquet")
    return root


MARCH = (dt.datetime(2024, 4, 1), "facebook_paid_ads", 1, 30.0, 30.0)
APRIL = [(dt.datetime(2024, 5, 1), "facebook_paid_ads", 2, 40.0, 20.0), (dt.datetime(2024, 5, 1), "youtube_paid_ads", 1, None, None)]


def published(spark, name):
    return sorted(map(tuple, spark.table(name).collect()))


def test_each_month_end_is_published_and_repeats_change_nothing(spark, tables):
    layers = Layers.isolated(spark, "t_monthly")
    assert sorted(map(tuple, monthly_layer_refresh(spark, tables, layers).collect())) == [MARCH, *APRIL]
    names = [layers.raw_webhooks, layers.webhook_flat, layers.campaign_spend_flat, layers.daily_calls_by_source,
             layers.cost_per_booking_by_channel, layers.published_cost_reports]
    before = [sorted(map(repr, spark.table(n).collect())) for n in names]
    last = 1714521600_000_000
    monthly_layer_refresh(spark, tables, layers, as_of=last)
    assert [sorted(map(repr, spark.table(n).collect())) for n in names] == before
    with pytest.raises(ValueError, match="later refresh"):
        monthly_layer_refresh(spark, tables, layers, as_of=last - 1)


def test_two_commands_refresh_the_same_tables(spark, tables, tmp_path, capsys):
    where = ["--layers", "t_lasting_", "--location", str(tmp_path / "warehouse")]
    assert main(["refresh", tables, "--as-of", "2024-04-01", *where]) == 0
    assert published(spark, "t_lasting_gold.cost_per_booking_by_channel") == [MARCH[1:]]
    # A later session knows nothing of the tables but their folder.
    for db in ("raw", "silver", "gold"):
        for t in spark.catalog.listTables(f"t_lasting_{db}"):
            kept = tmp_path / "warehouse" / f"t_lasting_{db}.db" / t.name
            kept.rename(kept.with_name("aside"))
            spark.sql(f"DROP TABLE t_lasting_{db}.{t.name}")
            kept.with_name("aside").rename(kept)
    assert main(["refresh", tables, "--as-of", "2024-05-01T00:00:00+00:00", *where]) == 0
    assert published(spark, "t_lasting_gold.cost_per_booking_by_channel") == [r[1:] for r in APRIL]
    assert published(spark, "t_lasting_gold.published_cost_reports") == [MARCH, *APRIL]
    assert spark.table("t_lasting_raw.raw_webhooks").count() == 3
    assert "refreshed_at" in capsys.readouterr().out
