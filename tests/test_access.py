"""Ad-hoc SQL over layer tables, and the CSV export of a report."""

from __future__ import annotations

from callcost.config import Layers
from callcost.operators import append_table, export_csv, read_csv_as_text
from callcost.plans.access import run_sql


def test_sql_names_layers_and_binds_parameters(spark):
    layers = Layers.isolated(spark, "t_sql")
    rows = [("facebook_paid_ads", 3, 150.0, 50.0), ("tiktok_paid_ads", 1, None, None)]
    schema = "marketing_channel string, total_booked_calls bigint, total_spend double, cost_per_booking double"
    append_table(spark.createDataFrame(rows, schema), layers.cost_per_booking_by_channel)
    text = """
    WITH paid AS (SELECT * FROM {gold}.cost_per_booking_by_channel WHERE total_booked_calls >= :least)
    SELECT marketing_channel FROM paid ORDER BY marketing_channel
    """
    assert [r[0] for r in run_sql(spark, text, layers, {"least": 2}).collect()] == ["facebook_paid_ads"]


def test_csv_export_quotes_only_when_needed(spark, tmp_path):
    # Made up for the test: labels with a comma, a quote and surrounding spaces.
    rows = [('a,b', 1.5), ('say "hi"', None), (" padded ", 2.0)]
    df = spark.createDataFrame(rows, "label string, value double")
    path = str(tmp_path / "out")
    export_csv(df, path, single_file=True)
    lines = sorted(open(next((tmp_path / "out").glob("part-*.csv")), encoding="utf-8").read().splitlines())
    assert lines == sorted(["label,value", '"a,b",1.5', '"say ""hi""",', " padded ,2.0"])
    back = sorted(tuple(r) for r in read_csv_as_text(spark, path, ["label", "value"]).collect())
    assert back == sorted([("a,b", "1.5"), ('say "hi"', None), (" padded ", "2.0")])
