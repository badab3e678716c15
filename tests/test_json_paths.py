"""The parsed-document fast path reads exactly what get_json_object reads."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callcost.functions.json_paths import PARSED, json_path, webhook_field, with_parsed_webhook
from callcost.schemas import WEBHOOK_PATHS


def _mismatches(df):
    parsed = with_parsed_webhook(df.select("raw_json"))
    checks = [
        F.sum(F.when(~webhook_field(n, parsed=PARSED).eqNullSafe(json_path("raw_json", p)), 1).otherwise(0)).alias(n)
        for n, p in WEBHOOK_PATHS
    ]
    row = parsed.agg(*checks).first()
    return {k: v for k, v in row.asDict().items() if v}


def test_fast_path_equals_path_extraction_on_landed_files(spark, data_root):
    for folder in ("sf0.001", "odd"):
        files = spark.read.parquet(f"{data_root}/{folder}/webhook_files.parquet")
        assert _mismatches(files) == {}, folder


scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=8),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
)
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["answer", "uri", "x"]), inner, max_size=3)),
    max_leaves=6)
documents = st.fixed_dictionaries({}, optional={
    "event": values,
    "created_at": values,
    "created_by": values,
    "payload": st.fixed_dictionaries({}, optional={
        "email": values, "rescheduled": values, "uri": values,
        "questions_and_answers": st.one_of(st.lists(values, max_size=3), values),
        "tracking": st.dictionaries(st.sampled_from(["utm_source", "utm_term"]), values, max_size=2),
        "scheduled_event": st.dictionaries(st.sampled_from(["start_time", "event_type", "uri"]), values),
    }),
})


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(documents, min_size=1, max_size=20), st.booleans())
def test_fast_path_equals_path_extraction_on_generated_documents(spark, docs, pretty):
    # Documents are generated at random for the test, including wrongly typed fields.
    texts = [json.dumps(d, indent=2 if pretty else None) for d in docs]
    df = spark.createDataFrame([(t,) for t in texts], "raw_json string")
    assert _mismatches(df) == {}
