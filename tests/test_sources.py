"""Batch readers of landing folders: whole files as text, and JSON with a declared schema."""

from __future__ import annotations

import json
import time
from callcost.sources import read_json, read_raw_files


def _land(tmp_path):
    # Made up for the test: two landed webhook files, one pretty-printed, in nested folders.
    first = tmp_path / "landing" / "2024" / "03" / "01" / "a.json"
    second = tmp_path / "landing" / "2024" / "03" / "02" / "b.json"
    for path, doc, indent in ((first, {"event": "invitee.created", "n": 1}, 2), (second, {"event": "x", "n": 2}, None)):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(doc, indent=indent), encoding="utf-8")
    return tmp_path / "landing", first, second


def test_whole_files_are_one_row_each_with_their_location(spark, tmp_path):
    root, first, second = _land(tmp_path)
    rows = {r.source_file.rsplit("/", 1)[-1]: r for r in read_raw_files(spark, str(root)).collect()}
    assert set(rows) == {"a.json", "b.json"}
    assert rows["a.json"].raw_json == first.read_text(encoding="utf-8")
    assert rows["a.json"].source_file.startswith("file:") and rows["a.json"].file_size_bytes is None


def test_json_read_with_a_declared_schema(spark, tmp_path):
    root, _, _ = _land(tmp_path)
    df = read_json(spark, str(root), schema="event string, n bigint")
    assert sorted((r.event, r.n) for r in df.collect()) == [("invitee.created", 1), ("x", 2)]
