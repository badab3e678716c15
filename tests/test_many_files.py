"""Streams and scans over landing folders keep the names of landed files off the driver."""

from __future__ import annotations

from pathlib import Path

import builders as b
import pytest

from callcost.config import Layers
from callcost.sources import read_json_documents
from callcost.streaming import (
    cost_per_booking_stream,
    invitee_state_stream,
    run_until_stopped,
)


def land(folder: Path) -> str:
    # Made up for the test: two landed webhook files.
    (folder / "2024").mkdir(parents=True)
    for name in ("first", "second"):
        (folder / "2024" / f"{name}.json").write_text(f'{{"event": "{name}"}}', encoding="utf-8")
    return str(folder)


def test_progress_of_the_running_report_names_no_landed_file(spark, tmp_path):
    root, progress, spend = land(tmp_path / "landing"), tmp_path / "progress", str(tmp_path / "spend")
    b.hand_worked_spend(spark).write.parquet(spend)
    run_until_stopped(spark, cost_per_booking_stream(
        spark, root, spend, b.event_types(spark), Layers.isolated(spark, "many"), str(progress), bounded=True))
    seen = [p.read_text() for p in progress.glob("*/sources/*/*") if not p.name.startswith(".")]
    assert seen and not any("first.json" in text for text in seen)


def test_a_scan_of_documents_plans_no_landed_file(spark, tmp_path):
    documents = read_json_documents(spark, land(tmp_path / "landing"), str(tmp_path / "staging"))
    assert {r.event for r in documents.collect()} == {"first", "second"}
    assert not documents.inputFiles()
