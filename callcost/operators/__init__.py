"""Reusable DataFrame operators."""

from callcost.operators.audit import ingest_audit, preview, table_summary
from callcost.operators.export import export_csv, read_csv_as_text
from callcost.operators.graph import connected_components, drop_hub_keys, linked_components
from callcost.operators.joins import broadcast_if_bounded, full_outer_by_key, ratio_when_positive
from callcost.operators.merge import merge_into, replace_partitions
from callcost.operators.parse import explode_records, finite_or_null, parse_json_array
from callcost.operators.tables import (
    append_table,
    high_water_mark,
    newer_than_mark,
    read_mark,
    replace_table,
    table_exists,
    table_location,
)

__all__ = [
    "append_table",
    "broadcast_if_bounded",
    "connected_components",
    "drop_hub_keys",
    "explode_records",
    "export_csv",
    "finite_or_null",
    "full_outer_by_key",
    "high_water_mark",
    "ingest_audit",
    "linked_components",
    "merge_into",
    "newer_than_mark",
    "parse_json_array",
    "preview",
    "ratio_when_positive",
    "read_csv_as_text",
    "read_mark",
    "replace_partitions",
    "replace_table",
    "table_exists",
    "table_location",
    "table_summary",
]
