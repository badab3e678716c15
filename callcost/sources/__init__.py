"""Readers for input tables, landed webhook files and spend downloads."""

from callcost.sources.requests import http_get, request_all
from callcost.sources.spend import (
    fallback_manifest,
    fetch_from_listing,
    fetch_urls,
    index_manifest,
    run_manifest,
)
from callcost.sources.tables import InputTables, read_input
from callcost.sources.webhooks import (
    landed_files_as_raw,
    read_json,
    read_json_documents,
    read_raw_files,
    stream_raw_files,
    with_file_lineage,
)

__all__ = [
    "InputTables",
    "fallback_manifest",
    "fetch_from_listing",
    "fetch_urls",
    "http_get",
    "index_manifest",
    "landed_files_as_raw",
    "read_input",
    "read_json",
    "read_json_documents",
    "read_raw_files",
    "request_all",
    "run_manifest",
    "stream_raw_files",
    "with_file_lineage",
]
