"""Web archives: write pages as WARC files, and read WARC files back record by record.

Every record is one gzip member, so an archive can be entered at any record. Pages whose payload
equals that of a page with a smaller id, and has at least ``least_shared`` bytes, become *revisit*
records that refer to it.

The reader goes through an archive in order. It inflates one member at a time in small pieces,
cuts the record by its ``Content-Length`` and compares the block with its digest. A damaged record
is reported with an ``error`` and reading goes on at the next member; nothing is skipped silently.

Spark has no writer for raw bytes, but its text writer puts out each value followed by a separator.
A gzip member ends with the top byte of its length, which is zero below 16 MB. The separator is a
zero byte and stands for it, so an archive is exactly its members, one after the other. A longer
record keeps its own last byte and is followed by one byte of zero padding, which gzip allows.

Defined results: a null payload is written as an empty one, a null address as the record's own
name; rows that repeat a page id are written each, and each is a revisit only if its own payload is
another page's too. A page without an id is written without one and never referred to. Further
columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import scratch_path, unique_name
from callcost.sources.tables import read_input

LEAST_SHARED_BYTES = 100
# Bounds the size of an archive, which a task holds when it reads it.
RECORDS_PER_ARCHIVE = 10_000
PIECE = 1 << 16
NAME = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "archive string, position long, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary, error string"
)


def _digest(data: bytes) -> str:
    return "sha256:" + base64.b32encode(hashlib.sha256(data).digest()).decode()


def gzip_record(record_id: str | None, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member; with ``refers_to`` it is a revisit and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block, record_id = http if refers_to else http + payload, record_id or ""
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{NAME}{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe="%/:?#[]@!$&'()*+,;=~") if uri else f"{NAME}{record_id}",
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{NAME}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    deflate = zlib.compressobj(wbits=31)
    return deflate.compress(head.encode() + block + b"\r\n\r\n") + deflate.flush()


def revisited(pages: DataFrame, least_shared: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``(page_id, digest, refers_to)``: pages whose payload a page with a smaller id has too, or any with an id if they have none."""
    digests = pages.where(F.octet_length("payload") >= least_shared).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return digests.join(first.where((F.col("n") > 1) & F.col("refers_to").isNotNull()), "digest").where(
        ~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   least_shared: int = LEAST_SHARED_BYTES, date: datetime | None = None) -> None:
    """Write every page as a record of the gzipped archives under ``path``."""
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = revisited(rows, least_shared).select(F.col("page_id").alias("id"), F.col("digest").alias("of"), "refers_to")
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = (gzip_record(None if r["page_id"] is None else str(r["page_id"]), r["url"], stamp, r["payload"],
                                None if r["refers_to"] is None else str(r["refers_to"])) for r in batch.to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([m[:-1] if m[-1] == 0 else m for m in made], pa.binary())], ["member"])

    (
        rows.join(shared, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left")
        .select("page_id", "url", "payload", "refers_to").mapInArrow(members, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)
    )


def _members(archive: bytes) -> Iterator[tuple[int, bytes, str | None]]:
    """``(position, inflated bytes, error)`` of every gzip member."""
    data, at = memoryview(archive), 0
    while at < len(data):
        if data[at] == 0:
            at += 1
            continue
        start, inflate, parts, error = at, zlib.decompressobj(wbits=31), [], None
        try:
            while not inflate.eof and at < len(data):
                piece = data[at:at + PIECE]
                parts.append(inflate.decompress(piece))
                at += len(piece) - len(inflate.unused_data)
            error = None if inflate.eof else "the archive ends within the record"
        except zlib.error as broken:
            error = f"the record can't be inflated: {broken}"
            following = archive.find(b"\x1f\x8b\x08", start + 1)
            at = following if following > 0 else len(data)
        yield start, b"".join(parts), error


def _parse(record: bytes, with_payload: bool) -> dict:
    """The fields of one inflated record; ``error`` says what is wrong with it."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    name = lambda key: fields[key].strip("<>").removeprefix(NAME) or None if key in fields else None
    out = {"record_id": name("warc-record-id"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": name("warc-refers-to")}
    length = fields.get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal():
        return out | {"error": "no WARC header with a content length"}
    block = rest[:int(length)]
    if len(block) < int(length) or rest[int(length):] != b"\r\n\r\n":
        return out | {"error": "the record's length differs from its content length"}
    if fields.get("warc-block-digest", _digest(block)) != _digest(block):
        return out | {"error": "the block differs from its digest"}
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = fields.get("warc-payload-digest")
    if out["record_type"] == "revisit":
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        raw = base64.b32decode(stated.partition(":")[2]) if stated else None
        return out | {"payload_bytes": int(size[1]) if size else None, "payload_digest": raw.hex() if raw else None}
    if stated and stated != _digest(payload):
        return out | {"error": "the payload differs from its digest"}
    return out | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(),
                  "payload": payload if with_payload else None}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``, in the columns of ``RECORD_SCHEMA``."""
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema
    names = schema.names

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for position, record, error in _members(content.as_py()):
                    row = {"error": error} if error else _parse(record, with_payload)
                    rows.append(dict.fromkeys(names) | {"archive": archive.as_py(), "position": position} | row)
                    held += len(row.get("payload") or b"") + 500
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from archives that this job writes to the shared folder."""
    path = scratch_path(spark, unique_name("archives"))
    write_archives(read_input(spark, tables_dir, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri", "error")
