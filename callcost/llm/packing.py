"""Compressed Arrow batches as values, so that many rows travel through a shuffle as one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def pack(batch: pa.RecordBatch | pa.Table, compressed: bool = True) -> bytes:
    """Rows as one value; compression only pays for those that are shuffled or stored."""
    out = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6) if compressed else None)
    with pa.ipc.new_stream(out, batch.schema, options=options) as stream:
        stream.write(batch)
    return out.getvalue().to_pybytes()


def unpack(column: Iterable[pa.BinaryScalar]) -> Iterator[pa.RecordBatch]:
    for packed in column:
        yield from pa.ipc.open_stream(packed.as_buffer())


def dealt_by(rows: DataFrame, key: str) -> DataFrame:
    """Rows shuffled by a key into as many tasks as the session says.

    Adaptive execution would take packed rows for little work and put them into few tasks.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
