"""A key that tells the rows of a document table apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(doc_id: Column | str, text: Column | str) -> Column:
    """Differs between rows that differ in id or text, also when ids are null or repeated.

    Keys are never null and sort by id; rows without an id come last.
    """
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), F.xxhash64(text).alias("text"))
