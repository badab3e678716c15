"""Requests by address, made on the executors.

An *opener* requests one address and returns its status and text. ``http_get`` does so over HTTP;
pass another for stores with their own protocol or credentials.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Opener = Callable[[str, float], tuple[int, str | None]]

# Texts are handed to Spark once a task holds this many characters of them.
BATCH_CHARACTERS = 16_000_000

ANSWER = "url string, http_status int, body string, failure string"


def http_get(address: str, timeout: float) -> tuple[int, str | None]:
    """The status and text that an address answers with; raises when there is no answer."""
    import urllib.error
    import urllib.request

    try:
        answer = urllib.request.urlopen(address, timeout=timeout)
    except urllib.error.HTTPError as refused:
        answer = refused
    with answer:
        charset = answer.headers.get_content_charset() or "utf-8"
        # Only HTTP answers carry a status.
        return getattr(answer, "status", None) or 200, answer.read().decode(charset, errors="replace")


def request_all(addresses: DataFrame, partitions: int, timeout: float = 30.0, opener: Opener = http_get) -> DataFrame:
    """``(url, http_status, body, failure)`` for every distinct non-null ``url`` of ``addresses``.

    The addresses are dealt over ``partitions`` tasks, which is also how many are requested at a time.
    Where no answer came, ``http_status`` is NULL and ``failure`` holds the reason. A task passes texts
    on as they arrive and never holds more than a batch of them.
    """
    schema = pa.schema([("url", pa.string()), ("http_status", pa.int32()), ("body", pa.string()), ("failure", pa.string())])
    limit = BATCH_CHARACTERS

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Defined here so that it is shipped to the executors by value.
        answers: list[dict] = []
        held = 0
        for batch in batches:
            for address in batch.column("url").to_pylist():
                try:
                    status, body = opener(address, timeout)
                    answers.append({"url": address, "http_status": status, "body": body, "failure": None})
                    held += len(body or "")
                except Exception as reason:
                    answers.append({"url": address, "failure": f"{type(reason).__name__}: {reason}"})
                if held >= limit:
                    yield pa.RecordBatch.from_pylist(answers, schema=schema)
                    answers, held = [], 0
        yield pa.RecordBatch.from_pylist(answers, schema=schema)

    distinct = addresses.select("url").where(F.col("url").isNotNull()).distinct()
    return distinct.repartition(partitions, "url").mapInArrow(request, ANSWER)


def request_succeeded() -> Column:
    """True when an address answered with status 200 and a text."""
    return F.coalesce((F.col("http_status") == 200) & F.col("body").isNotNull(), F.lit(False))
