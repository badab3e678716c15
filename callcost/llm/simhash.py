"""SimHash near-duplicate detection with covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint: the bitwise majority of the XXH64 hashes of its word
shingles. Texts whose fingerprints differ in at most ``radius`` bits are linked, and linked texts
form groups.

Finding the links without comparing everything uses *covering* bit masks. Bit ``i`` carries a
vector ``m(i)`` of ``radius + 1`` bits, and there is one mask for every non-zero vector ``v``: it
keeps the bits whose ``m(i)`` has an odd inner product with ``v``. The at most ``radius`` vectors
of two fingerprints' differing bits cannot span all ``radius + 1`` dimensions, so some ``v`` is
orthogonal to all of them and its mask hides every difference: each pair within the radius
shares a masked value in at least one table. No link is left to chance.

A masked value keeps about half of the bits, so a dense cluster of near copies can share one.
Masked values held by more fingerprints than ``bucket_limit`` are masked a second time over the
remaining bits, which proves a bound of 2**17 fingerprints for every bucket that a task holds.
Inside a bucket only a spanning forest of links is emitted, never all pairs.

Defined results: a null, empty or blank text has fingerprint zero and is linked like any other;
repeated rows and equal fingerprints are one group; further columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.llm.rows import row_key
from callcost.operators import linked_components
from callcost.sources.tables import read_input

SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
HASH_SEED = 42
# Words hashed at a time, so that one huge text needs no more memory than many small ones.
WORDS_AT_ONCE = 1 << 17
# Distinct fingerprints under one masked value above which it is masked a second time.
BUCKET_LIMIT = 1 << 16


def _word_blocks(data: bytes, size: int) -> Iterator[list[bytes]]:
    """The words of a text in blocks that overlap by ``size - 1`` words."""
    tail: list[bytes] = []
    while data:
        words = data.split(None, WORDS_AT_ONCE)
        data = words.pop() if len(words) > WORDS_AT_ONCE else b""
        yield tail + words
        tail = (tail + words)[-(size - 1):] if size > 1 else []


def text_fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: bit b is set when over half of the shingle hashes set it."""
    ones, total = np.zeros(64, dtype=np.int64), 0
    for words in _word_blocks((text or "").encode().lower(), size):
        if not words or total and len(words) < size:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        last = ends[min(size, len(words)) - 1:]
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last.tolist())),
            dtype=np.uint64, count=len(last),
        )
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
        total += len(last)
    return sum(1 << b for b in np.flatnonzero(2 * ones > total).tolist())


def fingerprint_column(text: str, size: int = SHINGLE_WORDS):
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, size) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return fingerprints(F.col(text))


def covering_masks(radius: int, bits: int = 64, among: int | None = None) -> list[int]:
    """``2**(radius + 1) - 1`` masks over ``bits`` bits that cover every pair within ``radius``.

    ``among`` restricts them to the set bits of that number. The vectors are dealt out evenly, so
    every mask keeps about half of the bits.
    """
    places = [b for b in range(bits) if among is None or among >> b & 1]
    vectors = range(1, 1 << (radius + 1))
    carried = {b: vectors[k % len(vectors)] for k, b in enumerate(places)}
    return [sum(1 << b for b, m in carried.items() if (m & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masked(prints: DataFrame, masks: list[int]) -> DataFrame:
    """``(tbl, key, fp)``: every fingerprint under every mask."""
    table = F.posexplode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks])).alias("tbl", "mask")
    return prints.select("fp", table).select("tbl", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp")


def _masked_again(crowded: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Crowded buckets split by a second family of masks over the bits that the first one hid."""
    family = [
        F.array(*[F.lit(_signed(m | second)).cast("long")
                  for second in covering_masks(radius, among=~m & (1 << 64) - 1)])
        for m in masks
    ]
    split = F.posexplode(F.get(F.array(*family), F.col("tbl"))).alias("again", "mask")
    return crowded.select("fp", "tbl", split).select(
        ((F.col("tbl") + 1) * 1000 + F.col("again")).cast("int").alias("tbl"),
        F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp",
    )


def spanning_links(prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that connect the same groups as all pairs within ``radius`` would.

    A breadth-first walk compares each fingerprint only with those not reached yet, so a dense
    cluster is used up after a few comparisons.
    """
    left, right = [], []
    waiting = prints
    while len(waiting) > 1:
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            at = frontier.pop()
            near = np.bitwise_count(waiting ^ at) <= radius
            if near.any():
                found = waiting[near]
                left += [int(at)] * len(found)
                right += found.tolist()
                frontier += list(found)
                waiting = waiting[~near]
    return left, right


def _bucket_links(radius: int):
    """Reads ``(tbl, key, fp)`` sorted by bucket and yields links within each bucket."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = None
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            if open_rows is not None:
                rows = [np.concatenate(x) for x in zip(open_rows, rows)]
            cuts = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            if not len(cuts):
                open_rows = rows
                continue
            open_rows = [x[cuts[-1]:].copy() for x in rows]
            yield from _links_of(rows[2][:cuts[-1]], cuts[:-1], radius)
        if open_rows is not None:
            yield from _links_of(open_rows[2], np.array([], dtype=np.int64), radius)

    return links


def _links_of(prints: np.ndarray, cuts: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    starts = np.concatenate(([0], cuts))
    sizes = np.diff(np.concatenate((starts, [len(prints)])))
    twos = starts[sizes == 2]
    close = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= radius] if len(twos) else twos
    left, right = prints[close].tolist(), prints[close + 1].tolist() if len(close) else []
    for a, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        more = spanning_links(prints[a:a + n], radius)
        left += more[0]
        right += more[1]
    if left:
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def fingerprint_links(prints: DataFrame, radius: int = MAX_DIFFERING_BITS,
                      bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``(a, b)``: links that join every two of the distinct fingerprints ``fp`` within ``radius``."""
    masks = covering_masks(radius)
    buckets = _masked(prints, masks)
    crowded = (
        buckets.groupBy("tbl", "key").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > bucket_limit).select("tbl", "key").checkpoint(eager=True)
    )
    if not crowded.isEmpty():
        dense = _masked_again(buckets.join(crowded, ["tbl", "key"], "left_semi"), masks, radius)
        buckets = buckets.join(crowded, ["tbl", "key"], "left_anti").unionByName(dense)
    return (
        buckets.repartition("tbl", "key").sortWithinPartitions("tbl", "key")
        .mapInArrow(_bucket_links(radius), "a long, b long").distinct()
    )


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          size: int = SHINGLE_WORDS, radius: int = MAX_DIFFERING_BITS,
                          bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    ``fingerprint`` is a signed 64-bit number and ``component_id`` the smallest id reachable over
    links. Copies share a fingerprint, so only distinct fingerprints are compared.
    """
    scratch_root(docs.sparkSession)
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(text, size).alias("fp")).checkpoint(eager=True)
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint(eager=True)
    linked = linked_components(fingerprint_links(first.select("fp"), radius, bucket_limit), "a", "b")
    member = first.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = member.join(smallest, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every group of near copies, unchanged: that with the smallest id.

    One row stays also where rows repeat or have no id.
    """
    rows = docs.select(row_key(docs[doc_id], docs[text]).alias("_row"), docs[text].alias("_text"), F.struct(*[docs[c] for c in docs.columns]).alias("_doc"))
    first = near_duplicate_groups(rows, "_row", "_text").select(F.col("component_id").alias("_row")).distinct()
    # Only repeated rows share a key.
    repeated = W.partitionBy("_row").orderBy("_row")
    kept = rows.select("_row", "_doc").join(first, "_row", "left_semi").withColumn("_n", F.row_number().over(repeated)).where("_n = 1")
    return kept.select(*[F.col("_doc")[c].alias(c) for c in docs.columns])


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_input(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
