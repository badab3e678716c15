"""Removal of repeated passages with a family of suffix arrays that grows batch by batch.

Every byte of a document goes that lies in a passage of ``length`` bytes which an earlier document
(one with a smaller id) has too. Documents arrive in batches, earlier ids first:

1. a new batch gets a suffix array;
2. it is scanned together with the arrays of the existing levels for beginnings that two
   documents share;
3. only there are whole passages compared, and what repeats an earlier document is removed;
4. the array becomes a level. Two levels of equal size merge into one of twice the size, so n
   batches leave at most log2(n) + 1 levels and each suffix is rewritten log2(n) times.

The arrays are sparse. Of the 27 beginnings of 24 bytes inside a passage of 50, the one with the
smallest hash stands for it. Neighbouring passages mostly have the same one, so a text is a row of
runs: up to 27 passages in a row with one beginning, about one run in 14 bytes. Equal passages
always lie in runs of the same beginning. An array lists the hashes of the beginnings in order,
dealt out over ``buckets``, and a block of documents lists a beginning at most twice however often
it occurs: once, and once more if several of its documents have it.

Only the texts of runs whose beginning another document has are compared, each different text once
a block; what comes back to a block is one bit for each passage of such a run. Passages are compared
by a 64-bit hash of all their bytes.

A task reads a bucket whole, so their number follows from the bytes of text the index will hold: one
for every ``BUCKET_BYTES``. Where most passages have copies, a bucket compares about as many of them
as it has bytes of text. Everything else is bounded by the blocks, of some megabytes of text each.

Defined results: a null text is empty; documents shorter than ``length`` stay whole; rows that
repeat an id are no earlier than each other; rows without an id come after all others; columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import scratch_path, unique_name
from callcost.llm.packing import dealt_by, pack, unpack
from callcost.sources.tables import read_input

LENGTH = 50
BEGINNING = 24
# The least number of buckets, and the text that one stands for in larger corpora.
BUCKETS = 64
BUCKET_BYTES = 16 << 20
BATCHES = 2
BLOCK_BYTES = 4 << 20
# Stands for a missing id, as the last of all.
NO_ID = (1 << 63) - 1
BASE = 0x9E3779B97F4A7C15
SLICE = 1 << 15
BLOCK_SCHEMA = "block long, packed binary"
BUCKET_SCHEMA = "bucket int, packed binary"
RUN_SCHEMA = "bucket int, block long, packed binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"


def _rolling_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, a 64-bit hash of so many bytes from every position on.

    The bytes are digits of a number in base ``BASE``; a difference of two sums up to a position,
    shifted back to the first digit, is the number that the bytes between them make. Slices keep the
    numbers in the processor's cache.
    """
    out = [np.empty(max(len(data) - length + 1, 0), dtype=np.uint64) for length in lengths]
    forth, back = _powers(BASE, SLICE + max(lengths)), _powers(pow(BASE, -1, 1 << 64), SLICE)
    for at in range(0, len(data), SLICE):
        digits = data[at:at + SLICE + max(lengths) - 1].astype(np.uint64)
        digits += np.uint64(1)
        digits *= forth[:len(digits)]
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(digits)))
        for length, hashes in zip(lengths, out):
            part = hashes[at:at + SLICE]
            np.subtract(sums[length:length + len(part)], sums[:len(part)], out=part)
            part *= back[:len(part)]
            part ^= part >> np.uint64(32)
            part *= np.uint64(0xD6E8FEB86659FD93)
            part ^= part >> np.uint64(29)
    return out


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of the ``span`` values from every position on."""
    out = np.empty(len(values) - span + 1, dtype=values.dtype)
    for at in range(0, len(out), SLICE):
        part, width = values[at:at + SLICE + span - 1], 1
        while 2 * width <= span:
            part = np.minimum(part[:-width], part[width:])
            width *= 2
        np.minimum(part[:len(part) - (span - width)], part[span - width:], out=out[at:at + SLICE])
    return out


def _found(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``values`` are in the sorted hashes ``among``: places in one and in the other."""
    low = np.uint64((1 << 22) - 1)
    marked = np.zeros(1 << 22, dtype=bool)
    marked[among & low] = True
    at = np.flatnonzero(marked[values & low])
    place = np.minimum(np.searchsorted(among, values[at]), max(len(among) - 1, 0))
    same = among[place] == values[at] if len(at) else np.zeros(0, dtype=bool)
    return at[same], place[same]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Hashes spread evenly again: the least of several are mostly small."""
    values = values * np.uint64(BASE)
    return values ^ (values >> np.uint64(32))


@dataclass
class _Texts:
    """The texts of a block, one after the other, with the passages that lie within one text."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    length: int
    starts: np.ndarray = field(init=False)
    owner: np.ndarray = field(init=False)
    passage: np.ndarray = field(init=False)
    beginning: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        room = np.maximum(np.diff(self.offsets) - self.length + 1, 0)
        self.owner = np.repeat(np.arange(len(self.ids)), room)
        first = np.cumsum(room) - room
        self.starts = np.arange(len(self.owner)) - np.repeat(first - self.offsets[:-1], room)
        self.passage = self.beginning = self.starts.astype(np.uint64)
        if len(self.starts):
            passage, beginning = _rolling_hashes(self.data, self.length, BEGINNING)
            self.passage = passage[self.starts]
            self.beginning = _least(beginning, self.length - BEGINNING + 1)[self.starts]


def _places(new: np.ndarray) -> np.ndarray:
    """How far each element is from the last one marked as new."""
    first = np.flatnonzero(new)
    return np.arange(len(new)) - np.repeat(first, np.diff(np.append(first, len(new))))


class _Runs:
    """The passages of a block in runs that share a beginning.

    ``run`` and ``place`` say where each passage is: in which run, and how far from its start. For each run there are the place of its first
    passage, its number of passages, the id of its document, the hash of its beginning and that
    of its whole text.
    """

    def __init__(self, texts: _Texts):
        span, least, count = texts.length - BEGINNING + 1, texts.beginning, len(texts.starts)
        new = np.ones(count, dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (texts.owner[1:] != texts.owner[:-1])
        place = _places(new)
        far = np.flatnonzero(place >= span)  # one beginning over and over, as in a line of dashes
        new[far[place[far] % span == 0]] = True
        self.place = _places(new) if len(far) else place
        self.first = np.flatnonzero(new)
        self.size = np.diff(np.append(self.first, count))
        self.run = np.repeat(np.arange(len(self.first)), self.size)
        self.owner = texts.owner[self.first]
        self.ids = texts.ids[self.owner]
        self.beginning = _mixed(least[self.first])
        ends = texts.passage[self.first + self.size - 1]
        self.whole = _mixed(_mixed(texts.passage[self.first]) + ends + self.size.astype(np.uint64))

    def earliest(self) -> tuple[np.ndarray, np.ndarray]:
        """For each different text of a run, a run that has it first by id; and which text each run has."""
        order = np.lexsort((self.ids, self.whole))
        new = np.ones(len(order), dtype=bool)
        new[1:] = self.whole[order[1:]] != self.whole[order[:-1]]
        which = np.empty(len(order), dtype=np.int64)
        which[order] = np.cumsum(new) - 1
        return order[new], which


def _texts(packed: pa.ChunkedArray, length: int) -> _Texts:
    batches = list(unpack(packed))
    texts = pa.concat_arrays([b.column(1).cast(pa.large_binary()).fill_null(b"") for b in batches] or [pa.array([], pa.large_binary())])
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    start = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset] if len(texts) else 0
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[start:start + offsets[-1]]
    ids = np.concatenate([b.column(0).to_numpy() for b in batches] or [np.array([], dtype=np.int64)])
    return _Texts(ids, data, offsets, length)


def _run_texts(texts: _Texts, runs: _Runs, at: np.ndarray) -> pa.Table:
    """``(doc_id, text)`` of the runs ``at``."""
    widest = 2 * texts.length - BEGINNING
    padded = np.concatenate((texts.data, np.zeros(widest, dtype=np.uint8)))
    sizes = runs.size[at] + texts.length - 1
    windows = np.lib.stride_tricks.sliding_window_view(padded, widest)[texts.starts[runs.first[at]]]
    data = windows[np.arange(widest) < sizes[:, None]]
    offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.table({"doc_id": runs.ids[at], "text": column})


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _pack(rows: pa.Table) -> bytes:
    """Rows as one value. Hashes in order take less room as the steps between them: first the lowest byte
    of every step, then the next ones, which are mostly alike."""
    if rows.column_names[0] == "hash":
        steps = np.diff(rows["hash"].to_numpy(), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4)
        rows = rows.set_column(0, "hash", pa.array(steps.T.reshape(-1).view(np.uint32)))
    return pack(rows)


def _hashes(rows: pa.RecordBatch) -> np.ndarray:
    """The hashes of packed rows."""
    steps = rows.column(0).to_numpy().view(np.uint8).reshape(4, -1)
    return np.cumsum(steps.T.reshape(-1).view(np.uint32), dtype=np.uint32)


def _packed_by(key: str, keys: np.ndarray, table: pa.Table, **same: int) -> pa.Table:
    """Rows packed for each key; ``keys`` are in order. ``same`` are further columns with one value."""
    cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)] if len(keys) else [0]
    rows = [_pack(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
    further = {name: np.full(len(rows), value, dtype=np.int64) for name, value in same.items()}
    return pa.table({key: keys[cuts[:-1]], **further, "packed": pa.array(rows, pa.binary())})


def _suffix_array(block: int, runs: _Runs, buckets: int) -> pa.Table:
    """The beginnings of a block in order, twice if several documents have one."""
    order = np.argsort(runs.beginning, kind="stable")
    hashes, owner = runs.beginning[order], runs.owner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes = hashes[new]
    third = np.zeros(len(hashes), dtype=bool)
    third[2:] = hashes[2:] == hashes[:-2]
    hashes = hashes[~third]
    # In order within a bucket by the part of the hash that is kept.
    code = np.sort(_code(_bucket_of(hashes, buckets), hashes.astype(np.uint32)))
    rows = pa.table({"hash": code.astype(np.uint32), "block": np.full(len(code), block)})
    return _packed_by("bucket", (code >> np.uint64(32)).astype(np.int32), rows)


def _in_order(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and blocks of some suffix arrays, merged."""
    batches = list(unpack(packed))
    hashes, blocks = np.concatenate([_hashes(b) for b in batches]), np.concatenate([b.column(1).to_numpy() for b in batches])
    order = np.argsort(hashes, kind="stable")
    return hashes[order], blocks[order]


def _for_blocks(blocks: np.ndarray, table: pa.Table) -> pa.Table:
    order = np.argsort(blocks, kind="stable")
    return _packed_by("block", blocks[order], table.take(pa.array(order)))


def _runs_of_equal(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values in order: the number of each one's run, and where the runs start."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return np.cumsum(new) - 1, np.flatnonzero(new)


def _pack_blocks(batch_number: int):
    """Packs documents into blocks, one row each."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, parts = (batch_number << 48) + (TaskContext.get().partitionId() << 24), 0, []
        for batch in batches:
            for at in range(len(batch)):
                parts.append(batch.slice(at, 1))
                held += len(batch.column(1)[at].as_buffer() or b"")
                if held > BLOCK_BYTES:
                    yield _block_row(block, parts)
                    block, held, parts = block + 1, 0, []
        if parts:
            yield _block_row(block, parts)

    return packed


def _block_row(block: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(parts).combine_chunks()
    return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([pack(rows)], pa.binary())], ["block", "packed"])


class RepeatIndex:
    """The levels of suffix arrays and the packed texts they point into, as tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, length: int = LENGTH, buckets: int = BUCKETS):
        self.spark, self.folder, self.length, self.buckets = spark, folder, length, buckets
        self.levels: list[tuple[int, str]] = []
        self.texts: list[DataFrame] = []

    def _stored(self, rows: DataFrame, kind: str) -> str:
        path = f"{self.folder}/{unique_name(kind)}"
        rows.write.option("compression", "none").parquet(path)
        return path

    def _arrays(self, texts: DataFrame) -> DataFrame:
        length, buckets = self.length, self.buckets

        def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(len(batch)):
                    runs = _Runs(_texts(batch.column(1).slice(at, 1), length))
                    yield from _suffix_array(batch.column(0)[at].as_py(), runs, buckets).to_batches()

        return texts.mapInArrow(arrays, BUCKET_SCHEMA)

    def _merged(self, arrays: DataFrame) -> DataFrame:
        def merge(key: tuple, rows: pa.Table) -> pa.Table:
            hashes, blocks = _in_order(rows["packed"])
            whole = _pack(pa.table({"hash": hashes, "block": blocks}))
            return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "packed": pa.array([whole], pa.binary())})

        return dealt_by(arrays, "bucket").groupBy("bucket").applyInArrow(merge, BUCKET_SCHEMA)

    def _shared_beginnings(self, newest: int) -> DataFrame:
        """For each block, the beginnings that the new batch shares with another document."""
        def scan(key: tuple, rows: pa.Table) -> pa.Table:
            hashes, blocks = _in_order(rows["packed"])
            run, at = _runs_of_equal(hashes)
            several = np.diff(np.append(at, len(hashes))) > 1
            shared = (several & (np.maximum.reduceat(blocks, at) >= newest << 48))[run]
            shared[1:] &= (hashes[1:] != hashes[:-1]) | (blocks[1:] != blocks[:-1])
            bucket = np.full(int(shared.sum()), key[0].as_py(), dtype=np.int32)
            return _for_blocks(blocks[shared], pa.table({"hash": hashes[shared], "bucket": bucket}))

        arrays = dealt_by(reduce(DataFrame.unionByName, [self.spark.read.parquet(path) for _, path in self.levels]), "bucket")
        return arrays.groupBy("bucket").applyInArrow(scan, BLOCK_SCHEMA)

    def _repeated_passages(self, shared: DataFrame, newest: int) -> DataFrame:
        """For each new block, the texts of runs with passages that a smaller id has, and which they are."""
        length, buckets = self.length, self.buckets

        def run_texts(key: tuple, texts: pa.Table, asked: pa.Table) -> pa.Table:
            wanted = [_code(b.column(1).to_numpy(), _hashes(b)) for b in unpack(asked["packed"])]
            if not wanted or not len(texts):
                return pa.table({"bucket": pa.array([], pa.int32()), "block": pa.array([], pa.int64()), "packed": pa.array([], pa.binary())})
            block = _texts(texts["packed"], length)
            runs = _Runs(block)
            first, _ = runs.earliest()
            bucket = _bucket_of(runs.beginning[first], buckets)
            at, _ = _found(_code(bucket, runs.beginning[first].astype(np.uint32)), np.unique(np.concatenate(wanted)))
            at = at[np.lexsort((first[at], bucket[at]))]
            return _packed_by("bucket", bucket[at], _run_texts(block, runs, first[at]), block=key[0].as_py())

        def repeats(rows: pa.Table) -> pa.Table:
            counts = [sum(len(b) for b in unpack([packed])) for packed in rows["packed"]]
            blocks = np.repeat(rows["block"].to_numpy(), counts)
            texts = _texts(rows["packed"], length)
            order = np.argsort(texts.passage)
            ids = texts.ids[texts.owner]
            run, at = _runs_of_equal(texts.passage[order])
            earlier = np.empty(len(order), dtype=bool)
            earlier[order] = np.minimum.reduceat(ids[order], at)[run] < ids[order]
            _, first = _runs_of_equal(texts.owner)
            sizes = np.diff(np.append(first, len(order)))
            place = np.arange(len(order)) - np.repeat(first, sizes)
            gone = np.bitwise_or.reduceat(earlier.astype(np.uint64) << place.astype(np.uint64), first)
            whole = _mixed(_mixed(texts.passage[first]) + texts.passage[first + sizes - 1] + sizes.astype(np.uint64))
            told = (gone > 0) & (blocks >= newest << 48)
            return _for_blocks(blocks[told], pa.table({"whole": whole[told], "gone": gone[told]}))

        asked = dealt_by(shared, "block").groupBy("block")
        met = [dealt_by(texts, "block").groupBy("block").cogroup(asked).applyInArrow(run_texts, RUN_SCHEMA) for texts in self.texts]
        return dealt_by(reduce(DataFrame.unionByName, met), "bucket").groupBy("bucket").applyInArrow(repeats, BLOCK_SCHEMA)

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch of ``(doc_id, text)`` whose ids follow all earlier ones.

        Returns ``(doc_id, n_bytes, spans, kept)``: the removed spans and the bytes that are left.
        """
        length, newest = self.length, len(self.texts)
        stored = self._stored(docs.select("doc_id", "text").mapInArrow(_pack_blocks(newest), BLOCK_SCHEMA), "texts")
        texts = self.spark.read.parquet(stored)
        self.texts.append(texts)
        self.levels.append((1, self._stored(self._arrays(texts), "level")))
        answers = self._repeated_passages(self._shared_beginnings(newest), newest)

        def remove(block: pa.Table, repeated: pa.Table) -> pa.Table:
            return _without_repeats(_texts(block["packed"], length), list(unpack(repeated["packed"])))

        result = dealt_by(texts, "block").groupBy("block").cogroup(dealt_by(answers, "block").groupBy("block")).applyInArrow(
            remove, RESULT_SCHEMA)
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            pair = [self.spark.read.parquet(path) for _, path in self.levels[-2:]]
            self.levels[-2:] = [(2 * self.levels[-1][0], self._stored(self._merged(pair[0].unionByName(pair[1])), "level"))]
        return result


def _code(bucket: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bucket.astype(np.uint64) << np.uint64(32) | hashes


def _without_repeats(block: _Texts, repeated: list[pa.RecordBatch]) -> pa.Table:
    runs = _Runs(block)
    first, which = runs.earliest()
    gone = np.where(runs.ids > runs.ids[first][which], ~np.uint64(0), np.uint64(0))
    if repeated:
        told, bits = (np.concatenate([b.column(k).to_numpy() for b in repeated]) for k in (0, 1))
        # A text of a run has one beginning, so one bucket has answered for it.
        order = np.argsort(told)
        at, place = _found(runs.whole, told[order])
        gone[at] |= bits[order][place]
    starts = block.starts[(gone[runs.run] >> runs.place.astype(np.uint64) & np.uint64(1)).astype(bool)]
    depth = np.zeros(len(block.data) + 1, dtype=np.int32)
    depth[starts] += 1
    depth -= np.bincount(starts + block.length, minlength=len(depth)).astype(np.int32)
    removed = np.cumsum(depth)[:-1] > 0
    rows = []
    for doc_id, a, b in zip(block.ids.tolist(), block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        part = removed[a:b]
        turns = np.flatnonzero(np.diff(np.concatenate(([0], part.view(np.int8), [0]))))
        spans = [{"start": s, "length": e - s} for s, e in turns.reshape(-1, 2).tolist()]
        rows.append((doc_id, b - a, spans, block.data[a:b][~part].tobytes()))
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "spans": span, "kept": pa.binary()}
    return pa.table({name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in enumerate(kinds.items())})


def buckets_for(texts: DataFrame, text: str = "text") -> int:
    """So many buckets that each fits a task."""
    total = texts.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(BUCKETS, -(-total // BUCKET_BYTES))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: int = BATCHES,
                    length: int = LENGTH, buckets: int | None = None) -> DataFrame:
    """Every document without what earlier ones have, indexed in ``batches`` of ascending ids."""
    spark = docs.sparkSession
    ids = F.col(doc_id).cast("long")
    rows = docs.select(F.coalesce(ids, F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    index = RepeatIndex(spark, scratch_path(spark, unique_name("repeats")), length, buckets or buckets_for(rows))
    bounds = docs.select(ids.alias("doc_id")).approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01) if batches > 1 else []
    edges = [None, *sorted({int(b) for b in bounds}), None]
    parts = []
    for low, high in zip(edges, edges[1:]):
        part = rows if low is None else rows.where(F.col("doc_id") > low)
        parts.append(index.add(part if high is None else part.where(F.col("doc_id") <= high)))
    return reduce(DataFrame.unionByName, parts).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when passages that an earlier one has are removed."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["length"])
    return without_repeats(read_input(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
