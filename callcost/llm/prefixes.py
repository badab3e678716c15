"""Prefix trie of conversations: which beginnings many conversations share, and what sharing saves.

A conversation may be *rebuilt*: its first turns are taken from another conversation, the rest are its
own. A node of the trie is a distinct sequence of turns that some rebuilt conversation starts with;
the conversations that start with it are its members.

No rebuilt text is ever put together. A sequence has a fingerprint, the sum of ``t * B^i`` modulo a prime
over its turns ``t`` at places ``i``, so fingerprints of pieces combine: the one of ``a`` followed by ``b``
is ``f(a) + B^len(a) * f(b)``, and a piece's own is a difference of two running sums. The beginnings of a
rebuilt conversation follow from those of its two stored parts by arithmetic alone.

Members of a node have equal fingerprints. To be certain, each refers to the stored turn that it ends
with: all must refer to turns of one SHA-256 digest, and all must have one fingerprint before it. Where
that holds for every node, equal fingerprints mean equal turns, by induction over the depth. Where it
fails, two sequences collided and the trie is built anew with other ``B``.

Values of a whole subtree come from sums as well. Each node is counted at its smallest member, whose
conversation runs through all nodes above it, so no step depends on the depth of the trie.

Running sums are made in blocks of turns, and joins deal the rows of one key over many tasks, so that
neither a very long conversation nor a very common beginning ends up in one task. Only the ids of
conversations that end at one node pass through one task, as a sorted stream: a hash over them cannot
be split.

Defined results: turns are ordered by number, null first, then by role and text digest; null roles and
texts are empty ones, and repeated rows are turns of their own. Rows without a conversation id belong to
no conversation. An empty table has no nodes, not even a root. Further columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.llm.skew import join_hot
from callcost.sources.tables import read_input

# Fingerprints are pairs of numbers below this prime, one for each of two bases.
PRIME = 2**61 - 1
# Rows that one task sums up one after the other.
BLOCK = 4096
WORD = r"[^ \t-\r]+"

NODE = ["depth", "f0", "f1"]
BEFORE = ["p0", "p1"]


def base_of(seed: int, lane: int) -> int:
    digest = hashlib.sha256(f"{seed}/{lane}".encode()).digest()
    return 2 + int.from_bytes(digest[:8]) % (PRIME - 3)


def shifted(value: Column, places: Column, base: int, prime: int = PRIME) -> Column:
    """``value * base^places`` modulo the prime; ``places`` may be negative."""

    @F.pandas_udf("long")
    def shift(values: pd.Series, by: pd.Series) -> pd.Series:
        powers = {n: pow(base, int(n), prime) for n in by.unique()}
        return pd.Series([int(v) * powers[n] % prime for v, n in zip(values, by)], dtype="int64")

    return shift(value.cast("long"), places.cast("long"))


def running_totals(rows: DataFrame, key: str, order: list, block: Column, totals: dict[str, Column]) -> DataFrame:
    """``rows`` with running totals along ``order`` within each ``key``, the row itself included.

    ``block`` cuts a key's rows into stretches that follow one another in ``order``. Each is summed on its
    own, and the sums of earlier stretches are added, so a key with very many rows is split.
    """
    cut = rows.withColumn("_block", block)
    inside = W.partitionBy(key, "_block").orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    earlier = W.partitionBy(key).orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    totals = {name: c.cast("decimal(28,0)") for name, c in totals.items()}
    offsets = cut.groupBy(key, "_block").agg(*[F.sum(c).alias(n) for n, c in totals.items()]).select(
        key, "_block", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in totals])
    summed = cut.select("*", *[F.sum(c).over(inside).alias(n) for n, c in totals.items()])
    return summed.join(offsets, [key, "_block"]).withColumns(
        {n: (F.col(n) + F.col(f"_{n}")).cast("decimal(38,0)") for n in totals}).drop("_block", *[f"_{n}" for n in totals])


def stored_turns(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """``(conv_id, place, digest, words)``: every turn with its place from 1, a digest in place of its text."""
    role_text, body = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    turns = rows.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.sha2(role_text, 256).alias("role"),
        F.sha2(F.concat(F.length(role_text).cast("string"), F.lit(":"), role_text, body), 256).alias("digest"),
        F.regexp_count(body, F.lit(WORD)).cast("long").alias("words"))
    # Null turns make the first block; the others are cut by number.
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62)))
    placed = running_totals(turns, "conv_id", ["turn", "role", "digest"], block, {"place": F.lit(1)})
    return placed.select("conv_id", F.col("place").cast("long").alias("place"), "digest", "words")


def _with_running_fingerprints(turns: DataFrame, bases: list[int], prime: int) -> DataFrame:
    """Adds ``t0, t1``, the part of each turn, and ``s0, s1``, the fingerprints of all turns up to it."""
    for lane, base in enumerate(bases):
        piece = F.conv(F.substring("digest", 1 + 15 * lane, 15), 16, 10).cast("long") % prime
        turns = turns.withColumn(f"t{lane}", shifted(piece, F.col("place"), base, prime))
    lanes = range(len(bases))
    block = F.floor(F.col("place") / BLOCK)
    return running_totals(turns, "conv_id", ["place"], block, {f"s{i}": F.col(f"t{i}") for i in lanes}).withColumns(
        {f"s{i}": (F.col(f"s{i}") % prime).cast("long") for i in lanes})


def _rebuilt(turns: DataFrame, plan: DataFrame, bases: list[int], prime: int) -> DataFrame:
    """One row for each rebuilt conversation and depth from 0: the fingerprints at and before it."""
    lanes = range(len(bases))
    sums, parts = [f"s{i}" for i in lanes], [f"t{i}" for i in lanes]
    # What each asked beginning holds: the turns of the other conversation up to the asked one.
    asked = plan.select("base_id", "head").distinct()
    stored = turns.withColumnRenamed("conv_id", "base_id")
    heads = join_hot(stored, asked, ["base_id"], ["place"]).where(F.col("place") <= F.col("head"))
    ends = heads.groupBy("base_id", "head").agg(
        F.max("place").alias("length"), F.max_by(F.struct(*sums), "place").alias("at_end"))
    joined = join_hot(plan, ends, ["base_id", "head"], ["conv_id"], "left").select(
        "conv_id", "head", F.coalesce("length", F.lit(0)).alias("length"),
        *[F.coalesce(f"at_end.{s}", F.lit(0)).alias(f"h{i}") for i, s in enumerate(sums)])
    left_out = turns.join(plan.select("conv_id", "head"), "conv_id").where(F.col("place") == F.col("head")).select(
        "conv_id", *[F.col(s).alias(f"o{i}") for i, s in enumerate(sums)])
    joined = joined.join(left_out, "conv_id", "left").fillna(0, [f"o{i}" for i in lanes])

    root = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("digest"),
                       F.lit(0).cast("long").alias("words"), *[F.lit(0).cast("long").alias(c) for c in ("f0", "f1", "p0", "p1")])
    borrowed = join_hot(plan, heads, ["base_id", "head"], ["conv_id"]).select(
        "conv_id", F.col("place").alias("depth"), "digest", "words", *[F.col(f"s{i}").alias(f"f{i}") for i in lanes],
        *[F.pmod(F.col(f"s{i}") - F.col(f"t{i}"), F.lit(prime)).alias(f"p{i}") for i in lanes])
    own = join_hot(turns, joined, ["conv_id"], ["place"]).where(F.col("place") > F.col("head"))
    moved = F.col("length") - F.col("head")
    for i, base in enumerate(bases):
        own = own.withColumn(f"f{i}", F.pmod(shifted(F.pmod(F.col(f"s{i}") - F.col(f"o{i}"), F.lit(prime)), moved, base, prime)
                                             + F.col(f"h{i}"), F.lit(prime)))
        own = own.withColumn(f"p{i}", F.pmod(F.col(f"f{i}") - shifted(F.col(f"t{i}"), moved, base, prime), F.lit(prime)))
    own = own.select("conv_id", (F.col("place") + moved).alias("depth"), "digest", "words", *NODE[1:], *BEFORE)
    return root.unionByName(borrowed).unionByName(own)


def _nodes(members: DataFrame) -> DataFrame:
    return members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        *[F.min(c).alias(c) for c in (*BEFORE, "digest")],
        *[F.max(c).alias(f"max_{c}") for c in (*BEFORE, "digest")])


def _end_hashes(members: DataFrame) -> DataFrame:
    """For each node the hash of the ids that end there, in ascending order, read as a sorted stream."""
    schema = pa.schema([(c, pa.int64()) for c in NODE] + [("ends_sha256", pa.string())])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            frame = batch.to_pandas()
            for key, ids in frame.groupby(NODE, sort=False)["conv_id"]:
                text = ",".join(map(str, ids))
                if key == node:
                    state.update(f",{text}".encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pandas(pd.DataFrame(done, columns=schema.names), schema=schema)
        if node is not None:
            yield pa.RecordBatch.from_pandas(pd.DataFrame([(*node, state.hexdigest())], columns=schema.names), schema=schema)

    last = members.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("end")).select("end.*", "conv_id")
    return last.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        hashes, ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string")


def prefix_trie(rows: DataFrame, base_id: Column | None = None, head: Column | None = None, conv_id: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text", prime: int = PRIME) -> DataFrame:
    """The nodes of the trie, one row each.

    ``base_id`` and ``head`` are columns of ``conv_id``: a conversation starts with the first ``head`` turns
    of conversation ``base_id`` in place of its own first ``head``. Without them it stays as it is.

    Returns ``conv_id`` (the smallest member), ``depth`` (turns), ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (of the subtree), ``saved_tokens`` (words of the subtree's turns that need
    storing once, not once for each member) and ``ends_sha256`` (the members of exactly this many turns).
    """
    scratch_root(rows.sparkSession)
    turns = stored_turns(rows, conv_id, turn, role, text).checkpoint(eager=True)
    plan = turns.select("conv_id").distinct().select(
        "conv_id", (F.col("conv_id") if base_id is None else base_id).cast("long").alias("base_id"),
        (F.lit(0) if head is None else head).cast("long").alias("head")).checkpoint(eager=True)
    for seed in count():
        bases = [base_of(seed, lane) for lane in range(2)]
        summed = _with_running_fingerprints(turns, bases, prime).checkpoint(eager=True)
        members = _rebuilt(summed, plan, bases, prime).checkpoint(eager=True)
        nodes = _nodes(members).checkpoint(eager=True)
        collided = F.lit(False)
        for c in (*BEFORE, "digest"):
            collided = collided | (F.col(c) != F.col(f"max_{c}"))
        if nodes.where(collided).isEmpty():
            return _described(nodes.drop(*[f"max_{c}" for c in (*BEFORE, "digest")]), members)


def _described(nodes: DataFrame, members: DataFrame) -> DataFrame:
    below = nodes.where("depth > 0")
    children = below.groupBy((F.col("depth") - 1).alias("depth"), F.col("p0").alias("f0"), F.col("p1").alias("f1")).agg(
        F.count("*").alias("n_children"))
    valued = nodes.join(children, NODE, "left").fillna(0, ["n_children"]).select(
        "*", F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    # A subtree holds all nodes counted at its members, but for those above it on its smallest member's way.
    of_member = valued.groupBy("conv_id").agg(F.sum("leaf").alias("all_leaves"), F.sum("saved").alias("all_saved"))
    in_subtree = join_hot(members.select("conv_id", *NODE), of_member, ["conv_id"], ["depth"]).groupBy(*NODE).agg(
        F.sum("all_leaves").alias("all_leaves"), F.sum("all_saved").alias("all_saved"))
    above = running_totals(valued, "conv_id", ["depth"], F.floor(F.col("depth") / BLOCK),
                           {"leaves_to": F.col("leaf"), "saved_to": F.col("saved")})
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f0").alias("p0"), F.col("f1").alias("p1"),
                           F.col("conv_id").alias("parent_conv_id"))
    found = join_hot(above.join(in_subtree, NODE), parents, ["depth", *BEFORE], ["f0"], "left")
    nothing = hashlib.sha256(b"").hexdigest()
    return found.join(_end_hashes(members), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("all_leaves") - F.col("leaves_to") + F.col("leaf")).cast("long").alias("n_leaves"),
        (F.col("all_saved") - F.col("saved_to") + F.col("saved")).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))


def shared_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, up to three first turns of each taken from the first of its twenty."""
    conv = F.col("conv_id")
    return prefix_trie(read_input(spark, tables_dir, "conversations"), base_id=conv - conv % 20,
                       head=F.crc32(conv.cast("string")) % 4)
