"""Approximate nearest neighbours: a graph built by NN-descent, searched greedily.

NN-descent rests on one observation: a neighbour of a neighbour is likely to be a neighbour. The
graph starts with neighbours found inside small blocks of vectors that lie close along random
directions. Each round then lets every vector introduce its neighbours, and those that name it
as theirs, to each other; only pairs with a newcomer are compared, and only pairs closer than
what an end already has are kept. Rounds end when hardly any list changes.

A search walks the graph for all queries at once. Each keeps the ``beam`` nearest vectors found so
far and in each step looks at the neighbours of those not visited yet, until there are none.
Queries start at their own vector if the index holds it, else at a few fixed vectors.

Equal vectors are one node, so a very common vector is no crowd; results list its smallest ids.
Nearness is the Euclidean distance in double precision.

Defined results: vectors that are null, all zero, or hold a null, NaN or infinite component are
neither indexed nor searched for; equal distances go to the smaller id; with fewer vectors than
asked for, all are returned. Vectors must have one length; further columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.sources.tables import read_input

NEIGHBOURS = 24
BEAM = 192
BLOCK_ROWS = 2048
FIRST_BLOCKINGS = 8
MOST_ROUNDS = 8
# Share of fresh edges at which the graph is taken as finished.
SETTLED = 0.05
ENTRIES = 16
EDGES = "id long, other long, distance double, fresh boolean"


def _matrix(lists: pa.Array, rows: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)


def distance(a: str, b: str) -> Column:
    """The Euclidean distance of two vector columns."""

    @F.arrow_udf("double")
    def distances(left: pa.Array, right: pa.Array) -> pa.Array:
        if not len(left):
            return pa.array([], pa.float64())
        return pa.array(np.sqrt(((_matrix(left, len(left)) - _matrix(right, len(right))) ** 2).sum(axis=1)))

    return distances(F.col(a), F.col(b))


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``(vec_id, vector)`` of the rows that take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def _pairs(ids: np.ndarray, vectors: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    squares = (vectors ** 2).sum(axis=1)
    far = squares[:, None] + squares - 2 * vectors @ vectors.T
    np.fill_diagonal(far, np.inf)
    keep = min(keep, len(ids) - 1)
    near = np.argpartition(far, keep - 1, axis=1)[:, :keep] if keep else np.empty((len(ids), 0), dtype=int)
    rows = np.repeat(np.arange(len(ids)), keep)
    return ids[rows], ids[near.ravel()], np.sqrt(np.maximum(far[rows, near.ravel()], 0))


def _edge_batch(ids: np.ndarray, others: np.ndarray, distances: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(others, pa.int64()), pa.array(distances, pa.float64()),
         pa.array(np.ones(len(ids), dtype=bool))], ["id", "other", "distance", "fresh"])


def _within_blocks(nodes: DataFrame, blockings: int, keep: int) -> DataFrame:
    """The nearest others among vectors that lie next to each other along random directions.

    Every vector has a place in each of the blockings, and all of them are dealt in one shuffle. Equal
    places, as near copies have, are told apart by a hash, so that no task gets them all.
    """
    @F.arrow_udf("array<long>")
    def places(vectors: pa.Array) -> pa.Array:
        kind = pa.list_(pa.int64())
        if not len(vectors):
            return pa.array([], kind)
        rows = _matrix(vectors, len(vectors))
        weights = 1 << np.arange(24)[::-1]
        sides = [(rows @ np.random.default_rng(seed).normal(size=(rows.shape[1], 24)) > 0) @ weights for seed in range(blockings)]
        return pa.array(list(np.stack(sides, axis=1)), kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A vector is in every blocking, so a block must not reach from one into the next.
            starts = np.flatnonzero(np.diff(batch.column(2).to_numpy(), prepend=-1))
            for start, rows in zip(starts.tolist(), np.diff(starts, append=len(batch)).tolist()):
                for at in range(0, rows, BLOCK_ROWS):
                    block = batch.slice(start + max(0, min(at, rows - BLOCK_ROWS)), min(BLOCK_ROWS, rows))
                    yield _edge_batch(*_pairs(block.column(0).to_numpy(), _matrix(block.column(1), len(block)), keep))

    placed = nodes.select("id", "vector", F.posexplode(places(F.col("vector"))).alias("blocking", "place"))
    order = ["blocking", "place", "mix"]
    tasks = nodes.count() * blockings // (2 * BLOCK_ROWS) + 1
    return (
        placed.withColumn("mix", F.xxhash64("id")).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        .select("id", "vector", "blocking").mapInArrow(compare, EDGES)
    )


def _nearest(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest others of every node; an edge that was there before is not fresh."""
    once = edges.groupBy("id", "other").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
    order = W.partitionBy("id").orderBy("distance", "other")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _introductions(keep: int):
    """Compares the members of each circle and yields the pairs that an end would rather have."""
    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            for circle in batch.column(0):
                members = circle.values
                ids, worst, fresh = (members.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                vectors = _matrix(members.field(3), len(ids))
                squares = (vectors ** 2).sum(axis=1)
                far = np.sqrt(np.maximum(squares[:, None] + squares - 2 * vectors @ vectors.T, 0))
                wanted = (far < worst[:, None]) & (fresh[:, None] | fresh) & (ids[:, None] != ids)
                a, b = np.nonzero(wanted)
                found.append((ids[a], ids[b], far[a, b]))
            if found:
                yield _edge_batch(*(np.concatenate(x) for x in zip(*found)))

    return introduce


def neighbour_graph(nodes: DataFrame, keep: int = NEIGHBOURS, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """``(id, other, distance)``: about the ``keep`` nearest others of every ``(id, vector)``."""
    graph = _nearest(_within_blocks(nodes, FIRST_BLOCKINGS, keep), keep).checkpoint(eager=True)
    for _ in range(most_rounds):
        worst = graph.groupBy("id").agg(F.max("distance").alias("worst"))
        back = W.partitionBy("other").orderBy("distance", "id")
        named_by = graph.withColumn("r", F.row_number().over(back)).where(F.col("r") <= keep)
        members = (
            graph.select("id", "other", "fresh")
            .unionByName(named_by.select(F.col("other").alias("id"), F.col("id").alias("other"), "fresh"))
            .groupBy("id", "other").agg(F.max("fresh").alias("fresh"))
        )
        known = nodes.join(worst, "id").select(F.col("id").alias("other"), "worst", "vector")
        circles = members.join(known, "other").groupBy("id").agg(
            F.collect_list(F.struct("other", "worst", "fresh", "vector")).alias("circle"), F.max("fresh").alias("any"))
        met = circles.where("any").select("circle").mapInArrow(_introductions(keep), EDGES)
        settled = graph.select("id", "other", "distance", F.lit(False).alias("fresh"))
        graph = _nearest(settled.unionByName(met), keep).checkpoint(eager=True)
        changed, total = graph.agg(F.count_if("fresh"), F.count(F.lit(1))).first()
        if changed <= SETTLED * total:
            break
    return graph.select("id", "other", "distance")


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, beam: int = BEAM) -> DataFrame:
    """``(query_id, id, distance)``: the ``beam`` nearest nodes that a walk finds for each query.

    ``queries`` has ``query_id, vector`` and, where the index holds that vector, its node ``own``.
    """
    order = W.partitionBy("query_id").orderBy("distance", "id")
    asked = queries.select("query_id", F.col("vector").alias("asked"))
    entries = [r.id for r in nodes.select("id").orderBy(F.xxhash64("id")).limit(ENTRIES).collect()]
    starts = F.when(F.col("own").isNotNull(), F.array("own")).otherwise(F.array(*[F.lit(i).cast("long") for i in entries]))
    links = graph.select("id", F.col("other").alias("next"))

    def measured(pairs: DataFrame) -> DataFrame:
        return pairs.join(nodes, "id").join(asked, "query_id").select(
            "query_id", "id", distance("asked", "vector").alias("distance"), F.lit(False).alias("visited"))

    found = measured(queries.select("query_id", F.explode(starts).alias("id"))).checkpoint(eager=True)
    while True:
        waiting = found.where(~F.col("visited"))
        if waiting.isEmpty():
            return found.select("query_id", "id", "distance")
        ahead = waiting.join(links, "id").select("query_id", F.col("next").alias("id")).distinct()
        new = measured(ahead.join(found, ["query_id", "id"], "left_anti"))
        found = (
            found.withColumn("visited", F.lit(True)).unionByName(new)
            .withColumn("r", F.row_number().over(order)).where(F.col("r") <= beam).drop("r").checkpoint(eager=True)
        )


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query.

    A row with the query's own id is no result of it.
    """
    scratch_root(rows.sparkSession)
    usable = usable_vectors(rows, vec_id, vector)
    first = W.partitionBy("vector").orderBy("vec_id")
    # Of equal vectors, k + 1 ids are enough for k results besides the query itself.
    listed = (
        usable.withColumn("r", F.row_number().over(first)).where(F.col("r") <= k + 1)
        .withColumn("id", F.min("vec_id").over(W.partitionBy("vector"))).checkpoint(eager=True)
    )
    nodes = listed.where(F.col("r") == 1).select("id", "vector").checkpoint(eager=True)
    asked = usable_vectors(queries, vec_id, vector).join(nodes, "vector", "left").select(
        F.col("vec_id").alias("query_id"), "vector", F.col("id").alias("own")).checkpoint(eager=True)
    found = search(asked, nodes, neighbour_graph(nodes).checkpoint(eager=True), max(BEAM, 2 * k))
    order = W.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.join(listed.select("id", "vec_id"), "id").where(F.col("vec_id") != F.col("query_id"))
        .select("query_id", "vec_id", F.col("distance").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    rows = read_input(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 100 == 0))
