"""Recall against brute force, and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from callcost.llm import neighbours


def brute_force(ids, vectors, queries, k=10):
    out = {}
    for q in queries:
        far = np.sqrt(((vectors - vectors[ids.index(q)]) ** 2).sum(axis=1))
        ranked = sorted((d, i) for d, i in zip(far.tolist(), ids) if i != q)[:k]
        out[q] = [i for _, i in ranked]
    return out


def test_recall_on_the_embeddings(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").orderBy("vec_id").collect()
    found = neighbours.embedding_neighbours(spark, f"{data_root}/sf0.1").orderBy("query_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids = [r.vec_id for r in rows]
    expected = brute_force(ids, np.array([r.embedding for r in rows], dtype=float), [i for i in ids if i % 100 == 0])
    assert got.keys() == expected.keys()
    recall = np.mean([len(set(got[q]) & set(expected[q])) / 10 for q in expected])
    assert recall >= 0.9, recall


def test_odd_vectors_and_common_ones(spark):
    rows = [(i, [1.0, 2.0], 0) for i in range(40)] + [(i, [float(i), 1.0], 0) for i in range(100, 106)]
    odd = [(200, None, 0), (201, [0.0, 0.0], 0), (202, [float("nan"), 1.0], 0), (203, [None, 1.0], 0),
           (204, [float("inf"), 1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id int")
    asked = table.where(F.col("vec_id").isin(0, 100, 200, 201, 202, 203, 204))
    got = {}
    for r in neighbours.nearest_neighbours(table, asked).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 6)))
    assert got == {0: [(i, 0.0) for i in range(1, 11)],
                   100: [(i, float(i - 100)) for i in range(101, 106)] + [(i, round(99.00505, 6)) for i in range(5)]}
    few = neighbours.nearest_neighbours(table.where("vec_id in (100, 101, 102)"), table.where("vec_id = 100"))
    assert [r.vec_id for r in few.orderBy("rank").collect()] == [101, 102]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
