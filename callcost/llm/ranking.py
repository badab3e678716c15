"""Ranked lexical search: the best documents for each of a set of query texts.

Scores are sums over the terms that a query and a document share, a term's weight times its impact
in the document. That is a matrix product of queries and documents over their terms, so it is
computed as one, in dense blocks by BLAS:

1. one pass over the documents counts the terms of the queries in each, and the lengths that the
   statistics need; the counts are far smaller than the texts and are stored;
2. queries are grouped into *tiles* of up to ``TILE_ITEMS``. A tile has a compact vocabulary, the
   terms of its queries alone, so its matrices hold few zeros;
3. every task multiplies the impacts of ``TILE_DOCS`` documents at a time by the weights of each tile.
   All numbers are integers, and as many terms are summed at once as keep every partial sum below
   2^53, where float64 still holds integers exactly; the sums are added as 64-bit integers;
4. from each product a task keeps the ``k`` best documents of a query so far, equal scores by
   document id, and Spark merges the tasks' lists.

Queries are taken in blocks of a bounded number of terms. Only a block's terms are sent to the tasks,
so many queries mean more passes, not more memory.

Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.

Defined results: a null text has no terms, a document without terms is never found and counts in no
statistic, a query without terms finds nothing. Rows that repeat a query id are one query with the
terms of all, null being an id too. Rows that repeat a document id are documents of their own; null ids
come last among equal scores. Further columns are not read.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.sources.tables import read_input

TILE_ITEMS, TILE_DOCS = 32, 2048
# Distinct terms of the queries that one pass over the documents looks for.
BLOCK_TERMS = 200_000
# Texts are split into terms this many bytes at a time.
SPLIT_BYTES = 1 << 20

# Share of a document's length, in percent, by which its impacts shrink.
LENGTH_PERCENT = 90
MAX_IMPACT = 10**6

_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

COUNTS = "doc_id long, n_terms long, terms array<int>, counts array<long>"
FOUND = "item int, doc_id long, score long"


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, in lists, so that a very long text never has all its terms in memory."""
    data, at = (text or "").encode().translate(_TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + SPLIT_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _count_terms(vocabulary: dict[bytes, int]):
    """Tasks' work: how often each document has each term of the vocabulary."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                found, size = Counter(), 0
                for part in terms_of(text.as_py()):
                    size += len(part)
                    found.update(map(vocabulary.get, part))
                found.pop(None, None)
                sizes.append(size)
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, schema.field("terms").type),
                 pa.array(counts, schema.field("counts").type)], schema=schema)

    return count


@dataclass
class Tile:
    """Some queries of a block with the terms they use: ``weights`` is terms by queries."""

    items: list[int]
    terms: np.ndarray
    weights: np.ndarray


def _tiles(item_terms: dict[int, list[int]], weights: np.ndarray) -> list[Tile]:
    tiles, items = [], sorted(item_terms)
    for start in range(0, len(items), TILE_ITEMS):
        chosen = items[start:start + TILE_ITEMS]
        terms = np.unique(np.concatenate([np.array(item_terms[i], np.int64) for i in chosen]))
        matrix = np.zeros((len(terms), len(chosen)))
        for column, item in enumerate(chosen):
            rows = np.searchsorted(terms, item_terms[item])
            matrix[rows, column] = weights[item_terms[item]]
        tiles.append(Tile(chosen, terms, matrix))
    return tiles


def exact_product(impacts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The product of two matrices of non-negative whole numbers in float64, exact in 64-bit integers.

    The shared dimension is cut so that no partial sum reaches 2^53.
    """
    largest = max(float(weights.max(initial=0)) * float(impacts.max(initial=0)), 1.0)
    width = max(1, int((2**53 - 1) // largest))
    total = np.zeros((impacts.shape[0], weights.shape[1]), np.int64)
    for start in range(0, weights.shape[0], width):
        total += (impacts[:, start:start + width] @ weights[start:start + width]).astype(np.int64)
    return total


def _document_impacts(batch: pa.RecordBatch, n_docs: int, n_all_terms: int) -> tuple[np.ndarray, ...]:
    """Row, term and impact of every count of a batch of documents."""
    sizes = batch.column("n_terms").to_pylist()
    # Python's integers do not overflow, however large the corpus is.
    damping = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // n_all_terms for n in sizes], np.int64)
    lists = batch.column("terms")
    row = np.repeat(np.arange(len(sizes)), np.diff(lists.offsets.to_numpy()))
    times = batch.column("counts").flatten().to_numpy()
    return row, lists.flatten().to_numpy(), 1000 * MAX_IMPACT * times // (1000 * times + 8 * damping[row])


def _best_documents(tiles: list[Tile], n_terms: int, n_docs: int, n_all_terms: int, k: int):
    """Tasks' work: the ``k`` best documents for each query among those of the task."""
    schema = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A document's rank: highest score first, then smallest id, null ids last.
        kept: dict[int, list[tuple]] = {}
        place = np.full(n_terms, -1, np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, TILE_DOCS):
                batch = whole.slice(start, TILE_DOCS)
                ids = batch.column("doc_id").to_pylist()
                row, term, impact = _document_impacts(batch, n_docs, n_all_terms)
                for tile in tiles:
                    place[tile.terms] = np.arange(len(tile.terms))
                    column = place[term]
                    place[tile.terms] = -1
                    used = column >= 0
                    impacts = np.zeros((batch.num_rows, len(tile.terms)))
                    impacts[row[used], column[used]] = impact[used]
                    scores = exact_product(impacts, tile.weights)
                    for at, item in enumerate(tile.items):
                        so_far = kept.get(item, [])
                        bound = max(1, -so_far[-1][0] if len(so_far) == k else 1)
                        # Equal to the bound is enough: a smaller id may come before a kept one.
                        rows = np.flatnonzero(scores[:, at] >= bound)
                        if len(rows) > k:
                            least = np.partition(scores[rows, at], -k)[-k]
                            rows = rows[scores[rows, at] >= least]
                        new = ((-int(scores[r, at]), ids[r] is None, ids[r] or 0) for r in rows)
                        if len(rows):
                            kept[item] = heapq.nsmallest(k, [*so_far, *new])
        found = [(item, None if no_id else doc, -score) for item, docs in kept.items() for score, no_id, doc in docs]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], field.type) for i, field in enumerate(schema)], schema=schema)

    return best


def _search_block(docs: DataFrame, item_terms: dict[int, list[bytes]], k: int) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of every task for a block of queries."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for terms in item_terms.values() for t in terms}))}
    counted = docs.mapInArrow(_count_terms(vocabulary), COUNTS).where("n_terms > 0").checkpoint(eager=True)
    n_docs, n_all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # At most one row for each term of the block.
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) if n else 0 for n in holders], np.int64)
    tiles = _tiles({item: [vocabulary[t] for t in terms] for item, terms in item_terms.items()}, weights)
    return counted.where(F.size("terms") > 0).mapInArrow(
        _best_documents(tiles, len(vocabulary), n_docs, n_all_terms, k), FOUND)


def _item_blocks(items: DataFrame, block_terms: int) -> Iterator[tuple[dict[int, object], dict[int, list[bytes]]]]:
    """Queries with their distinct terms, in blocks of at most ``block_terms`` terms (or one query)."""
    ids: dict[int, object] = {}
    terms: dict[int, list[bytes]] = {}
    size = 0
    current, own = None, set()

    def close() -> bool:
        nonlocal size
        if own:
            ids[len(ids)] = current[0]
            terms[len(terms)] = sorted(own)
            size += len(own)
        return size >= block_terms

    for item_id, text in items.orderBy("item_id").toLocalIterator(prefetchPartitions=False):
        if current is not None and current[0] != item_id:
            if close():
                yield ids, terms
                ids, terms, size = {}, {}, 0
            own = set()
        current = (item_id,)
        for part in terms_of(text):
            own.update(part)
    if current is not None:
        close()
    if terms:
        yield ids, terms


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id",
           text: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents with a score above 0 for each query."""
    spark = docs.sparkSession
    scratch_root(spark)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    queries = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    id_type = queries.schema["item_id"].dataType.simpleString()
    results = []
    for ids, terms in _item_blocks(queries, block_terms):
        names = spark.createDataFrame(list(ids.items()), f"item int, item_id {id_type}")
        results.append(_search_block(texts, terms, k).join(F.broadcast(names), "item"))
    if not results:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    order = W.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))
