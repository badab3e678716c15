"""Benchmark decontamination: which documents hold passages of benchmark items.

A *window* is ``window_words`` consecutive words of an item; an item with fewer words is one
window. A document is matched where it holds all words of a window in order. The search is a
prefix-filtered set join over word shingles:

1. every shingle of the windows is counted over all documents;
2. the shingles of a window are ordered by rarity. All of them must occur in a match, so a prefix
   of one, the rarest, is enough to find every match; a window with an absent shingle is left out;
3. windows meet documents on that shingle alone. Its place in the window fixes where the match
   would start and end, which must lie within the document's words (position and length bounds);
4. the words there are compared with the whole window.

Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z. Everything is
DataFrame functions. Shingles are hashed after full lower-casing, which can only add candidates.

Defined results: a null or empty text has no words and no hits, a null or empty item no windows;
equal windows of several items count for each of them; rows that repeat an item id are one item;
every document row is judged by its own text, also when its id is null or repeated;
items without an id mark words but are not listed. Further columns of either table are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.llm.rows import row_key
from callcost.operators import broadcast_if_bounded
from callcost.sources.tables import read_input

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated when at least one in this many of its words is matched.
CONTAMINATED_ONE_IN = 20

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in their original case; none when it is null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _shingle_keys(words: str, size: int) -> Column:
    """A hash of the shingle that starts at each word; the last ones are shorter."""
    return F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(F.col(words), i + k) for k in range(1, size)]))


def _folded(text: Column) -> Column:
    """Lower case in which a letter does not depend on its neighbours."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _phrase(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def item_windows(items: DataFrame, item_id: str, text: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(item_id, phrase, length)``: the distinct windows of every item."""
    words = items.select(F.col(item_id).alias("item_id"), words_of(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0)))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, window_words).alias("words"))
        .select("item_id", _phrase(F.col("words")).alias("phrase"), F.size("words").alias("length"))
        .distinct()
    )


def _matches_of_size(docs: DataFrame, phrases: DataFrame, size: int) -> DataFrame:
    """``(doc_id, start, length, phrase)`` for windows that have shingles of ``size`` words."""
    shingles = (
        phrases.select("phrase", "length", F.split(_folded(F.col("phrase")), " ").alias("w"))
        .select("phrase", "length", F.posexplode(_shingle_keys("w", size)).alias("offset", "key"))
        .where(F.col("offset") <= F.col("length") - size).checkpoint(eager=True)
    )
    # The keys stand in a column of their own, so that exploding them runs as compiled code. The
    # outer form keeps the optimizer from testing, by computing them twice, that there are any.
    seen = (
        docs.select("doc_id", words_of(_folded(F.col("text"))).alias("w"))
        .select("doc_id", _shingle_keys("w", size).alias("keys"))
        .select("doc_id", F.posexplode_outer("keys").alias("pos", "key"))
        .join(broadcast_if_bounded(shingles.select("key").distinct()), "key").checkpoint(eager=True)
    )
    counts = seen.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        shingles.join(counts, "key", "left").groupBy("phrase", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "key")).alias("rarest"))
        .where(F.col("rarest.n") > 0).select("phrase", "length", "rarest.key", "rarest.offset")
    )
    start = F.col("pos") - F.col("offset")
    candidates = (
        seen.join(rarest, "key").where(start >= 0)
        .groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "length", "phrase")).alias("candidates"))
    )
    return (
        docs.join(candidates, "doc_id")
        .select("doc_id", words_of(F.col("text")).alias("words"), "candidates")
        .select("doc_id", "words", F.explode("candidates").alias("c")).select("doc_id", "words", "c.*")
        .where(F.col("start") + F.col("length") <= F.size("words"))
        .where(_phrase(F.slice("words", F.col("start") + 1, F.col("length"))) == F.col("phrase"))
        .select("doc_id", "start", "length", "phrase")
    )


def window_matches(docs: DataFrame, phrases: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, start, length, phrase)``: every place where a document holds a window."""
    documents = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    size = F.least("length", F.lit(shingle_words))
    sizes = sorted(r[0] for r in phrases.select(size).distinct().collect())  # at most shingle_words values
    if not sizes:
        return documents.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"),
                                F.lit("").alias("phrase")).where(F.lit(False))
    return reduce(DataFrame.unionByName, [_matches_of_size(documents, phrases.where(size == k), k) for k in sizes])


def _judged(rows: DataFrame, items: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """``contamination`` for rows ``(doc_id, text)`` whose ids tell different texts apart."""
    scratch_root(rows.sparkSession)
    windows = item_windows(items, item_id, item_text).checkpoint(eager=True)
    found = window_matches(rows, windows.select("phrase", "length").distinct()).checkpoint(eager=True)

    # Matches overlap: each adds only the words after the furthest end so far.
    spans = found.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("length")).alias("stop"))
    before = W.partitionBy("doc_id").orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    covered = F.greatest(
        F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0))), F.lit(0))
    hits = spans.select("doc_id", covered.alias("new")).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    listed = (
        found.select("doc_id", "phrase").distinct().join(windows.select("phrase", "item_id"), "phrase")
        .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    counts = rows.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counts.join(hits.join(listed, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(row_key(doc_id, text).alias("doc_id"), F.col(text).alias("text"))


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids, contaminated)`` for every document.

    ``n_hit`` counts the words inside any match, ``item_ids`` lists the items matched, as sorted
    strings.
    """
    return _judged(_keyed(docs, doc_id, text), items, item_id, item_text).withColumn("doc_id", F.col("doc_id.id"))


def without_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    found = _judged(_keyed(docs, doc_id, text), items, "item_id", "text").where("contaminated").select(F.col("doc_id").alias("_row"))
    rows = docs.select(row_key(docs[doc_id], docs[text]).alias("_row"), F.struct(*[docs[c] for c in docs.columns]).alias("_doc"))
    return rows.join(found, "_row", "left_anti").select(*[F.col("_doc")[c].alias(c) for c in docs.columns])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark items."""
    found = contamination(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "item_ids",
    )
