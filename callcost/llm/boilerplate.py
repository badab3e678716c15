"""Line dedup: removal of lines that many sites share.

A line is boilerplate when it stands on at least ``min_sites`` distinct sites. Counting distinct
sites exactly for every line of a corpus would shuffle every line and site, so each line hash
first gets a HyperLogLog sketch of its sites; sketches merge by aggregation, map side first. Only
lines whose estimate lies near the threshold get an exact distinct count. ``margin`` is more than
ten standard errors of the sketch, so a line outside it is on the side that its estimate says.

The first occurrence of a boilerplate line (smallest document id, then position) stays, so that no
text vanishes from the corpus and a document that was copied to many sites survives once.

Lines are compared without surrounding blanks; blank lines are never boilerplate. Everything is
DataFrame functions.

Defined results: a null text stays null, a text whose lines all go becomes empty; a null site is
one site of its own; repeated rows of one document are one occurrence; rows that repeat an id with
another text, or have none, are documents of their own, those without an id after all others; all columns of the
documents come back unchanged, apart from the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.llm.rows import row_key
from callcost.llm.skew import join_hot
from callcost.sources.tables import read_input

MIN_SITES = 10
SKETCH_LOG2_SIZE = 12
MARGIN = 0.2


def _lines(docs: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """``(doc, site, pos, k1, k2)``: every line that is not blank, by two independent hashes."""
    line = F.btrim("line", F.lit(" \t\r\v\f"))
    return (
        docs.select(row_key(doc_id, text).alias("doc"), F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("")).alias("site"),
                    F.posexplode(F.split(F.col(text), "\n")).alias("pos", "line"))
        .withColumn("line", line).where(F.col("line") != "")
        .select("doc", "site", "pos", F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), "line").alias("k2"))
    )


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``(k1, k2, first)``: lines on at least ``min_sites`` sites and where each stands first."""
    spread = (
        lines.groupBy("k1", "k2").agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct("doc", "pos")).alias("first"),
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG2_SIZE)).alias("sites"),
        )
        .where((F.col("n") >= min_sites) & (F.col("sites") >= min_sites * (1 - MARGIN)))
        .checkpoint(eager=True)
    )
    far = F.col("sites") > min_sites * (1 + MARGIN)
    near = (
        join_hot(lines, spread.where(~far).select("k1", "k2"), ["k1", "k2"], ["doc"], "left_semi")
        .groupBy("k1", "k2").agg(F.count_distinct("site").alias("exact"))
        .where(F.col("exact") >= min_sites).select("k1", "k2")
    )
    return spread.where(far).select("k1", "k2", "first").unionByName(
        spread.join(near, ["k1", "k2"], "left_semi").select("k1", "k2", "first"))


def _kept_lines(lines: Column, removed: str) -> Column:
    """The lines without those at the sorted positions ``removed``."""
    def stretch(at: Column, i: Column) -> Column:
        previous = F.when(i > 0, F.get(F.col(removed), i - 1)).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(True), at - previous - 1), F.array(F.lit(False)))

    marks = F.flatten(F.transform(removed, stretch))
    marked = F.zip_with(lines, marks, lambda line, keep: F.when(F.coalesce(keep, F.lit(True)), line))
    return F.filter(marked, lambda line: line.isNotNull())


def remove_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source",
                        min_sites: int = MIN_SITES, report: bool = False) -> DataFrame:
    """The documents without boilerplate lines; ``report`` adds ``n_lines_removed``."""
    scratch_root(docs.sparkSession)
    lines = _lines(docs, doc_id, text, site)
    again = F.struct("doc", "pos") != F.col("first")
    removed = (
        join_hot(lines, shared_lines(lines, min_sites), ["k1", "k2"], ["doc"]).where(again)
        .groupBy("doc").agg(F.array_sort(F.collect_set("pos")).alias("_removed"))
    )
    kept = F.array_join(_kept_lines(F.split(F.col(text), "\n"), "_removed"), "\n")
    cleaned = F.when(F.col("_removed").isNull(), F.col(text)).otherwise(kept)
    joined = docs.join(removed, row_key(docs[doc_id], docs[text]) == removed["doc"], "left")
    columns = [cleaned.alias(c) if c == text else docs[c] for c in docs.columns]
    count = [F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("n_lines_removed")] if report else []
    return joined.select(*columns, *count)


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share, and how many went."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return remove_shared_lines(docs, report=True)
