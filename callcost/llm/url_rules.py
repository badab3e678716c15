"""URL filters: allow and block rules looked up by hash.

A rule is a host and the beginning of a path, such as ``example.com`` and ``/ads/``. It fits that
host and all its subdomains where the URL's path starts with the rule's. The longest fitting rule
decides. The lookup never compares URLs with rules one by one:

1. a URL is expanded into *expressions*, each an ending of its host joined to a beginning of its
   path. Only shapes that some rule has are made (so many host labels, so many path characters),
   so no fitting rule is missed and a long URL gives no more expressions than a short one;
2. expressions meet rules in an equi-join on the first 32 bits of their SHA-256 hash;
3. the whole hash confirms a meeting, and the longest confirmed rule gives the verdict.

The host is the text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z
lower-cased; the path follows it up to ``?``, ``#`` or the end.

Defined results: a URL that no rule fits is allowed, which includes null URLs and those without
``://``, whose host and path are empty. Of rules that fit equally long, the one with the longer host
wins; a rule that is both allowed and blocked blocks. Rules without a host, path or verdict fit
nothing. Every input row gives one result row, repeated rows and null ids included. Further columns
are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.llm.contamination import LOWER, UPPER
from callcost.llm.skew import join_hot, repeat_rows
from callcost.operators import broadcast_if_bounded
from callcost.sources.tables import read_input

ALLOW, BLOCK = "allow", "block"

# Rules of the registered job: (host, path, verdict).
SITE_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def url_host_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty where it has no ``://``."""
    scheme_end = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(scheme_end > 0, F.substr(url, scheme_end + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def _hashed(expression: Column) -> list[Column]:
    """The whole hash of an expression, and its first 32 bits to join on."""
    digest = F.sha2(expression, 256)
    return [digest.alias("digest"), F.substring(digest, 1, 8).alias("short")]


def hashed_rules(rules: DataFrame) -> DataFrame:
    """Rules ``(host, path, verdict)`` with their hashes, one row for each host and path."""
    host = F.translate("host", UPPER, LOWER)
    usable = rules.where((F.col("host") != "") & F.col("path").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
    one_each = usable.groupBy(host.alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    text = F.concat("host", "path")
    return one_each.select(
        *_hashed(F.concat_ws("\n", "host", "path")), text.alias("rule"), "verdict",
        F.length(text).alias("size"), F.length("host").alias("host_size"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_size"))


def _expressions(host: str, path: str, shapes: Column) -> Column:
    """The expressions of a URL, one for each shape ``(labels, path_size)`` that it is long enough for."""
    labels = F.size(F.split(host, r"\."))
    fitting = F.filter(shapes, lambda s: (s["labels"] <= labels) & (s["path_size"] <= F.length(path)))
    return F.transform(fitting, lambda s: F.concat_ws(
        "\n", F.array_join(F.slice(F.split(host, r"\."), -s["labels"], s["labels"]), "."),
        F.substr(F.col(path), F.lit(1), s["path_size"])))


def judge_urls(rows: DataFrame, rules: DataFrame, row_id: str = "page_id", url: str = "url") -> DataFrame:
    """``(row_id, host, path, rule, verdict)`` for each row; ``rule`` is null where none fits.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    """
    known = hashed_rules(rules)
    shapes = known.select(F.struct("labels", "path_size").alias("s")).agg(F.collect_set("s")).scalar()
    host, path = url_host_path(F.col(url))
    pages = rows.select(F.col(row_id).alias("row_id"), host.alias("host"), path.alias("path")).withColumn(
        "shapes", F.coalesce(shapes, F.array().cast("array<struct<labels:int,path_size:int>>")))
    asked = pages.select("row_id", "host", "path", F.posexplode_outer(
        F.concat(F.array(F.lit(None).cast("string")), _expressions("host", "path", F.col("shapes")))).alias("n", "expression"))
    # A common host puts its expressions on one hash, so the join spreads them.
    met = join_hot(
        asked.select("row_id", "host", "path", "n", *_hashed(F.col("expression"))),
        broadcast_if_bounded(known.select("short", F.col("digest").alias("whole"), "size", "host_size", "rule", "verdict")),
        ["short"], spread_by=["row_id", "path"], how="left")
    fits = F.when(F.col("digest") == F.col("whole"), F.struct("size", "host_size", "rule", "verdict"))
    # The first expression of every row is an empty one: it keeps the row, and counts repeated rows.
    judged = met.groupBy("row_id", "host", "path").agg(
        F.max(fits).alias("best"), F.count_if(F.col("n") == 0).alias("times"))
    return repeat_rows(judged, "times").select(
        F.col("row_id").alias(row_id), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the site rules on the URL of every page."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_input(spark, tables_dir, "pages").select("page_id", "url"), rules)
