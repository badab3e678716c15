"""A text-corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the documents of the next stage. A stage's decisions take effect: the
documents or lines it rejects are gone for the stages after it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import scratch_path, unique_name
from callcost.llm import boilerplate, bpe, contamination, language, simhash
from callcost.sources.tables import read_input


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that are written in a language of the labelled ones."""
    return language.in_known_language(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the lines that many sources share, and count the characters anew."""
    cleaned = boilerplate.remove_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return simhash.keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the documents that hold passages of the benchmark items."""
    return contamination.without_contaminated(docs, read_input(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every document that is left."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_boilerplate),
    ("near-copy removal", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents, by way of tables in the shared checkpoint folder."""
    docs = read_input(spark, tables_dir, "documents")
    folder = scratch_path(spark, unique_name("corpus"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
