"""Webhook files: whole-file text rows, in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from callcost.config import files_under
from callcost.functions.json_paths import STANDARD_JSON, is_json
from callcost.sources.folders import LISTED_FILES, add_new_files, list_files, open_folder, read_texts

# File-source options for landing folders: every file at any depth.
# Spark's own limit of 7 days would leave late files out.
ANY_AGE = "36500d"

LANDING_OPTIONS = {"recursiveFileLookup": "true"}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def with_file_lineage(df: DataFrame, path_col: str | None = None) -> DataFrame:
    """Add ``source_file`` and the two typed NULL placeholders of the raw webhook table.

    Without ``path_col`` the location comes from the file source's ``_metadata.file_path``,
    which is the engine's URI form of the file (scheme prefix, percent-encoding).
    """
    path = F.col(path_col) if path_col else F.col("_metadata.file_path")
    return df.select(
        F.col("raw_json"),
        path.alias("source_file"),
        F.lit(None).cast("bigint").alias("file_size_bytes"),
        F.lit(None).cast("string").alias("s3_last_modified"),
    )


def read_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Batch read of a landing folder: one row per non-empty file with its whole text."""
    df = spark.read.options(**LANDING_OPTIONS).text(root, wholetext=True)
    return with_file_lineage(df.withColumnRenamed("value", "raw_json"))


def bound_listing_tasks(spark: SparkSession) -> None:
    """Let the session list files with no more tasks than the cluster has cores.

    A stream looks up the files of every micro-batch again, by default with a task for each of up to
    10,000 files, which takes longer than reading them. A smaller number that the session has is kept.
    """
    spark.conf.set(LISTING_TASKS, min(int(spark.conf.get(LISTING_TASKS)), spark.sparkContext.defaultParallelism))


def stream_raw_files(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Streaming read of a landing folder: each new file becomes one ``raw_json`` row.

    The file source remembers the files it has seen in the query checkpoint, so a restarted
    query picks up only files that are new. Files of any age are taken, however much
    newer the newest one is. With billions of files, move processed ones away (``cleanSource``)
    or set ``max_file_age`` to let the source forget, and ignore, files older than that. ``wholetext`` is passed to ``text`` itself: set as an option, the
    method's default would split files into lines.
    """
    bound_listing_tasks(spark)
    reader = spark.readStream.options(**LANDING_OPTIONS).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.text(root, wholetext=True)
    return df.select(
        F.col("value").alias("raw_json"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def stream_new_files(
    spark: SparkSession, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The columns of ``stream_raw_files`` for one bounded run, whatever the number of files.

    Executors list the landing folder now, and the names of new files join the list under ``checkpoint``,
    which the stream follows: the driver holds the few files of that list, not the landed ones. Progress
    that was begun with Spark's own source goes on with it, and so do folders that only Spark can open.
    """
    taken, folder = f"{checkpoint}/taken_files", open_folder(spark, root)
    begun = {status.getPath().getName() for status in files_under(spark, checkpoint)}
    if "taken_files" not in begun and (folder is None or "offsets" in begun):
        return stream_raw_files(spark, root, max_files_per_trigger)
    if folder is None:
        raise FileNotFoundError(f"cannot list the landing folder {root}")
    add_new_files(spark, list_files(spark, folder), taken, max_files_per_trigger)
    bound_listing_tasks(spark)
    reader = spark.readStream.schema(LISTED_FILES).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", "1")
    return read_texts(spark, reader.parquet(taken), folder)


def landed_files_as_raw(
    webhook_files: DataFrame, landing_root: str, landed_at_col: str | None = None
) -> DataFrame:
    """Raw webhook rows from a table of landed files (path relative to a root, text, time).

    Gives the same rows as landing the folder with the stream: the whole text of each file
    and its location under ``landing_root``. ``landed_at_col`` names a modification-time
    column to keep as ``landed_at``.
    """
    root = landing_root if landing_root.endswith("/") else landing_root + "/"
    extra = [F.col(landed_at_col).alias("landed_at")] if landed_at_col else []
    return webhook_files.select(
        F.col("raw_json"),
        F.concat(F.lit(root), F.col("file_path")).alias("source_file"),
        F.lit(None).cast("bigint").alias("file_size_bytes"),
        F.lit(None).cast("string").alias("s3_last_modified"),
        *extra,
    )


def read_json(spark: SparkSession, root: str, schema=None, cache: bool = False) -> DataFrame:
    """JSON documents under a folder read with a declared schema, one (pretty-printed) file each.

    With ``cache`` the result is kept in executor memory for repeated inspection.
    """
    reader = spark.read.options(**LANDING_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(root, multiLine=True)
    return df.cache() if cache else df


def read_json_documents(
    spark: SparkSession, root: str, staging: str, sampling_ratio: float = 1.0
) -> DataFrame:
    """All JSON documents under a folder with a schema inferred from the documents.

    Each file is one document, possibly pretty-printed; a file holding an array gives one row per
    element. Schema inference would turn a key repeated inside one object into two columns of the
    same name, so it reads the other documents, staged under ``staging`` in compact form. Every
    document is then parsed with that schema (a repeated key has its last value), and text that is
    not JSON is kept in ``_corrupt_record``. ``sampling_ratio`` below 1 infers the schema from a
    sample of the documents, for very large folders.
    """
    folder = open_folder(spark, root)
    if folder is None:
        text = spark.read.options(**LANDING_OPTIONS).text(root, wholetext=True)
    else:
        text = read_texts(spark, list_files(spark, folder), folder).select(F.col("raw_json").alias("value"))
    compact = F.to_json(F.try_parse_json("value"))
    text.select(compact.alias("value")).where(F.col("value").isNotNull()).write.mode("overwrite").text(staging)
    schema = spark.read.option("samplingRatio", str(sampling_ratio)).json(staging).schema
    documents = F.when(is_json("value"), F.from_json("value", ArrayType(schema), STANDARD_JSON))
    parsed = text.select("value", documents.alias("_documents"))
    return parsed.select(
        F.when(F.col("_documents").isNull(), F.col("value")).alias("_corrupt_record"),
        F.explode_outer("_documents").alias("_document"),
    ).select("_document.*", "_corrupt_record")
