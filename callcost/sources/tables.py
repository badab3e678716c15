"""Input tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Tables whose rows carry whole documents to parse: CPU-heavy per row, so worth spreading.
DOCUMENT_TABLES = frozenset({"webhook_files", "no_show_files", "spend_downloads"})


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks when its scan yields fewer splits.

    A small file with one row group is one split, so its parsing would run on one core while
    the rest idle; a large table already has more splits than cores and is left as it is.
    """
    return df.repartition(min_partitions) if df.rdd.getNumPartitions() < min_partitions else df


class InputTables:
    """Lazy accessors for the input tables of one folder.

    Document tables are spread over at least as many tasks as the cluster has cores.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_input(self.spark, self.tables_dir, name)
        if name in DOCUMENT_TABLES:
            df = spread(df, self.spark.sparkContext.defaultParallelism)
        return df
