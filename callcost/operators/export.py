"""CSV export of report frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Conventional CSV: quote with '"' only when needed, double embedded quotes, keep spaces,
# write NULL as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header line and no index column.

    ``single_file`` writes one part file, for reports whose size is bounded (a row per channel);
    large frames keep their partitioning so no single task carries them.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder back with every field as text and empty fields as NULL."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (
        spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"})
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )
