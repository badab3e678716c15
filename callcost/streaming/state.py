"""Invitee state upserted continuously as webhook files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callcost.plans.state import merge_invitee_state
from callcost.sources.webhooks import stream_new_files
from callcost.streaming.landing import DEFAULT_INTERVAL, run_or_repeat, trigger_options


def invitee_state_stream(
    spark: SparkSession,
    landing_root: str,
    event_types: DataFrame,
    table: str,
    checkpoint: str,
    bounded: bool = False,
    interval: str = DEFAULT_INTERVAL,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of landed files into the invitee state table.

    Each batch goes through the same upsert as a batch load. Its record of events counts every file
    once, so a micro-batch that is repeated after a failure, wherever it was cut short, changes nothing
    more.
    """

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_invitee_state(spark, table, batch, event_types, fmt)

    def run() -> StreamingQuery:
        files = stream_new_files(spark, landing_root, checkpoint, max_files_per_trigger)
        return (
            files.select(F.col("source_file").alias("file_path"), "raw_json")
            .writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(upsert)
            .trigger(**trigger_options(bounded=True))
            .start()
        )

    return run_or_repeat(spark, run, checkpoint, bounded, interval)
