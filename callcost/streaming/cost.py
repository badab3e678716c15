"""The cost-per-booking report kept current while webhooks and spend keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callcost.config import Layers
from callcost.operators import ratio_when_positive, replace_table
from callcost.streaming.flatten import streaming_bookings, streaming_spend
from callcost.streaming.landing import DEFAULT_INTERVAL, land_webhooks, run_or_repeat, trigger_options

DISTINCT_SPEND = ["spend_date", "marketing_channel", "daily_spend"]


def running_cost(bookings: DataFrame, spend_rows: DataFrame) -> DataFrame:
    """Cost per booking by channel over two streams, in one running aggregation.

    Equal (day, channel, amount) entries count once however far apart they arrive: the entries seen so
    far are state without an expiry, whose size is set by days, channels and restatements, not by the
    number of downloads. Bookings are only counted. Channels seen on one side get NULL for the other.
    """
    spend = spend_rows.where(F.col("marketing_channel").isNotNull()).select(*DISTINCT_SPEND).dropDuplicates()
    events = bookings.select(
        F.col("marketing_campaign").alias("marketing_channel"), F.lit(1).alias("booking"), F.lit(None).cast("double").alias("spend")
    ).unionByName(spend.select("marketing_channel", F.lit(None).cast("int").alias("booking"), F.col("daily_spend").alias("spend")))
    totals = events.groupBy("marketing_channel").agg(
        F.sum("booking").alias("total_booked_calls"), F.sum("spend").alias("total_spend"))
    return totals.withColumn("cost_per_booking", ratio_when_positive("total_spend", "total_booked_calls"))


def cost_per_booking_stream(
    spark: SparkSession,
    landing_root: str,
    spend_folder: str,
    event_types: DataFrame,
    layers: Layers,
    checkpoint: str,
    bounded: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Land webhook files in the raw table and publish the cost report to gold, both as data arrives.

    ``spend_folder`` holds raw spend downloads as Parquet files that are only ever added to. Returns the
    two running queries, each with its progress under ``checkpoint``. After each micro-batch the whole
    report, a row for each channel, replaces the gold table, so a batch that is repeated after a failure
    writes the same rows again.
    """
    landing = land_webhooks(
        spark, landing_root, layers.raw_webhooks, f"{checkpoint}/landing", bounded, interval, layers.fmt, max_files_per_trigger)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        replace_table(batch, layers.cost_per_booking_by_channel, layers.fmt)

    def run() -> StreamingQuery:
        report = running_cost(
            streaming_bookings(spark, landing_root, event_types, max_files_per_trigger, f"{checkpoint}/report"),
            streaming_spend(spark, spend_folder, max_files_per_trigger))
        return (
            report.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{checkpoint}/report")
            .foreachBatch(publish)
            .trigger(**trigger_options(bounded=True))
            .start()
        )

    return [landing, run_or_repeat(spark, run, f"{checkpoint}/report", bounded, interval)]


def run_until_stopped(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait for the queries; when one fails, stop the others and raise its error."""
    try:
        for query in queries:
            while not query.awaitTermination(10):
                for other in queries:
                    if other.exception() is not None:
                        raise other.exception()
    finally:
        for query in queries:
            query.stop()
