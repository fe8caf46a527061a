"""Streaming monitor of drops: files, bytes and data lines per provider and arrival day.

A stateful Structured Streaming aggregation over the arrivals stream. Each
file is counted once: the stream drops repeated (file_path, modified_at)
versions with state kept in the checkpoint, and no watermark is set, so a
file modified days after others still counts in its own day. Data-line
counts per file come from the line table with a stream-static join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.dates import utc_date
from feedflow.operators.lines import FIRST_DATA_LINE
from feedflow.operators.manifest import discover_files
from feedflow.spec import VACCINATION_FEED, FeedSpec
from feedflow.streaming.incremental import arrivals


def daily_arrivals(
    spark: SparkSession,
    arrivals_folder: str,
    lines: DataFrame,
    spec: FeedSpec = VACCINATION_FEED,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of (provider, day, n_files, bytes, data_lines)."""
    files = arrivals(spark, arrivals_folder, max_files_per_trigger).dropDuplicates(
        ["file_path", "modified_at"]
    )
    admitted = discover_files(files, spec).where("admitted")
    per_file = (
        lines.where(F.col("line_no") >= FIRST_DATA_LINE)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        admitted.join(per_file, "file_path", "left")
        .withColumn("day", utc_date(F.col("modified_at")))
        .groupBy("provider", "day")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("file_size").cast("long").alias("bytes"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("data_lines"),
        )
    )


def run_daily_arrivals(
    spark: SparkSession,
    arrivals_folder: str,
    lines: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every arrived part, keeping the full result table at ``output``."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (
        daily_arrivals(spark, arrivals_folder, lines, max_files_per_trigger=max_files_per_trigger)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
