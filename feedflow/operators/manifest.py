"""The landing manifest: which files exist, which are admitted, which wait.

All operators here work on one row per file, never on file contents, so
they stay small next to the line table however large the files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions import filenames as fn
from feedflow.spec import FeedSpec


def provider_from_filename(files: DataFrame, spec: FeedSpec) -> DataFrame:
    """file_path, base_name, provider, skip_reason for every landing file."""
    name = fn.base_name(F.col("file_path"))
    return files.select(
        "file_path",
        name.alias("base_name"),
        fn.provider(name, spec.provider_max_length).alias("provider"),
        fn.skip_reason(name, spec.provider_max_length).alias("skip_reason"),
    )


def discover_files(files: DataFrame, spec: FeedSpec) -> DataFrame:
    """Files whose base name ends in the feed suffix (any case), with provider and admission.

    Zero-byte files are kept: they are loaded, and audited, with no rows.
    """
    name = fn.base_name(F.col("file_path"))
    provider = fn.provider(name, spec.provider_max_length)
    return files.where(fn.has_suffix(name, spec.file_suffix)).select(
        "file_path",
        "file_size",
        "modified_at",
        provider.alias("provider"),
        provider.isNotNull().alias("admitted"),
    )


def consuming_loads(load_log: DataFrame) -> DataFrame:
    """Load-log rows that consumed their file: completed or failed attempts."""
    return load_log.where(
        (F.col("last_step") == "complete") | F.coalesce(F.col("is_error"), F.lit(False))
    ).select(F.col("file_path").alias("_log_path"), F.col("started_at").alias("_log_started"))


def _is_consumed_condition(manifest: DataFrame, loads: DataFrame):
    return (manifest["file_path"] == loads["_log_path"]) & (
        loads["_log_started"] >= manifest["modified_at"]
    )


def pending_files(manifest: DataFrame, load_log: DataFrame) -> DataFrame:
    """Admitted files that no earlier load consumed.

    A file is consumed by a completed or failed load of the same path that
    started at or after the file's last modification; a stopped attempt or a
    load of an older version of the file does not count.
    """
    admitted = manifest.where("admitted")
    loads = consuming_loads(load_log)
    return admitted.join(loads, _is_consumed_condition(admitted, loads), "left_anti").select(
        "file_path", "provider", "file_size", "modified_at"
    )


def count_waiting_files(pending: DataFrame) -> DataFrame:
    """One row: how many files wait, and whether there is any work at all."""
    return pending.agg(F.count(F.lit(1)).alias("n_files")).select(
        "n_files", (F.col("n_files") > 0).alias("has_work")
    )


def restart_actions(manifest: DataFrame, load_log: DataFrame) -> DataFrame:
    """Per admitted file: skip (consumed), retry (a stopped attempt exists) or load.

    prior_load_id is the latest load id recorded for the path.
    """
    admitted = manifest.where("admitted").select("file_path", "modified_at")
    loads = consuming_loads(load_log)
    consumed = (
        admitted.join(loads, _is_consumed_condition(admitted, loads), "left_semi")
        .select("file_path")
        .withColumn("_consumed", F.lit(True))
    )
    per_path = load_log.groupBy("file_path").agg(
        F.max("load_id").alias("prior_load_id"),
        F.max(
            (~F.coalesce(F.col("is_error"), F.lit(False)) & F.col("ended_at").isNull()).cast("int")
        ).alias("_stopped"),
    )
    return (
        admitted.join(per_path, "file_path", "left")
        .join(consumed, "file_path", "left")
        .select(
            "file_path",
            "prior_load_id",
            F.when(F.col("_consumed"), F.lit("skip"))
            .when(F.col("_stopped") == 1, F.lit("retry"))
            .otherwise(F.lit("load"))
            .alias("action"),
        )
    )


def max_id(df: DataFrame, column: str) -> "F.Column":
    """Largest value of ``column`` (0 for an empty table), as a scalar subquery."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("long")).scalar()


def with_load_ids(pending: DataFrame, load_log: DataFrame) -> DataFrame:
    """Give each pending file the next load id, dense in file_path order.

    The manifest holds one row per file, so the ordering window runs over a
    table the size of the file list, not of the feed.
    """
    from pyspark.sql import Window

    order = Window.orderBy("file_path")
    return pending.withColumn(
        "load_id", (max_id(load_log, "load_id") + F.row_number().over(order)).cast("long")
    )
