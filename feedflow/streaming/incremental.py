"""Incremental loading: landing files treated as a stream of arrivals.

The stream's source is a folder of manifest parts (rows of file_path,
file_size, modified_at), one or more parts per arrival; Structured Streaming's
file source remembers in its checkpoint which parts it has handed out. Each
micro-batch goes through ``foreachBatch`` into the same load the daily job
uses, restricted to files that are admitted and not yet consumed or archived,
so a batch replayed after a restart, or a file listed twice, loads nothing a
second time. The lines of an arriving file are read from the line source the
tables name. Supplied person ids are checked against the people known when
the stream started, as one long run would.
"""

from __future__ import annotations

import copy
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedflow.plans.loads import load_files
from feedflow.plans.reports import reject_counts
from feedflow.session import ensure_checkpoint_dir
from feedflow.sources.store import TableStore
from feedflow.sources.tables import FeedTables

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def arrivals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of arriving manifest rows under ``folder``."""
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def with_copied_lines(tables: FeedTables, files: DataFrame) -> FeedTables:
    """The same tables with a copy of the lines of ``files``.

    A load reads its lines several times, and those of a batch are few among all lines of the source.
    """
    ensure_checkpoint_dir(tables.spark)
    lines = tables.lines_in(files).checkpoint()
    copied = copy.copy(tables)
    copied.lines_in = lambda files: lines
    return copied


def run_incremental_load(
    spark: SparkSession,
    store: TableStore,
    arrivals_folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    on_batch=None,
) -> None:
    """Load everything that has arrived, in micro-batches, then stop.

    ``on_batch(store, log)`` is called after each batch with the batch's
    load-log rows (for monitors that keep their own state).
    """
    known = store.base.individuals

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        files = batch.select("file_path", "file_size", "modified_at").dropDuplicates()
        # Archived versions are not loaded again, so their lines are not needed.
        fresh = files.join(store.archived_versions(), files.columns, "left_anti")
        # A micro-batch is a few files, so their names can filter the scan of lines.
        tables = store.base.only([r.file_path for r in fresh.collect()])
        arrived = TableStore(spark, store.root, with_copied_lines(tables, fresh))
        log = load_files(arrived, files=files, only_waiting=True, known_people=known)
        if on_batch is not None:
            on_batch(store, log, epoch_id)

    query = (
        arrivals(spark, arrivals_folder, max_files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def loaded_outcomes(store: TableStore) -> DataFrame:
    """Every loaded line and lookup pair with its outcome: rejects plus accepted silver rows."""
    key = ["file_path", "line_no", "vaccine_id", "location_id"]
    rejects = store.table("rejects")
    silver = store.table("silver")
    parts = []
    if rejects is not None:
        parts.append(rejects.select(*key, F.col("reason").alias("outcome")))
    if silver is not None:
        parts.append(silver.select(*key, F.lit("accepted").alias("outcome")))
    if not parts:
        schema = "file_path string, line_no long, vaccine_id int, location_id short, outcome string"
        return store.spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class RejectCounter:
    """Running reject counts per (provider, reason), updated after every batch.

    ``folder`` holds the counts of each closed run. A batch adds those of the runs that have none
    yet, so a replayed batch counts nothing twice, and one that stopped before it had counted is
    made up for by the next.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def _counted(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.folder)
        except AnalysisException:
            return None

    def __call__(self, store: TableStore, log: DataFrame, epoch_id: int) -> None:
        rejects, counted = store.table("rejects"), self._counted(store.spark)
        if rejects is None:
            return
        closed = {r.run_id for r in store.closed_run_ids().collect()}
        done = set() if counted is None else {r.run_id for r in counted.select("run_id").distinct().collect()}
        providers = store.load_log().select("load_id", "provider")
        for run_id in sorted(closed - done):
            # Only this run's folder is read.
            batch = rejects.where(F.col("run_id") == run_id).join(providers, "load_id")
            counts = reject_counts(batch.withColumnRenamed("reason", "outcome"))
            counts.write.mode("overwrite").parquet(os.path.join(self.folder, f"run_id={run_id}"))

    def current(self, spark: SparkSession) -> DataFrame:
        counted = self._counted(spark)
        if counted is None:
            return spark.createDataFrame([], "provider string, reason string, n_rows long, n_files long")
        return counted.groupBy("provider", "reason").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_files").alias("n_files"))
