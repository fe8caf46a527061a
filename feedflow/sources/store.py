"""The load's tables: append-only Parquet runs over the state known before them.

Layout under one root folder (shared by all executors)::

    <table>/run_id=<N>/...          bronze, judged, silver, individuals, records,
                                    rejects, raw_archive, archived_files
    batches/run_id=<N>/number=<K>/  a mark for each batch of staged rows that is fully promoted
    load_events/run_id=<N>/step=<s>/  audit events, one folder per step
    runs/run_id=<N>/state=<s>/      'open' when a run starts, 'closed' at its end

A run writes each of its tables into its own ``run_id=N`` folder, and its
closing marker last. Readers and id bases only see closed runs, so a run that
stopped half-way stays invisible. It can be resumed if it got as far as promoting; else its
retry is a run of its own with new folders. Either way the result equals that of a run that never
stopped, whatever batch size or policy either of them had.

Taking back a load doesn't rewrite what it wrote. A run of its own names the load in
``retracted_loads`` and the rejects that were loaded in return in ``restored_rows``; readers leave
both out. Merging people works the same way: ``merged_people`` and ``moved_records`` take the place of what
earlier runs held under their ``merged_ids``. The base tables (the people, records and load log known before
the first run) are read in place and never copied or modified.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedflow.session import ensure_checkpoint_dir
from feedflow.sources.tables import FeedTables

STRING = T.StringType()
LONG = T.LongType()

#: Names the load behind each row of gold; only this module and retractions read it.
OF_LOAD = "_load_id"
#: Tables whose rows go when their load is taken back, with the column that names it.
RETRACTABLE = {"silver": "load_id", "rejects": "load_id", "records": OF_LOAD, "individuals": OF_LOAD}

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", LONG),
        T.StructField("seq", T.IntegerType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("provider", STRING),
        T.StructField("file_path", STRING),
        T.StructField("rows_staged", T.IntegerType()),
        T.StructField("is_error", T.BooleanType()),
        T.StructField("message", STRING),
    ]
)

LOAD_LOG_COLUMNS = (
    "load_id",
    "provider",
    "file_path",
    "started_at",
    "ended_at",
    "rows_staged",
    "last_step",
    "is_error",
    "error_message",
)

# Order in which a load's steps advance.
STEP_SEQ = {"started": 1, "staged": 2, "promoted": 3, "complete": 4, "failed": 5, "retracted": 6, "skipped": 0}

#: What tells a row of ``rejects``.
REJECT_KEY = ("load_id", "file_path", "line_no", "vaccine_id", "location_id")


def fresh_root(spark: SparkSession, prefix: str = "feedflow-store") -> str:
    """A new, empty store folder under the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


class TableStore:
    """Run tables under ``root`` on top of the base state in ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: FeedTables):
        self.spark = spark
        self.root = root
        self.base = base

    # ---- low level -----------------------------------------------------
    def path(self, table: str, run_id: int | None = None, **parts: str) -> str:
        p = os.path.join(self.root, table)
        if run_id is not None:
            p = os.path.join(p, f"run_id={run_id}")
        for k, v in parts.items():
            p = os.path.join(p, f"{k}={v}")
        return p

    def _read(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException:
            return None

    def write(self, table: str, run_id: int, df: DataFrame, **parts: str) -> None:
        """Replace this run's folder of ``table`` with ``df``."""
        df.write.mode("overwrite").parquet(self.path(table, run_id, **parts))

    # ---- runs -----------------------------------------------------------
    def _runs(self) -> DataFrame | None:
        return self._read("runs")

    def closed_run_ids(self) -> DataFrame:
        runs = self._runs()
        if runs is None:
            return self.spark.createDataFrame([], "run_id int")
        return runs.where(F.col("state") == "closed").select(F.col("run_id").cast("int")).distinct()

    def open_run(self, policy: str) -> int:
        """A run id that no run has had, stopped ones included."""
        runs = self._runs()
        run_id = 1 if runs is None else int(runs.agg(F.max("run_id")).first()[0]) + 1
        self._mark(run_id, "open", policy)
        return run_id

    def last_closed_run(self) -> int | None:
        """The highest closed run id, or None before the first run closes."""
        return self.closed_run_ids().agg(F.max("run_id")).first()[0]

    def close_run(self, run_id: int, policy: str) -> None:
        """Make the run visible, and keep its highest ids so that later runs needn't look for them."""
        self._mark(run_id, "closed", policy, self._highest("silver", run_id, "silver_id"), self._highest("individuals", run_id, "individual_id"))

    def mark_judged(self, run_id: int, policy: str) -> None:
        """All staged rows of the run have their outcome and ids; from here on it can be resumed."""
        self._mark(run_id, "judged", policy)

    def has_state(self, run_id: int, state: str) -> bool:
        runs = self._runs()
        return runs is not None and not runs.where((F.col("run_id") == run_id) & (F.col("state") == state)).isEmpty()

    def _mark(self, run_id: int, state: str, policy: str, silver_id: int | None = None, individual_id: int | None = None) -> None:
        at = dt.datetime.now(dt.timezone.utc)
        marker = self.spark.createDataFrame([(policy, at, silver_id, individual_id)], "policy string, at timestamp, silver_id long, individual_id long")
        self.write("runs", run_id, marker, state=state)

    def _highest(self, table: str, run_id: int, column: str) -> int | None:
        try:
            return self.of_run(table, run_id).agg(F.max(column)).first()[0]
        except AnalysisException:  # the run wrote no such table
            return None

    # ---- batches of a run that promotes -----------------------------------
    def finish_batch(self, run_id: int, number: int, last_row: int) -> None:
        self.write("batches", run_id, self.spark.createDataFrame([(last_row,)], "last_row long"), number=str(number))

    def finished_batches(self, run_id: int) -> tuple[int, int]:
        """How many batches of staged rows the run has promoted, and up to which row number."""
        try:
            n, last = self.of_run("batches", run_id).agg(F.count("*"), F.max("last_row")).first()
        except AnalysisException:
            return 0, 0
        return n, last or 0

    def of_run(self, table: str, run_id: int) -> DataFrame:
        """What one run wrote to ``table``, whether it is closed or not."""
        return self.spark.read.parquet(self.path(table, run_id))

    # ---- tables over closed runs -----------------------------------------
    def table(self, table: str) -> DataFrame | None:
        """Rows of ``table`` written by closed runs (with their run_id), or None."""
        df = self._closed(table)
        if df is None or table not in RETRACTABLE:
            return df
        load_id = RETRACTABLE[table]
        gone, restored = self._closed("retracted_loads"), self._closed("restored_rows")
        if gone is not None:
            df = df.join(gone.select(F.col("load_id").alias(load_id)), load_id, "left_anti")
            if table == "rejects" and restored is not None:
                df = df.join(restored.select(*REJECT_KEY), list(REJECT_KEY), "left_anti")
        return df.drop(OF_LOAD)

    def _closed(self, table: str) -> DataFrame | None:
        df = self._read(table)
        return None if df is None else df.join(self.closed_run_ids(), "run_id", "left_semi")

    def events(self) -> DataFrame:
        ev = self.table("load_events")
        if ev is None:
            return self.spark.createDataFrame([], EVENT_SCHEMA).withColumn("step", F.lit(None).cast("string"))
        return ev

    def load_log(self) -> DataFrame:
        """The load log: base rows plus one row per load of a closed run, at its latest step."""
        base = self.base.load_log.select(*LOAD_LOG_COLUMNS)
        return base.unionByName(load_log_from_events(self.events()))

    def individuals(self) -> DataFrame:
        """Gold people: those known before, those that loads created, and merged ones in place of their parts."""
        return self._gold(self.base.individuals, self.table("individuals"), self._closed("merged_people"))

    def records(self) -> DataFrame:
        """Gold vaccination records, those of merged people under the id that remains."""
        base = self.base.history.select(
            "individual_id",
            F.col("vaccine_id").cast("int"),
            "vaccination_date",
            F.col("location_id").cast("short"),
            "dose_number",
        )
        moved = self._closed("moved_records")
        return self._gold(base, self.table("records"), None if moved is None else moved.where("stays").drop("stays", "old_individual_id"))

    def _gold(self, base: DataFrame, added: DataFrame | None, merged: DataFrame | None) -> DataFrame:
        """Rows by ``individual_id``, without those that a later run merged."""
        if merged is None:
            return base if added is None else base.unionByName(added.drop("run_id", "batch"))
        rows = base.withColumn("run_id", F.lit(0)).unionByName(merged)
        rows = rows if added is None else rows.unionByName(added.drop("batch"))
        last = self._closed("merged_ids").groupBy("individual_id").agg(F.max("run_id").alias("merged_in"))
        return rows.join(last, "individual_id", "left").where("merged_in IS NULL OR run_id >= merged_in").select(base.columns)

    def retired_ids(self) -> DataFrame | None:
        """``individual_id`` of people merged into another, and the ``remaining_id`` that stands for it now; None before any merge."""
        merged = self._closed("merged_ids")
        if merged is None:
            return None
        return merged.groupBy("individual_id").agg(F.max_by("remaining_id", "run_id").alias("remaining_id")).where("individual_id <> remaining_id")

    def archived_versions(self) -> DataFrame:
        """File versions (path, size, modification time) already archived."""
        archived = self.table("archived_files")
        if archived is None:
            return self.spark.createDataFrame([], "file_path string, file_size long, modified_at timestamp")
        return archived.select("file_path", "file_size", "modified_at")

    def last_silver_id(self) -> int:
        """The largest silver id of all closed runs, 0 before the first."""
        return self._last("silver_id")

    def last_individual_id(self) -> int:
        """The largest person id ever given or known, taken back or not."""
        known = self.base.individuals.agg(F.max("individual_id")).first()[0]
        return max(int(known or 0), self._last("individual_id"))

    def _last(self, column: str) -> int:
        runs = self._runs()
        return 0 if runs is None else int(runs.where("state = 'closed'").agg(F.max(column)).first()[0] or 0)


def load_log_from_events(events: DataFrame) -> DataFrame:
    """One load-log row per load id from its append-only events.

    The last step is the latest non-failure step; a failure sets the error
    flag and message and the end time, and leaves the step where it was.
    """
    ok = F.col("step") != "failed"
    ended = F.col("step").isin("complete", "failed")
    return events.groupBy("load_id").agg(
        F.max_by("provider", F.col("seq")).alias("provider"),
        F.max_by("file_path", F.col("seq")).alias("file_path"),
        F.min(F.when(F.col("step") == "started", F.col("at"))).alias("started_at"),
        F.max(F.when(ended, F.col("at"))).alias("ended_at"),
        F.max("rows_staged").cast("int").alias("rows_staged"),
        F.max_by(F.when(ok, F.col("step")), F.when(ok, F.col("seq"))).alias("last_step"),
        F.coalesce(F.max(F.col("is_error")), F.lit(False)).alias("is_error"),
        F.max(F.when(F.col("step") == "failed", F.col("message"))).alias("error_message"),
    ).select(*LOAD_LOG_COLUMNS)
