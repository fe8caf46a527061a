"""Take back a file that was loaded by mistake, leaving gold as if it had never arrived.

The store only grows, so a retraction is a run of its own. It names the loads that are taken back, whose
rows then disappear from all tables, and loads the rows that were rejected only because these loads held
their record key. Just those rows are judged again. The raw archive keeps the file's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators import outcomes
from feedflow.plans.context import LINE_KEEP, FeedRun, key_rows
from feedflow.plans.loads import Clock, _events, bronze_as_split, load_files, new_store, utc_now, write_outcomes
from feedflow.sources.store import REJECT_KEY, TableStore, load_log_from_events
from feedflow.spec import VACCINATION_FEED, FeedSpec


def _freed_rejects(store: TableStore, spec: FeedSpec, gone: DataFrame) -> DataFrame:
    """Rejected duplicates of other loads, typed anew, whose record key no remaining record has.

    Of several with one key only the first stays, in the order of loading.
    """
    duplicates = store.table("rejects").where("reason = 'duplicate_record'").join(gone, "load_id", "left_anti")
    taken = store.table("silver").select("load_id", F.col("record_individual_id").alias("individual_id"), *(c for c in spec.record_key if c != "individual_id"))
    freed = taken.join(gone, "load_id", "left_semi").select(*spec.record_key).distinct()
    remaining = taken.join(gone, "load_id", "left_anti").select(*spec.record_key)
    before = store.base.history.withColumn("vaccine_id", F.col("vaccine_id").cast("int")).select(*spec.record_key)

    lines = store.table("bronze").join(duplicates.select("load_id", "file_path", "line_no").distinct(), ["load_id", "file_path", "line_no"], "left_semi")
    run = FeedRun(store.base, spec)
    typed = outcomes.pre_classify(bronze_as_split(lines, spec, "run_id"), spec, run.vaccine_index, run.site_index, ("run_id", "row_number", *LINE_KEEP))
    waiting = (
        typed.join(duplicates.select(*REJECT_KEY), list(REJECT_KEY), "left_semi")
        .join(freed, list(spec.record_key), "left_semi")
        .join(remaining.unionByName(before), list(spec.record_key), "left_anti")
    )
    order = F.struct("run_id", *outcomes.ORDER_COLUMNS)
    first = waiting.groupBy(*spec.record_key).agg(F.min(order).alias("first"))
    return waiting.join(first, list(spec.record_key)).where(order == F.col("first")).drop("first", "run_id")


def retract_file(store: TableStore, file_path: str, spec: FeedSpec = VACCINATION_FEED, clock: Clock = utc_now) -> int | None:
    """Take back every load of ``file_path`` in the store; the retraction's run id, or None if there is nothing to take back.

    People whom the file created go with it. If a later load refers to one of them by id, nothing is
    changed and ``ValueError`` is raised: take back that load first. The same goes for files with people
    who were merged, as their records can't be told apart any more.
    """
    complete = load_log_from_events(store.events()).where((F.col("file_path") == file_path) & (F.col("last_step") == "complete"))
    gone = complete.select("load_id", "provider", "file_path").checkpoint()
    if gone.isEmpty():
        return None
    ids = gone.select("load_id")
    silver = store.table("silver")
    created = silver.join(ids, "load_id", "left_semi").where("id_source = 'new'").select("record_individual_id")
    if not silver.join(ids, "load_id", "left_anti").join(created, "record_individual_id", "left_semi").isEmpty():
        raise ValueError(f"later loads refer to people that {file_path} created")

    merged = store.table("merged_ids")
    if merged is not None and not silver.join(ids, "load_id", "left_semi").join(merged, F.col("record_individual_id") == merged["individual_id"], "left_semi").isEmpty():
        raise ValueError(f"people in {file_path} have been merged with others")

    restored = _freed_rejects(store, spec, ids).withColumn("outcome", F.lit("accepted"))
    run_id = store.open_run("retraction")
    keyed = key_rows(restored, F.lit(store.last_individual_id()), store.last_silver_id())
    store.write("judged", run_id, keyed)
    judged = store.of_run("judged", run_id)
    write_outcomes(store, run_id, judged, spec, 1)
    store.write("retracted_loads", run_id, ids)
    store.write("restored_rows", run_id, judged.select(*REJECT_KEY))
    store.write("load_events", run_id, _events(gone, "retracted", clock()), step="retracted")
    store.close_run(run_id, "retraction")
    return run_id


def retract_file_load(spark: SparkSession, root: str, file_path: str | None = None) -> DataFrame:
    """Load today's drop, take back one file (default: the largest), and show the records that stay.

    ``restored`` marks those that were loaded only because the file is gone.
    """
    store = new_store(spark, root)
    pending = FeedRun(store.base).pending
    if file_path is None:
        largest = pending.orderBy(F.desc("file_size"), "file_path").first()
        file_path = largest.file_path if largest else ""
    load_files(store)
    run_id = retract_file(store, file_path)
    columns = ["vaccine_id", "vaccination_date", "location_id", "dose_number"]
    silver = store.table("silver")
    if silver is None:
        return spark.createDataFrame([], "individual_id long, vaccine_id int, vaccination_date date, location_id short, dose_number string, restored boolean")
    return silver.select(F.col("record_individual_id").alias("individual_id"), *columns, F.coalesce(F.col("run_id") == F.lit(run_id), F.lit(False)).alias("restored"))
