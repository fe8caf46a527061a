"""The strict load: a fatal row fails its whole file, as key and NOT NULL constraints would.

Files count in path order (their load ids), each as its own load: a file's
duplicates and known people are judged against history, the known people
and everything that earlier *successful* files loaded. Which files succeed
therefore depends on earlier files' success. Instead of loading files one by
one, the set of successful files is found as a fixed point: start from every
file without a row-local fatal reason, derive each file's status from the
statuses of the files before it, and repeat until nothing changes. Round t
settles at least the first t files, so the loop ends; each round is a few
joins and aggregates over the rows that carry a person id. People created by
an earlier successful file get ids right after the existing ones, in order,
so a later file may refer to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.operators import keys, manifest, outcomes
from feedflow.plans.context import FeedRun, key_rows
from feedflow.plans.loads import (
    _events,
    _pending,
    archive,
    bronze_as_split,
    by_load_id,
    new_store,
    newly_skipped,
    not_staged_rejects,
    only_skipped,
    stage,
    typed_fields,
    utc_now,
    with_details,
    write_outcomes,
)
from feedflow.sources.store import TableStore
from feedflow.spec import VACCINATION_FEED, FeedSpec

ROW_LOCAL_FATAL = ("field_too_long", "bad_individual_id", "bad_date_of_birth", "bad_sex")


def _files_before(files: DataFrame, ok: DataFrame, value: str) -> DataFrame:
    """Per file: the sum of ``value`` over successful files with a smaller load id."""
    before = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    flagged = files.join(ok.withColumn("_ok", F.lit(1)), "load_id", "left")
    return flagged.select(
        "load_id",
        F.coalesce(
            F.sum(F.when(F.col("_ok") == 1, F.col(value)).otherwise(0)).over(before), F.lit(0)
        ).alias("_before"),
    )


def strict_outcomes(run: FeedRun, bronze: DataFrame, not_staged: DataFrame, people: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of staged rows under the strict policy, and the load ids of successful files.

    ``not_staged`` holds the rejects among lines that never reached ``bronze``; they can fail a file too.
    """
    spec = run.spec
    keep = ("row_number", "load_id", "file_path", "line_no")
    rows = outcomes.pre_classify(bronze_as_split(by_load_id(bronze), spec), spec, run.vaccine_index, run.site_index, keep, typed_fields(spec))
    # Every round compares ids with the largest one; it is looked up once.
    base_max = F.lit(people.sparkSession.range(1).select(manifest.max_id(people, "individual_id")).first()[0])
    files = run.pending_small.select("load_id")

    fatal_rows = rows.select("load_id", F.col("_pre").alias("reason")).unionByName(not_staged.select("load_id", "reason"))
    fatal_local = fatal_rows.where(F.col("reason").isin(*ROW_LOCAL_FATAL)).select("load_id").distinct().checkpoint()
    new_rows = rows.where(F.col("_pre").isNull() & (F.col("id_status") == "none"))
    new_counts = files.join(
        new_rows.groupBy("load_id").agg(F.count(F.lit(1)).alias("_new")), "load_id", "left"
    ).withColumn("_new", F.coalesce("_new", F.lit(0)))
    # Rank of each new-person row inside its file, without a per-file window.
    ranked_new = keys.dense_ranks(
        new_rows.select("load_id", "file_path", "line_no", "vaccine_id", "location_id"),
        "file_path",
        "line_no",
        tie_cols=("vaccine_id", "location_id"),
    )
    all_before = _files_before(new_counts, files, "_new")
    ranked_new = ranked_new.join(all_before, "load_id").withColumn(
        "_rank_in_file", F.col("rank") - F.col("_before")
    ).select("load_id", "vaccine_id", "_rank_in_file").checkpoint()

    people_ids = people.select("individual_id", F.lit(True).alias("_base_known")).dropDuplicates(
        ["individual_id"]
    )
    hist_pairs = history.select("individual_id", F.col("vaccine_id").cast("int")).distinct().withColumn(
        "_in_hist", F.lit(True)
    )
    cands = (
        rows.where(F.col("_pre").isNull() & (F.col("id_status") == "valid"))
        .select("row_number", "load_id", "file_path", "line_no", "vaccine_id", "location_id", "individual_id")
        .join(people_ids, "individual_id", "left")
        .join(hist_pairs, ["individual_id", "vaccine_id"], "left")
    )
    first_in_file = cands.groupBy("load_id", "individual_id", "vaccine_id").agg(
        F.min(outcomes.order_struct()).alias("_first")
    )
    cands = cands.join(first_in_file, ["load_id", "individual_id", "vaccine_id"]).withColumn(
        "_dup_local", F.coalesce(F.col("_in_hist"), F.lit(False)) | (outcomes.order_struct() > F.col("_first"))
    ).drop("_first")
    cands = cands.checkpoint()
    row = ["row_number", "vaccine_id", "location_id"]

    def judge(ok: DataFrame) -> tuple[DataFrame, DataFrame]:
        before = _files_before(new_counts, ok, "_new")
        judged = cands.join(before, "load_id").withColumn(
            "_known",
            F.coalesce(F.col("_base_known"), F.lit(False))
            | ((F.col("individual_id") > base_max) & (F.col("individual_id") <= base_max + F.col("_before"))),
        )
        created = (
            ranked_new.join(ok, "load_id", "left_semi")
            .join(before, "load_id")
            .select(
                (base_max + F.col("_before") + F.col("_rank_in_file")).alias("individual_id"),
                "vaccine_id",
                "load_id",
            )
        )
        holders = (
            judged.where("_known")
            .join(ok, "load_id", "left_semi")
            .select("individual_id", "vaccine_id", "load_id")
            .unionByName(created)
            .groupBy("individual_id", "vaccine_id")
            .agg(F.min("load_id").alias("_holder"))
        )
        judged = judged.join(holders, ["individual_id", "vaccine_id"], "left").withColumn(
            "_strict",
            F.when(~F.col("_known"), F.lit("unknown_individual")).when(
                F.col("_dup_local") | (F.col("_holder") < F.col("load_id")), F.lit("duplicate_record")
            ),
        )
        # Few rows fail a check. They tell the failing files, and those of the last round are the verdicts.
        failed = judged.where(F.col("_strict").isNotNull()).select("load_id", *row, F.col("_strict").alias("_cross")).checkpoint()
        failing = failed.select("load_id").unionByName(fatal_local).distinct()
        return files.join(failing, "load_id", "left_anti"), failed.drop("load_id")

    ok = files.join(fatal_local, "load_id", "left_anti").checkpoint()
    while True:
        nxt, verdicts = judge(ok)
        nxt = nxt.checkpoint()
        changed = nxt.join(ok, "load_id", "left_anti").count() + ok.join(nxt, "load_id", "left_anti").count()
        ok = nxt
        if changed == 0:
            break

    final = rows.join(verdicts, row, "left")
    outcome = F.coalesce(F.col("_pre"), F.col("_cross"), F.lit("accepted"))
    return final.withColumn("outcome", outcome).drop(*outcomes.HELPER_COLUMNS, "_cross"), ok


def strict_load(store: TableStore, spec: FeedSpec = VACCINATION_FEED, clock=utc_now) -> DataFrame:
    """Load every pending file under the strict policy; the run's load-log rows."""
    tables = store.base
    log = store.load_log()
    people = store.individuals()
    history = store.records()
    probe = FeedRun(tables, spec, load_log=log)
    run = FeedRun(
        tables, spec, pending_override=_pending(store, probe, log), people=people, history=history, load_log=log
    )
    handled = run.pending_small
    skipped = newly_skipped(store, probe)
    if handled.isEmpty():
        return only_skipped(store, skipped, clock())
    run_id = store.open_run("strict")
    stage(store, run_id, run, skipped, clock)

    store.write("rejects", run_id, not_staged_rejects(run), batch="0")
    bronze, not_staged = store.of_run("bronze", run_id), store.of_run("rejects", run_id)
    rows, ok = strict_outcomes(run, bronze, not_staged, people, history)
    # What a failing file would have loaded stays out; its rejects are kept.
    loaded = rows.join(ok.withColumn("_ok", F.lit(True)), "load_id", "left").where("_ok OR outcome <> 'accepted'")
    # Numbering reads the rows twice; the joins of the checks run once.
    keyed = key_rows(loaded.drop("load_id", "_ok").checkpoint(), F.lit(store.last_individual_id()), store.last_silver_id())
    store.write("judged", run_id, with_details(keyed, bronze, spec))
    write_outcomes(store, run_id, store.of_run("judged", run_id), spec, 1)

    ended = clock()
    fatal = store.of_run("rejects", run_id).where(F.col("reason").isin(*sorted(spec.fatal_reasons)))
    order = F.array_position(F.array(*[F.lit(r) for r in spec.reject_order]), F.col("reason"))
    first_fatal = fatal.groupBy("load_id").agg(
        F.min_by("reason", F.struct(F.col("line_no"), order)).alias("_reason")
    )
    failed = handled.join(ok, "load_id", "left_anti").join(first_fatal, "load_id", "left")
    good = handled.join(ok, "load_id", "left_semi")
    store.write(
        "load_events",
        run_id,
        _events(failed, "failed", ended, is_error=F.lit(True), message=F.col("_reason")),
        step="failed",
    )
    store.write("load_events", run_id, _events(good, "promoted", ended), step="promoted")
    archive(store, run_id, handled)
    store.write("load_events", run_id, _events(good, "complete", clock()), step="complete")
    store.close_run(run_id, "strict")
    return store.load_log().join(handled.select("load_id"), "load_id", "left_semi")


def strict_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Load pending files under the strict policy; one load-log row per file."""
    return strict_load(new_store(spark, root))


def load_events_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The audit events of a strict load: one row per file and step, skipped feed files included."""
    store = new_store(spark, root)
    strict_load(store)
    columns = ["file_path", "step", "load_id", "provider", "event_at", "rows_staged", "message"]
    steps = store.events().withColumn("event_at", F.col("at")).withColumn("rows_staged", F.when(F.col("step") == "staged", F.col("rows_staged")))
    skipped = store.table("skipped_files")
    if skipped is None:
        return steps.select(*columns)
    feed_files = manifest.discover_files(store.base.files, VACCINATION_FEED).where("NOT admitted").select("file_path")
    return steps.select(*columns).unionByName(
        skipped.join(feed_files, "file_path", "left_semi").select(
            "file_path", F.lit("skipped").alias("step"), F.col("at").alias("event_at"), F.col("skip_reason").alias("message")
        ),
        allowMissingColumns=True,
    )


def record_failures(spark: SparkSession, root: str) -> DataFrame:
    """Loads the strict policy failed, with the reason of each file's first fatal row."""
    return strict_feed_load(spark, root).where("is_error").select(
        "load_id", "file_path", "last_step", "is_error", "error_message", "ended_at"
    )
