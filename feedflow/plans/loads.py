"""Load jobs: landing files through bronze, silver and gold, with rejects, audit and archive.

``load_files`` is the engine behind the daily load (all pending files, one run) and the
single-file load. It writes, each into the run's own folders: start events, bronze, and the judged
rows: every staged row with its outcome and ids, decided once for the whole run. Promotion then only
copies ranges of judged rows to silver, people, records and rejects, and marks each range that is done.
Last come the raw archive and the run's closing marker. Nothing of a run is visible before it closes.

A run that stopped while it promoted is finished by ``resume_load``; one that stopped earlier is
retried by the next load as a run of its own. Both end in the same tables as one clean run. Running the
job again over the tables it wrote finds nothing pending and writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.text import clean_text
from feedflow.operators import lines as line_ops
from feedflow.operators import manifest, outcomes
from feedflow.operators.matching import resolve_people
from feedflow.plans.context import (
    LINE_KEEP,
    FeedRun,
    key_rows,
    new_people_rows,
    record_rows,
    silver_rows,
)
from feedflow.sources.store import LOAD_LOG_COLUMNS, OF_LOAD, STEP_SEQ, TableStore, fresh_root
from feedflow.sources.tables import FeedTables, read_tables
from feedflow.spec import PERSON_COLUMNS, VACCINATION_FEED, FeedSpec

Clock = Callable[[], dt.datetime]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _events(files: DataFrame, step: str, at: dt.datetime, **cols) -> DataFrame:
    """One audit event per file for ``step``."""
    return files.select(
        "load_id",
        F.lit(STEP_SEQ[step]).alias("seq"),
        F.lit(at).cast("timestamp").alias("at"),
        "provider",
        "file_path",
        cols.get("rows_staged", F.lit(None).cast("int")).alias("rows_staged"),
        cols.get("is_error", F.lit(False)).alias("is_error"),
        cols.get("message", F.lit(None).cast("string")).alias("message"),
    )


def bronze_as_split(bronze: DataFrame, spec: FeedSpec, *extra: str) -> DataFrame:
    """Stored bronze rows in the shape the classifier reads (fields array, staging flags)."""
    return bronze.select(
        *extra,
        "row_number",
        *LINE_KEEP,
        *(F.lit(False).alias(c) for c in outcomes.STAGING_FLAGS),
        F.array(*[F.col(c) for c in spec.field_names]).alias("fields"),
    )


def by_load_id(bronze: DataFrame) -> DataFrame:
    """One run's bronze rows with load ids for file paths, which they follow in order.

    The checks move and sort numbers faster than paths; ``with_details`` brings the paths back.
    """
    return bronze.withColumn("file_path", F.col("load_id"))


def judge(store: TableStore, run: FeedRun, bronze: DataFrame, match_people: bool = False) -> DataFrame:
    """Staged rows by lookup pair, each with its outcome and the ids it gets.

    With ``match_people``, rows without a person id are matched to known people by their details.
    The checks run on the few columns they need; see ``with_details`` for the rest.
    """
    last_id = store.last_individual_id()
    details = ("first_name", "last_name") if match_people else ()
    rows = outcomes.classify(
        bronze_as_split(by_load_id(bronze), run.spec),
        run.spec,
        run.vaccine_index,
        run.site_index,
        run.people,
        run.history,
        ("row_number", "file_path", "line_no"),
        carry=(*typed_fields(run.spec), *details),
        resolve=(lambda known: resolve_people(known, run.people, last_id)) if match_people else None,
        retired=store.retired_ids(),
    )
    # Numbering reads the rows twice; the joins of the checks run once.
    rows = rows.drop(*details).checkpoint()
    if not match_people:
        return with_details(key_rows(rows, F.lit(last_id), store.last_silver_id()), bronze, run.spec)
    created = F.when(F.col("id_source") == "new", F.col("individual_id"))
    keyed = key_rows(rows.withColumn("_creates", F.col("creates_person")), F.lit(last_id), store.last_silver_id())
    keyed = keyed.withColumns(
        {"new_individual_id": created, "individual_id": F.when(created.isNull(), F.col("individual_id")), "creates_person": F.col("_creates")}
    ).drop("_creates")
    return with_details(keyed, bronze, run.spec)


def typed_fields(spec: FeedSpec) -> tuple[str, ...]:
    """Fields that are parsed for the checks and kept from there."""
    return (spec.event_date_field, spec.birth_date_field, spec.sex_field)


def with_details(judged: DataFrame, bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Judged rows with what their tables need of the staged line: cleansed texts if accepted, else the raw line.

    Only the raw line is moved to the judged row, and split there.
    """
    wanted = [rule for rule in spec.text_rules if rule.column in (*PERSON_COLUMNS, "dose_number")]
    lines = bronze.select("row_number", "load_id", "provider", "file_path", "raw_line")
    accepted = F.col("outcome") == "accepted"
    rows = line_ops.with_fields(judged.drop("file_path", *(rule.column for rule in wanted)).join(lines, "row_number"), spec)
    texts = {rule.column: F.when(accepted, clean_text(F.get("fields", rule.position), rule.width)) for rule in wanted}
    return rows.withColumns(texts | {"raw_line": F.when(~accepted, F.col("raw_line"))}).drop("n_fields", "fields")


def promote(
    store: TableStore, run_id: int, spec: FeedSpec = VACCINATION_FEED, batch_size: int | None = None, until: int | None = None
) -> None:
    """Copy the run's judged rows to silver, people, records and rejects, from where it stopped.

    Rows go in row-number order, ``batch_size`` at a time (default: all at once), up to row
    ``until``. A batch counts once its mark is written; one that stopped before is written anew.
    """
    judged = store.of_run("judged", run_id)
    last = int(store.of_run("bronze", run_id).agg(F.max("row_number")).first()[0] or 0)
    last = last if until is None else min(until, last)
    number, done = store.finished_batches(run_id)
    while done < last or number == 0:
        number += 1
        upto = last if batch_size is None else min(done + batch_size, last)
        write_outcomes(store, run_id, judged.where(F.col("row_number").between(done + 1, upto)), spec, number)
        store.finish_batch(run_id, number, upto)
        done = upto


def write_outcomes(store: TableStore, run_id: int, judged: DataFrame, spec: FeedSpec, batch: int) -> None:
    """Write accepted rows to silver and gold, and the others to the rejects."""
    accepted, load = judged.where(F.col("outcome") == "accepted"), F.col("load_id").alias(OF_LOAD)
    store.write("silver", run_id, _silver_with_lineage(accepted, spec), batch=str(batch))
    store.write("individuals", run_id, new_people_rows(accepted, spec, load), batch=str(batch))
    store.write("records", run_id, record_rows(accepted, load), batch=str(batch))
    store.write("rejects", run_id, _rejects(judged), batch=str(batch))


def waiting_rows(store: TableStore, run_id: int) -> DataFrame:
    """Staged rows of a run that no finished batch has promoted."""
    _, done = store.finished_batches(run_id)
    return store.of_run("bronze", run_id).where(F.col("row_number") > done)


def _archive_rows(tables: FeedTables, files: DataFrame) -> DataFrame:
    """Every line of each handled file, header included; a zero-byte file as one empty row."""
    lines = tables.lines_in(files).join(
        files.select("file_path", "file_size", "modified_at"), "file_path"
    )
    empty = files.where(F.col("file_size") == 0).select(
        "file_path",
        "file_size",
        "modified_at",
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("raw_line"),
    )
    return lines.select("file_path", "file_size", "modified_at", "line_no", "raw_line").unionByName(empty)


def newly_skipped(store: TableStore, run: FeedRun) -> DataFrame:
    """Landing files that no load can take, with the reason: no usable provider, or a hidden name.

    A file version is named once: versions recorded by earlier runs are left out.
    """
    named = run.files_named.where(F.col("skip_reason").isNotNull()).join(
        store.base.files.select("file_path", "file_size", "modified_at"), "file_path"
    )
    hidden = store.base.hidden_files
    if hidden is not None:
        named = named.select("file_path", "file_size", "modified_at", "skip_reason").unionByName(
            hidden.withColumn("skip_reason", F.lit("hidden_name"))
        )
    earlier = store.table("skipped_files")
    if earlier is not None:
        named = named.join(
            earlier.select("file_path", "file_size", "modified_at"),
            ["file_path", "file_size", "modified_at"],
            "left_anti",
        )
    return named.select("file_path", "file_size", "modified_at", "skip_reason")


def record_skipped(store: TableStore, run_id: int, skipped: DataFrame, at: dt.datetime) -> None:
    """Audit event for each skipped landing file."""
    store.write("skipped_files", run_id, skipped.withColumn("at", F.lit(at).cast("timestamp")))


def only_skipped(store: TableStore, skipped: DataFrame, at: dt.datetime) -> DataFrame:
    """End a load that found nothing to load: record skipped files if there are new ones; no load-log rows."""
    if not skipped.isEmpty():
        run_id = store.open_run("audit")
        record_skipped(store, run_id, skipped, at)
        store.close_run(run_id, "audit")
    return store.spark.createDataFrame([], store.load_log().schema).select(*LOAD_LOG_COLUMNS)


def archive(store: TableStore, run_id: int, handled: DataFrame) -> None:
    """Keep the lines of the handled files, and one row per file; versions kept before are left out."""
    version = ["file_path", "file_size", "modified_at"]
    fresh = handled.join(store.archived_versions(), version, "left_anti")
    store.write("raw_archive", run_id, _archive_rows(store.base, fresh))
    store.write("archived_files", run_id, fresh.select(*version))


def _pending(store: TableStore, run: FeedRun, log: DataFrame) -> DataFrame:
    waiting = manifest.pending_files(run.manifest, log)
    return waiting.join(
        store.archived_versions(), ["file_path", "file_size", "modified_at"], "left_anti"
    )


def load_files(
    store: TableStore,
    spec: FeedSpec = VACCINATION_FEED,
    files: DataFrame | None = None,
    clock: Clock = utc_now,
    batch_size: int | None = None,
    only_waiting: bool = False,
    known_people: DataFrame | None = None,
    match_people: bool = False,
) -> DataFrame:
    """Load ``files`` (default: every pending file) as one quarantine run; its load-log rows.

    ``only_waiting`` keeps just the given files that are admitted and not yet
    consumed or archived (for replayed stream batches). ``known_people``
    replaces the people that supplied ids are checked against. ``match_people``
    looks for rows without a person id among known people first.
    """
    run_id, log = stage_files(store, spec, files, clock, only_waiting, known_people, match_people)
    return log if run_id is None else resume_load(store, run_id, spec, clock, batch_size)


def stage_files(
    store: TableStore,
    spec: FeedSpec = VACCINATION_FEED,
    files: DataFrame | None = None,
    clock: Clock = utc_now,
    only_waiting: bool = False,
    known_people: DataFrame | None = None,
    match_people: bool = False,
) -> tuple[int | None, DataFrame | None]:
    """Stage and judge files (see ``load_files``), ready for promotion: the open run's id.

    With nothing to load there is no run, but an empty load log.
    """
    log = store.load_log()
    probe = FeedRun(store.base, spec, load_log=log)
    if files is None:
        chosen = _pending(store, probe, log)
    elif only_waiting:
        named = manifest.discover_files(files, spec)
        waiting = manifest.pending_files(named, log)
        chosen = waiting.join(
            store.archived_versions(), ["file_path", "file_size", "modified_at"], "left_anti"
        )
    else:
        chosen = files
    people = store.individuals() if known_people is None else known_people
    run = FeedRun(store.base, spec, pending_override=chosen, people=people, history=store.records(), load_log=log)
    handled = run.pending_small
    skipped = newly_skipped(store, probe)
    if handled.isEmpty():
        return None, only_skipped(store, skipped, clock())

    run_id = store.open_run("quarantine")
    stage(store, run_id, run, skipped, clock)
    store.write("rejects", run_id, not_staged_rejects(run), batch="0")
    store.write("judged", run_id, judge(store, run, store.of_run("bronze", run_id), match_people))
    store.mark_judged(run_id, "quarantine")
    return run_id, None


def stage(store: TableStore, run_id: int, run: FeedRun, skipped: DataFrame, clock: Clock) -> None:
    """Write the run's files, its bronze rows, and the events up to that step."""
    handled = run.pending_small
    record_skipped(store, run_id, skipped, clock())
    store.write("load_events", run_id, _events(handled, "started", clock()), step="started")
    store.write("handled_files", run_id, handled)
    # Read back, the list brings no conditions on file names that would be tested on every line.
    run.pending_small = store.of_run("handled_files", run_id)
    store.write("bronze", run_id, run.staged_ranked)
    per_file = store.of_run("bronze", run_id).groupBy("load_id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    staged_files = handled.join(per_file, "load_id", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    store.write("load_events", run_id, _events(staged_files, "staged", clock(), rows_staged=F.col("_n")), step="staged")


def resume_load(
    store: TableStore, run_id: int, spec: FeedSpec = VACCINATION_FEED, clock: Clock = utc_now, batch_size: int | None = None
) -> DataFrame:
    """Promote what still waits of a judged run, archive its files and close it; its load-log rows.

    A closed run stays as it is. A run can't be resumed once a later one has closed, as both would
    have given out the same ids; its files are then still pending, and the next load takes them.
    """
    if not store.has_state(run_id, "closed"):
        if not store.has_state(run_id, "judged"):
            raise ValueError(f"run {run_id} stopped before its rows were judged; load its files again")
        if (store.last_closed_run() or 0) > run_id:
            raise ValueError(f"a later run than {run_id} has closed; load its files again")
        handled = store.of_run("handled_files", run_id)
        promote(store, run_id, spec, batch_size)
        store.write("load_events", run_id, _events(handled, "promoted", clock()), step="promoted")
        archive(store, run_id, handled)
        store.write("load_events", run_id, _events(handled, "complete", clock()), step="complete")
        store.close_run(run_id, "quarantine")
    return store.load_log().join(store.of_run("handled_files", run_id).select("load_id"), "load_id", "left_semi")


def _silver_with_lineage(keyed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Silver rows plus the load they came from, the person whose gold record they made, and how it was found."""
    person = F.coalesce("individual_id", "new_individual_id")
    source = F.col("id_source") if "id_source" in keyed.columns else F.when(F.col("individual_id").isNull(), "new").otherwise("supplied")
    return silver_rows(keyed.withColumns({"record_individual_id": person, "id_source": source}), spec, extra=LINEAGE)


#: What silver keeps besides its own columns.
LINEAGE = ("load_id", "provider", "record_individual_id", "id_source")


def not_staged_rejects(run: FeedRun) -> DataFrame:
    """Rejects for lines that never reach staging: too few fields or an over-wide field.

    Their reason is decided by the line alone and they match no lookup, so
    they skip the classifier's joins.
    """
    spec = run.spec
    short = F.col("n_fields") < spec.n_fields
    wide = line_ops.longest_field(spec) > spec.staging_width
    return line_ops.with_fields(run.data_lines.where(~line_ops.fits_staging(spec)), spec).where(short | wide).select(
        "load_id",
        "file_path",
        "line_no",
        F.lit(None).cast("int").alias("vaccine_id"),
        F.lit(None).cast("short").alias("location_id"),
        F.when(short, F.lit("short_line")).otherwise(F.lit("field_too_long")).alias("reason"),
        "raw_line",
    )


def _rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") != "accepted").select(
        "load_id",
        "file_path",
        "line_no",
        "vaccine_id",
        "location_id",
        F.col("outcome").alias("reason"),
        "raw_line",
    )


# ---- jobs ----------------------------------------------------------------


def new_store(spark: SparkSession, root: str) -> TableStore:
    """A fresh store over the tables in ``root`` (under the shared checkpoint folder)."""
    return TableStore(spark, fresh_root(spark), read_tables(spark, root))


def daily_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every pending landing file in one quarantine run; this run's load log."""
    return load_files(new_store(spark, root))


def single_file_load(spark: SparkSession, root: str, file_path: str | None = None) -> DataFrame:
    """Load one named landing file (even if consumed before); its load-log row.

    Without a path, the first admitted file in path order is loaded.
    """
    store = new_store(spark, root)
    run = FeedRun(store.base)
    admitted = run.manifest.where("admitted")
    if file_path is None:
        first = admitted.agg(F.min("file_path")).first()[0]
        if first is None:
            return store.spark.createDataFrame([], store.load_log().schema)
        file_path = first
    chosen = admitted.where(F.col("file_path") == F.lit(file_path)).select(
        "file_path", "provider", "file_size", "modified_at"
    )
    return load_files(store, files=chosen)


def store_after_daily_load(spark: SparkSession, root: str, batch_size: int | None = None) -> TableStore:
    """Run the daily load into a fresh store and hand back the store."""
    store = new_store(spark, root)
    load_files(store, batch_size=batch_size)
    return store


def _run_table(store: TableStore, table: str) -> DataFrame:
    df = store.table(table)
    if df is None:
        raise RuntimeError(f"no {table} rows were written")
    return df.drop("run_id", "batch")


def skipped_files(spark: SparkSession, root: str) -> DataFrame:
    """Record the landing files skipped for lack of a provider; return their events."""
    store = new_store(spark, root)
    run_id = store.open_run("audit")
    record_skipped(store, run_id, newly_skipped(store, FeedRun(store.base)), utc_now())
    store.close_run(run_id, "audit")
    return _run_table(store, "skipped_files")


def stage_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows the daily load staged and wrote (row number, load id, raw fields)."""
    store = store_after_daily_load(spark, root)
    bronze = _run_table(store, "bronze")
    return bronze.select("row_number", "load_id", "file_path", "line_no", *VACCINATION_FEED.field_names)


def open_loads(spark: SparkSession, root: str) -> DataFrame:
    """The start events of the pending files, written before staging, as load-log rows."""
    store = new_store(spark, root)
    log = store.load_log()
    run = FeedRun(store.base, load_log=log)
    files = FeedRun(store.base, pending_override=_pending(store, run, log), load_log=log).pending_small
    if files.isEmpty():
        return spark.createDataFrame([], log.schema)
    run_id = store.open_run("quarantine")
    store.write("load_events", run_id, _events(files, "started", utc_now()), step="started")
    events = spark.read.parquet(store.path("load_events", run_id)).withColumn("run_id", F.lit(run_id))
    from feedflow.sources.store import load_log_from_events

    return load_log_from_events(events)


def load_progress(spark: SparkSession, root: str) -> DataFrame:
    """The load log after today's run: earlier loads plus each new load at its last step."""
    store = store_after_daily_load(spark, root)
    return store.load_log()


def append_individuals(spark: SparkSession, root: str) -> DataFrame:
    """New gold people appended by today's load."""
    return _run_table(store_after_daily_load(spark, root), "individuals")


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejects table written by today's load."""
    return _run_table(store_after_daily_load(spark, root), "rejects")


def gold_records_after_load(spark: SparkSession, root: str) -> DataFrame:
    """All gold records after today's load (history plus today's records)."""
    return store_after_daily_load(spark, root).records()


def gold_individuals_after_load(spark: SparkSession, root: str) -> DataFrame:
    """All gold people after today's load (existing plus new)."""
    return store_after_daily_load(spark, root).individuals()


def archive_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw archive of every handled file written by today's load."""
    return _run_table(store_after_daily_load(spark, root), "raw_archive")


def promote_staged_rows(spark: SparkSession, root: str, batch_size: int | None = None) -> DataFrame:
    """Silver rows of today's load (optionally promoted in row-number batches)."""
    store = store_after_daily_load(spark, root, batch_size=batch_size)
    return _run_table(store, "silver").drop(*LINEAGE)


def silver_lineage(spark: SparkSession, root: str) -> DataFrame:
    """For every silver row of today's load, the load, file and raw line it came from."""
    store = store_after_daily_load(spark, root)
    lines = _run_table(store, "bronze").select("file_path", "line_no", "raw_line")
    return _run_table(store, "silver").join(lines, ["file_path", "line_no"]).select(
        "silver_id",
        F.col("record_individual_id").alias("individual_id"),
        "vaccine_id",
        "load_id",
        "provider",
        "file_path",
        "line_no",
        "raw_line",
    )


def feed_load_with_person_matching(spark: SparkSession, root: str) -> DataFrame:
    """Records of today's load when rows without a person id are matched to known people first.

    ``id_source`` tells whether the person was ``supplied``, ``matched`` or is ``new``.
    """
    store = new_store(spark, root)
    load_files(store, match_people=True)
    columns = ["vaccine_id", "vaccination_date", "location_id", "dose_number", "id_source"]
    return _run_table(store, "silver").select(F.col("record_individual_id").alias("individual_id"), *columns)


def feed_load_keeping_all_doses(
    spark: SparkSession,
    root: str,
    record_key: tuple[str, ...] = ("individual_id", "vaccine_id", "vaccination_date"),
    match_case: bool = False,
) -> DataFrame:
    """Records of today's load when a record is a person's vaccine on a date, so that later doses are kept."""
    store = new_store(spark, root)
    load_files(store, spec=replace(VACCINATION_FEED, record_key=record_key, match_case=match_case))
    return _run_table(store, "records")


def seed_lookups(store: TableStore) -> None:
    """Create the store's lookup tables from the given ones where they are missing, and load by the store's.

    Lookups that the store already has are kept, whatever the given ones say by now.
    """
    base = store.base
    given = {
        "vaccines": base.vaccines.select(F.col("vaccine_id").cast("int"), "vaccine_name", "manufacturer"),
        "sites": base.sites.select(F.col("location_id").cast("short"), "location_name", "organization"),
    }
    for name, rows in given.items():
        rows.write.mode("ignore").parquet(store.path(name))
        setattr(base, name, store.spark.read.parquet(store.path(name)))


def seed_lookup_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create a store's lookup tables; one row per lookup with its path and number of rows."""
    store = new_store(spark, root)
    seed_lookups(store)
    counts = [
        table.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("lookup"), F.lit(store.path(folder)).alias("path"), "n_rows")
        for name, folder, table in (("vaccines", "vaccines", store.base.vaccines), ("locations", "sites", store.base.sites))
    ]
    return counts[0].unionByName(counts[1])


def load_named_file(store: TableStore, file_path: str) -> DataFrame:
    """Load one landing file into a store, even if it was loaded before; its load-log row."""
    files = FeedRun(store.base).manifest.where("admitted").where(F.col("file_path") == file_path)
    return load_files(store, files=files.select("file_path", "provider", "file_size", "modified_at"))


def load_file_into_store(spark: SparkSession, root: str, file_path: str | None = None) -> DataFrame:
    """Load all other pending files, then the named one into the same store; all silver rows.

    Without a path, the largest pending file is the named one.
    """
    store = new_store(spark, root)
    seed_lookups(store)
    pending = FeedRun(store.base).pending
    if file_path is None:
        largest = pending.orderBy(F.desc("file_size"), "file_path").first()
        file_path = largest.file_path if largest else ""
    load_files(store, files=pending.where(F.col("file_path") != file_path))
    load_named_file(store, file_path)
    columns = ["silver_id", "load_id", "file_path", "line_no", "vaccine_id", "location_id"]
    return _run_table(store, "silver").select(*columns, F.col("record_individual_id").alias("individual_id"))


def load_directory(
    spark: SparkSession,
    landing_folder: str,
    tables_root: str,
    store_root: str,
    policy: str = "quarantine",
) -> DataFrame:
    """Load every waiting file of a landing folder of text files; this run's load log.

    ``tables_root`` holds the lookups and the state known before the first run
    (vaccines, vax_sites, individuals, vax_history, load_log as Parquet); the
    first run copies the lookups to the store, and later ones use that copy;
    ``store_root`` is where runs are written (reachable by every executor).
    Calling it again, daily, loads only files that arrived or changed since.
    """
    from feedflow.plans.strict import strict_load
    from feedflow.sources.tables import with_landing

    store = TableStore(spark, store_root, with_landing(spark, tables_root, landing_folder))
    seed_lookups(store)
    if policy == "strict":
        return strict_load(store)
    if policy != "quarantine":
        raise ValueError(f"unknown policy {policy!r}")
    return load_files(store)
