"""Load jobs: written tables against the dry run, idempotent reruns, retries, batching, strict."""

import pytest
from pyspark.sql import functions as F

from feedflow.operators import manifest, outcomes
from feedflow.plans import dryrun, loads, strict
from feedflow.plans.context import LINE_KEEP, FeedRun, key_rows, new_people_rows, record_rows
from feedflow.sources.store import TableStore, fresh_root
from feedflow.sources.tables import read_tables

from .conftest import data_dir

SMALL = "sf0.001"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def loaded(spark):
    root = data_dir(SMALL)
    store = TableStore(spark, fresh_root(spark), read_tables(spark, root))
    log = loads.load_files(store)
    return root, store, log


def test_daily_load_matches_dry_run(spark, loaded):
    root, store, log = loaded
    pending = dryrun._run(spark, root).pending
    assert log.count() == pending.count()
    assert log.where("last_step = 'complete' AND NOT is_error AND ended_at >= started_at").count() == log.count()
    records = store.table("records").drop("run_id", "batch")
    assert _rows(records) == _rows(dryrun.todays_vaccination_records(spark, root))
    rejects = store.table("rejects").select("file_path", "line_no", "vaccine_id", "location_id", "reason", "raw_line")
    expected = dryrun.rejects_of(dryrun._run(spark, root)).drop("load_id")
    assert _rows(rejects) == _rows(expected)


def test_rerun_is_a_no_op(spark, loaded):
    _, store, _ = loaded
    before = store.records().count(), store.individuals().count(), store.load_log().count()
    assert loads.load_files(store).count() == 0
    assert (store.records().count(), store.individuals().count(), store.load_log().count()) == before


def test_retry_after_crash_equals_clean_run(spark):
    root = data_dir(SMALL)
    crashed = TableStore(spark, fresh_root(spark), read_tables(spark, root))
    # A stopped run: its start marker and first events exist, its end marker does not.
    run_id = crashed.open_run("quarantine")
    run = FeedRun(crashed.base)
    crashed.write("load_events", run_id, loads._events(run.pending_small, "started", loads.utc_now()), step="started")
    crashed.write("bronze", run_id, run.staged_ranked.limit(3))
    assert crashed.table("bronze") is None or crashed.table("bronze").count() == 0
    loads.load_files(crashed)
    clean = TableStore(spark, fresh_root(spark), read_tables(spark, root))
    loads.load_files(clean)
    for table in ("records", "individuals", "silver", "rejects", "bronze"):
        a = crashed.table(table).drop("run_id", "batch")
        b = clean.table(table).drop("run_id", "batch")
        assert _rows(a) == _rows(b), table


@pytest.mark.parametrize("batch_size,policy", [(300, "quarantine"), (None, "strict")])
def test_stopped_run_leaves_no_trace_in_the_retry(spark, monkeypatch, batch_size, policy):
    root = data_dir(SMALL)
    stopped, clean = (TableStore(spark, fresh_root(spark), read_tables(spark, root)) for _ in range(2))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(stopped, "close_run", stop)
        with pytest.raises(KeyboardInterrupt):
            loads.load_files(stopped, batch_size=batch_size) if policy == "quarantine" else strict.strict_load(stopped)
    loads.load_files(stopped)
    loads.load_files(clean)
    for table in ("records", "individuals", "silver", "rejects", "bronze", "archived_files"):
        a, b = (s.table(table).drop("run_id", "batch") for s in (stopped, clean))
        assert _rows(a) == _rows(b), table
    assert stopped.load_log().where("is_error").count() == clean.load_log().where("is_error").count()


def test_strict_checks_run_once(spark, monkeypatch):
    store = TableStore(spark, fresh_root(spark), read_tables(spark, data_dir(SMALL)))
    joins, write = {}, store.write

    def noted(table, run_id, df, **parts):
        joins[table, parts.get("step")] = df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
        write(table, run_id, df, **parts)

    monkeypatch.setattr(store, "write", noted)
    log = strict.strict_load(store)
    assert log.where("is_error AND error_message IS NOT NULL").count() == log.where("is_error").count() > 0
    # Judged rows are joined to their numbers and lines, failed files to the successful ones and their reasons.
    assert (joins["judged", None], joins["load_events", "failed"]) == (2, 2)


def test_silver_ids_go_on_and_archived_versions_stay_single(spark):
    root = data_dir(SMALL)
    store = TableStore(spark, fresh_root(spark), read_tables(spark, root))
    files = FeedRun(store.base).pending.orderBy("file_path")
    first, second = files.limit(3), files.orderBy(F.desc("file_path")).limit(3)
    loads.load_files(store, files=first)
    loads.load_files(store, files=second)
    strict.strict_load(store)
    lines = store.table("raw_archive").count()
    loads.load_files(store, files=first)
    assert store.table("raw_archive").count() == lines
    ids = sorted(r.silver_id for r in store.table("silver").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_batch_size_does_not_change_results(spark):
    root = data_dir(SMALL)
    one = TableStore(spark, fresh_root(spark), read_tables(spark, root))
    loads.load_files(one)
    many = TableStore(spark, fresh_root(spark), read_tables(spark, root))
    loads.load_files(many, batch_size=300)
    assert many.table("silver").select("batch").distinct().count() > 1
    for table in ("silver", "records", "individuals"):
        assert _rows(one.table(table).drop("run_id", "batch")) == _rows(many.table(table).drop("run_id", "batch"))


def _strict_one_by_one(spark, root):
    """Brute force: each pending file in path order against what earlier files loaded."""
    tables = read_tables(spark, root)
    base = FeedRun(tables)
    files = base.pending_with_ids.orderBy("load_id").collect()
    people, history = tables.individuals, tables.history.select(
        "individual_id", F.col("vaccine_id").cast("int"), "vaccination_date", F.col("location_id").cast("short"), "dose_number"
    )
    fatal = base.spec.fatal_reasons
    status = {}
    for f in files:
        one = spark.createDataFrame([(f.file_path, f.provider, f.file_size, f.modified_at)], base.pending.schema)
        run = FeedRun(tables, pending_override=one, people=people, history=history)
        rows = outcomes.classify(run.split, run.spec, run.vaccine_index, run.site_index, people, history, LINE_KEEP)
        order = list(run.spec.reject_order)
        if rows.where(F.col("outcome").isin(*sorted(fatal))).count():
            first_line = rows.where(F.col("outcome").isin(*sorted(fatal))).agg(F.min("line_no")).first()[0]
            reasons = [r.outcome for r in rows.where((F.col("line_no") == first_line) & F.col("outcome").isin(*sorted(fatal))).collect()]
            status[f.file_path] = min(reasons, key=order.index)
            continue
        status[f.file_path] = None
        keyed = key_rows(rows.where(F.col("outcome") == "accepted"), manifest.max_id(people, "individual_id")).cache()
        history = history.unionByName(record_rows(keyed)).cache()
        people = people.unionByName(new_people_rows(keyed, run.spec)).cache()
    return status


def test_strict_checks_leave_the_texts_behind(spark, monkeypatch):
    checked, classify = [], outcomes.pre_classify
    monkeypatch.setattr(outcomes, "pre_classify", lambda *args, **named: checked.append(classify(*args, **named)) or checked[-1])
    strict.strict_feed_load(spark, data_dir(SMALL))
    assert [{"raw_line", "first_name", "address_line1"} & set(rows.columns) for rows in checked] == [set()]
