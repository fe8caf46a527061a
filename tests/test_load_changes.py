"""Loads that stop and go on, are taken back, or match people: against clean loads and plain loops."""

import pytest
from pyspark.sql import functions as F

from feedflow.plans import loads, retract
from feedflow.plans.context import FeedRun
from feedflow.sources.store import TableStore, fresh_root
from feedflow.sources.tables import read_tables

from .conftest import data_dir

ROOT = data_dir("sf0.001")
TABLES = ("silver", "individuals", "records", "rejects", "bronze")


def _store(spark):
    return TableStore(spark, fresh_root(spark), read_tables(spark, ROOT))


def _rows(df, *without):
    return sorted((tuple(r) for r in df.drop("run_id", "batch", *without).collect()), key=repr)


@pytest.fixture(scope="module")
def clean(spark):
    store = _store(spark)
    loads.load_files(store)
    return store


def test_stopped_promotion_resumes_to_the_clean_result(spark, monkeypatch, clean):
    store = _store(spark)
    run_id, _ = loads.stage_files(store)
    n = store.of_run("bronze", run_id).count()
    loads.promote(store, run_id, until=n // 3)
    assert loads.waiting_rows(store, run_id).count() == n - n // 3

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # the next batch has written silver rows and people, but no records
        m.setattr(loads, "record_rows", stop)
        with pytest.raises(KeyboardInterrupt):
            loads.resume_load(store, run_id, batch_size=n // 2)
    assert store.table("silver") is None or store.table("silver").isEmpty()
    log = loads.resume_load(store, run_id, batch_size=n // 4).collect()
    assert log and all(r.last_step == "complete" for r in log)
    assert loads.waiting_rows(store, run_id).isEmpty()
    for table in TABLES:
        assert _rows(store.table(table)) == _rows(clean.table(table)), table
    runs = store.of_run("runs", run_id).count()
    assert loads.resume_load(store, run_id).count() == len(log)
    assert store.of_run("runs", run_id).count() == runs
    steps = {(r.load_id, r.step): r.at for r in store.events().collect()}
    for load in {i for i, _ in steps}:
        times = [steps[load, s] for s in ("started", "staged", "promoted", "complete")]
        assert times == sorted(set(times))


def test_retraction_equals_a_load_without_the_file(spark):
    store, never = _store(spark), _store(spark)
    pending = FeedRun(store.base).pending
    loads.load_files(store)
    keys = ["record_individual_id", "vaccine_id"]
    # A file that holds record keys of other files' rejected duplicates has something to give back.
    duplicates = FeedRun(store.base).verdicts.where("dup_conflict = 'batch'").select(F.col("individual_id").alias(keys[0]), keys[1], F.col("file_path").alias("other"))
    held = store.table("silver").join(duplicates, keys).where("file_path <> other")
    file_path = held.groupBy("file_path").count().orderBy(F.desc("count"), "file_path").first().file_path
    archived = store.table("raw_archive").count()
    run_id = retract.retract_file(store, file_path)
    loads.load_files(never, files=pending.where(F.col("file_path") != file_path))
    place = ["file_path", "line_no", "vaccine_id", "location_id"]
    for columns, table in (([*place, "individual_id"], "silver"), ([*place, "reason", "raw_line"], "rejects")):
        assert _rows(store.table(table).select(*columns)) == _rows(never.table(table).select(*columns)), table
    assert _rows(store.table("individuals"), "individual_id") == _rows(never.table("individuals"), "individual_id")
    assert _rows(store.table("records"), "individual_id") == _rows(never.table("records"), "individual_id")
    silver = store.table("silver")
    assert silver.groupBy(*keys).count().where("count > 1").isEmpty()
    assert not silver.where(F.col("run_id") == run_id).isEmpty()
    assert store.table("raw_archive").count() == archived
    assert store.load_log().where(F.col("file_path") == file_path).where("last_step = 'retracted'").count() == 1
    assert retract.retract_file(store, file_path) is None
    assert loads.load_files(store).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_people_are_matched_as_by_plain_loops(spark):
    run = FeedRun(read_tables(spark, ROOT))
    people = run.people.collect()
    taken = {(r.individual_id, r.vaccine_id) for r in run.history.collect()}
    last = max(p.individual_id for p in people)
    created, expected = {}, []

    def name(p):
        return p.first_name.strip(" ").lower(), p.last_name.strip(" ").lower()

    rows = run.outcomes.where("outcome IN ('accepted', 'duplicate_record')").orderBy("file_path", "line_no", "vaccine_id", "location_id").collect()
    for r in rows:
        who, source = r.individual_id, "supplied"
        if who is None:
            near = [
                (sum(map(_edits, name(p), name(r))), p.individual_id)
                for p in people
                if p.date_of_birth == r.date_of_birth and p.sex_at_birth.upper() == r.sex_at_birth.upper()
            ]
            distance, who = min(near, default=(9, None))
            source = "matched"
            if distance > 2:
                details = (r.date_of_birth, r.sex_at_birth.upper(), *name(r))
                who, source = created.setdefault(details, last + 1 + len(created)), "new"
        if (who, r.vaccine_id) not in taken:
            taken.add((who, r.vaccine_id))
            expected.append((who, r.vaccine_id, r.vaccination_date, r.location_id, r.dose_number, source))
    store = _store(spark)
    loads.load_files(store, match_people=True)
    columns = [F.col("record_individual_id"), "vaccine_id", "vaccination_date", "location_id", "dose_number", "id_source"]
    assert _rows(store.table("silver").select(*columns)) == sorted(expected, key=repr)
    assert {s for *_, s in expected} == {"supplied", "matched", "new"}
    assert sorted(r.individual_id for r in store.table("individuals").collect()) == sorted(created.values())
    assert store.table("records").count() == len(expected)
