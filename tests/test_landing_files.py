"""Loads from real landing files: a worked example file, file-name cases and split files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedflow.plans import loads
from feedflow.plans.context import FeedRun
from feedflow.plans.dryrun import line_outcomes
from feedflow.sources.landing import read_lines
from feedflow.sources.store import TableStore, fresh_root
from feedflow.sources.tables import LandingTables

# A made-up provider file for the test: spaces are significant and line 14 is empty.
EXAMPLE = """id|first|mi|last|dob|sex|a1|a2|city|state|zip|vaccine|date|location|dose
1|Ada|B|Stone|1980-01-02|F|1 Elm St||Boston|MA|02114|Polio Sanofi|2023-03-01|Boston MGH|1
|  Ben |Carl|Reed|3/4/1975| M|2 Oak St| |Salem|Massachusetts|01970-1234|Hep A Sanofi|Mar 2, 2023|Boston MGH|booster
0|Cy||Vale|1990-05-06|f||||||polio sanofi|2023-03-03 13:05:00| BOSTON MGH |1|extra
n/a|Cy||Vale|1990-05-06|F||||||Polio Sanofi|2023-03-03|Boston MGH|
| ||Hill|1991-01-01|M||||||Polio Sanofi|2023-03-04|Boston MGH|1
|Di|||1991-01-01|F||||||Polio Sanofi|2023-03-04|Boston MGH|1
|Ed||Lake|1991-01-01|M||||||Polio Sanofi|2023-02-30|Boston MGH|1
|Flo||Park|unknown|X||||||Unlisted|2023-03-04|Boston MGH|1
|Gus||Ward|1991-01-01|M||||||Polio Sanofi|2023-03-04|Nowhere|1
||||||||||||||
|Hal||Yu|1991-01-01|M|"3 Ash St|Rear"||Lynn|MA|01901|Polio Sanofi|2023-03-04|Boston MGH|1
1|too|short

1.5|Ivy||Nash|1991-01-01|F||||||Polio Sanofi|2023-03-05|Boston MGH|1
|Jo||Orr|1700-01-01|F||||||Polio Sanofi|2023-03-05|Boston MGH|1
|Kit||Poe|1991-01-01|X||||||Polio Sanofi|2023-03-05|Boston MGH|1
999|Lu||Qin|1991-01-01|F||||||Polio Sanofi|2023-03-05|Boston MGH|1
00|Max||Roy|1991-01-01|M||||||Polio Sanofi|2023-03-05|Boston MGH|1
1|Ada|B|Stone|1980-01-02|F|1 Elm St||Boston|MA|02114|Polio Sanofi|2023-04-01|Boston MGH|2
"""

EXPECTED = {
    2: "accepted", 3: "accepted", 4: "accepted", 5: "accepted", 6: "missing_first_name",
    7: "missing_last_name", 8: "bad_vaccination_date", 9: "unknown_vaccine", 10: "unknown_location",
    11: "missing_first_name", 12: "bad_vaccination_date", 13: "short_line", 14: "short_line",
    15: "bad_individual_id", 16: "bad_date_of_birth", 17: "bad_sex", 18: "unknown_individual",
    19: "unknown_individual", 20: "duplicate_record",
}


def _base_tables(spark, folder):
    """Seed lookups and one known person (made-up rows for the test)."""
    spark.createDataFrame([(1, "Polio Sanofi", "Sanofi"), (2, "Hep A Sanofi", "Sanofi")],
                          "vaccine_id int, vaccine_name string, manufacturer string").write.parquet(f"{folder}/vaccines.parquet")
    spark.createDataFrame([(1, "Boston MGH", "MGH")], "location_id short, location_name string, organization string") \
        .write.parquet(f"{folder}/vax_sites.parquet")
    spark.createDataFrame(
        [(1, "Ada", "B", "Stone", dt.date(1980, 1, 2), "F", "1 Elm St", None, "Boston", "MA", "02114")],
        "individual_id long, first_name string, middle_initial string, last_name string, date_of_birth date, "
        "sex_at_birth string, address_line1 string, address_line2 string, address_city string, "
        "address_state string, address_zip string").write.parquet(f"{folder}/individuals.parquet")
    spark.createDataFrame([], "individual_id long, vaccine_id int, vaccination_date date, location_id short, "
                          "dose_number string").write.parquet(f"{folder}/vax_history.parquet")
    spark.createDataFrame([], "load_id long, provider string, file_path string, started_at timestamp, "
                          "ended_at timestamp, rows_staged int, last_step string, is_error boolean, "
                          "error_message string").write.parquet(f"{folder}/load_log.parquet")


@pytest.fixture(scope="module")
def landing(spark):
    work = tempfile.mkdtemp(prefix="feedflow-test-")
    base = os.path.join(work, "base")
    _base_tables(spark, base)
    drop = os.path.join(work, "landing_folder")
    os.makedirs(drop)
    with open(os.path.join(drop, "vax_MGH_20230401.csv"), "w", newline="") as fh:
        fh.write(EXAMPLE)
    with open(os.path.join(drop, "vax_MGH_20230402.csv"), "w", newline="") as fh:
        fh.write(EXAMPLE.splitlines()[0] + "\r\n")
    open(os.path.join(drop, "vax_EMPTY_1.csv"), "w").close()
    with open(os.path.join(drop, "notes.txt"), "w") as fh:
        fh.write("not a feed\n")
    with open(os.path.join(drop, "vax__1.csv"), "w") as fh:
        fh.write("h\n")
    with open(os.path.join(drop, "vax_Z B+C_1.CSV"), "w", newline="") as fh:
        fh.write("h\r\n" + "\r\n".join(EXAMPLE.splitlines()[2:4]) + "\r\n")
    for hidden in ("_vax_MGH_3.csv", ".vax_MGH_4.csv"):
        with open(os.path.join(drop, hidden), "w") as fh:
            fh.write(EXAMPLE)
    return LandingTables(spark, base, drop), drop


def test_manifest_and_providers(spark, landing):
    tables, drop = landing
    run = FeedRun(tables)
    got = {os.path.basename(r.file_path): (r.provider, r.admitted, r.file_size) for r in run.manifest.collect()}
    assert got == {
        "vax_MGH_20230401.csv": ("MGH", True, len(EXAMPLE)),
        "vax_MGH_20230402.csv": ("MGH", True, len(EXAMPLE.splitlines()[0]) + 2),
        "vax_EMPTY_1.csv": ("EMPTY", True, 0),
        "vax__1.csv": (None, False, 2),
        "vax_Z B+C_1.CSV": ("Z B+C", True, os.path.getsize(os.path.join(drop, "vax_Z B+C_1.CSV"))),
    }
    assert all(r.file_path.startswith(drop) for r in run.manifest.collect())


def test_example_file_outcomes(spark, landing):
    tables, _ = landing
    out = line_outcomes(FeedRun(tables)).where(F.col("file_path").endswith("vax_MGH_20230401.csv"))
    assert {r.line_no: r.outcome for r in out.collect()} == EXPECTED
    crlf = line_outcomes(FeedRun(tables)).where(F.col("file_path").endswith("_1.CSV"))
    assert {r.line_no: r.outcome for r in crlf.collect()} == {2: "accepted", 3: "accepted"}


def test_example_file_load(spark, landing):
    tables, _ = landing
    store = TableStore(spark, fresh_root(spark), tables)
    log = {os.path.basename(r.file_path): r for r in loads.load_files(store).collect()}
    assert log["vax_MGH_20230401.csv"].rows_staged == 17
    assert log["vax_MGH_20230402.csv"].rows_staged == 0
    assert log["vax_EMPTY_1.csv"].rows_staged == 0
    assert "vax__1.csv" not in log and "notes.txt" not in log
    records = store.table("records").where(F.col("individual_id") <= 4).drop("run_id", "batch")
    mgh = {(r.individual_id, r.vaccine_id, str(r.vaccination_date), r.location_id, r.dose_number) for r in records.collect()}
    assert {(1, 1, "2023-03-01", 1, "1"), (2, 2, "2023-03-02", 1, "booster"),
            (3, 1, "2023-03-03", 1, "1"), (4, 1, "2023-03-03", 1, None)} <= mgh
    ben = store.table("individuals").where(F.col("individual_id") == 2).first()
    assert (ben.first_name, ben.middle_initial, ben.address_state, ben.address_zip) == ("Ben", "C", "Ma", "01970")
    rejects = store.table("rejects").where(F.col("file_path").endswith("vax_MGH_20230401.csv"))
    assert rejects.count() == 15
    archive = store.table("raw_archive")
    assert archive.where(F.col("line_no").isNull()).count() == 1
    assert loads.load_files(store).count() == 0


def test_line_numbers_across_splits(spark):
    work = tempfile.mkdtemp(prefix="feedflow-test-")
    with open(os.path.join(work, "big.csv"), "w") as fh:
        for i in range(1, 20001):
            fh.write(("" if i % 97 == 0 else f"line {i} " + "x" * (i % 13)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_lines(spark, [work])
        assert lines.count() == 20000
        bad = lines.where(~((F.col("raw_line") == "") | F.col("raw_line").startswith(F.concat(F.lit("line "), F.col("line_no").cast("string"), F.lit(" ")))))
        assert bad.count() == 0
        assert lines.agg(F.min("line_no"), F.max("line_no"), F.count_distinct("line_no")).first() == (1, 20000, 20000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_example_file_under_strict_policy(spark, landing):
    tables, _ = landing
    drop = tempfile.mkdtemp(prefix="feedflow-test-")
    with open(os.path.join(drop, "vax_MGH_20230401.csv"), "w", newline="") as fh:
        fh.write(EXAMPLE)
    store_root = fresh_root(spark)
    (row,) = loads.load_directory(spark, drop, tables.root, store_root, policy="strict").collect()
    assert (row.is_error, row.last_step, row.rows_staged, row.error_message) == (
        True, "staged", 17, "bad_individual_id"
    )
    assert row.ended_at is not None
    store = TableStore(spark, store_root, tables)
    assert store.table("silver").count() == 0 and store.table("records").count() == 0
    assert store.table("raw_archive").count() == len(EXAMPLE.splitlines())


def test_load_directory_daily_reruns(spark, landing):
    tables, drop = landing
    store_root = fresh_root(spark)
    first = loads.load_directory(spark, drop, tables.root, store_root)
    assert first.count() == 4
    assert loads.load_directory(spark, drop, tables.root, store_root).count() == 0
    with open(os.path.join(drop, "vax_NEW_20230403.csv"), "w") as fh:
        fh.write(EXAMPLE.splitlines()[0] + "\n" + EXAMPLE.splitlines()[2] + "\n")
    later = loads.load_directory(spark, drop, tables.root, store_root).collect()
    assert [os.path.basename(r.file_path) for r in later] == ["vax_NEW_20230403.csv"]
    assert later[0].rows_staged == 1 and later[0].last_step == "complete"


@pytest.mark.parametrize("policy", ["quarantine", "strict"])
def test_every_file_is_loaded_or_skipped_with_a_reason(spark, landing, policy):
    tables, _ = landing
    drop, store_root = tempfile.mkdtemp(prefix="feedflow-test-"), fresh_root(spark)
    written = {"_vax_MGH_3.csv": "hidden_name", ".vax_MGH_4.csv": "hidden_name"}
    for name in written:
        with open(os.path.join(drop, name), "w") as fh:
            fh.write("h\n")
    # Nothing can be loaded yet; the files are recorded all the same, and once only.
    for _ in range(2):
        assert loads.load_directory(spark, drop, tables.root, store_root, policy=policy).count() == 0
    with open(os.path.join(drop, "vax_A[1]_1.csv"), "w") as fh:
        fh.write("h\n")
    assert loads.load_directory(spark, drop, tables.root, store_root, policy=policy).count() == 1
    skipped = TableStore(spark, store_root, tables).table("skipped_files")
    assert sorted((os.path.basename(r.file_path), r.skip_reason) for r in skipped.collect()) == sorted(written.items())


def test_second_day_reads_new_files_only(spark, landing):
    tables, _ = landing
    drop = tempfile.mkdtemp(prefix="feedflow-test-")
    for day in (1, 2):
        with open(os.path.join(drop, f"vax_MGH_{day}.csv"), "w") as fh:
            fh.write(EXAMPLE)
    day_two = LandingTables(spark, tables.root, drop)
    read = day_two.lines_in(day_two.files.where(F.col("file_path").endswith("_2.csv"))).inputFiles()
    assert [os.path.basename(f) for f in read] == ["vax_MGH_2.csv"]
