"""Reports over today's drop, the gold tables and the load log.

All reports aggregate with Spark's two-phase (partial, then final) hash
aggregation, so a hot provider or site costs one partial row per partition
before any shuffle. Distinct counts that only need to be close use mergeable
sketches (HLL for distinct people, the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.dates import utc_date
from feedflow.operators.lines import longest_field
from feedflow.plans.context import FeedRun
from feedflow.plans.sql import with_outcomes
from feedflow.sources.tables import read_tables

# Sketch size for distinct-people estimates: 2^14 registers, about 0.8%
# standard error; small counts stay in the sketch's exact list/set modes.
HLL_LG_K = 14
# Rank accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000
LATE_AFTER_DAYS = 30


def _run(spark: SparkSession, root: str) -> FeedRun:
    return FeedRun(read_tables(spark, root))


def run_summary(run: FeedRun) -> DataFrame:
    """One row of totals for the run (all zero when nothing is pending)."""
    spark = run.tables.spark
    staged = (F.col("n_fields") >= run.spec.n_fields) & (
        longest_field(run.spec) <= run.spec.staging_width
    )
    line_totals = run.split.agg(
        F.count(F.lit(1)).cast("long").alias("data_lines"),
        F.coalesce(F.sum(staged.cast("long")), F.lit(0)).alias("rows_staged"),
    )
    outcome_totals = run.verdicts.agg(
        F.coalesce(F.sum((F.col("outcome") == "accepted").cast("long")), F.lit(0)).alias("accepted"),
        F.coalesce(F.sum((F.col("outcome") != "accepted").cast("long")), F.lit(0)).alias("rejected"),
        F.coalesce(
            F.sum(((F.col("outcome") == "accepted") & (F.col("id_status") == "none")).cast("long")),
            F.lit(0),
        ).alias("new_people"),
    )
    files = run.pending.agg(F.count(F.lit(1)).cast("long"))
    return spark.range(1).select(
        files.scalar().alias("n_files"),
        line_totals.select("data_lines").scalar().alias("data_lines"),
        line_totals.select("rows_staged").scalar().alias("rows_staged"),
        outcome_totals.select("accepted").scalar().alias("accepted"),
        outcome_totals.select("rejected").scalar().alias("rejected"),
        outcome_totals.select("new_people").scalar().alias("new_people"),
    )


def load_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files, data lines, staged, accepted and rejected rows, and new people of today's run."""
    return run_summary(_run(spark, root))


def reject_counts(outcomes: DataFrame) -> DataFrame:
    """Rejected rows and files per (provider, reason)."""
    return (
        outcomes.where(F.col("outcome") != "accepted")
        .groupBy("provider", F.col("outcome").alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("file_path").alias("n_files"),
        )
    )


def reject_reason_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows each provider lost to each reject reason in today's drop."""
    return reject_counts(_run(spark, root).verdicts)


def provider_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: files, data lines, accepted and rejected rows, rate, top reason."""
    run = _run(spark, root)
    files = run.pending.groupBy("provider").agg(F.count(F.lit(1)).alias("n_files"))
    lines = run.data_lines.groupBy("provider").agg(F.count(F.lit(1)).alias("data_lines"))
    per_reason = run.verdicts.groupBy("provider", "outcome").agg(F.count(F.lit(1)).alias("_n"))
    rejected_only = F.col("outcome") != "accepted"
    totals = per_reason.groupBy("provider").agg(
        F.sum(F.when(~rejected_only, F.col("_n")).otherwise(0)).alias("accepted"),
        F.sum(F.when(rejected_only, F.col("_n")).otherwise(0)).alias("rejected"),
        # Most rows first, then the alphabetically first reason.
        F.min_by(
            F.when(rejected_only, F.col("outcome")),
            F.when(rejected_only, F.struct((-F.col("_n")).alias("n"), F.col("outcome").alias("r"))),
        ).alias("top_reason"),
    )
    return (
        files.join(lines, "provider", "left")
        .join(totals, "provider", "left")
        .select(
            "provider",
            F.col("n_files").cast("long"),
            F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
            F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
            F.try_divide(
                F.col("accepted").cast("double"), (F.col("accepted") + F.col("rejected")).cast("double")
            ).alias("acceptance_rate"),
            "top_reason",
        )
    )


def new_people_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per pending file: accepted rows that create people and rows of known people."""
    run = _run(spark, root)
    counts = run.accepted.groupBy("file_path").agg(
        F.sum((F.col("id_status") == "none").cast("long")).alias("_new"),
        F.sum((F.col("id_status") == "valid").cast("long")).alias("_known"),
    )
    return run.pending.join(counts, "file_path", "left").select(
        "file_path",
        F.coalesce("_new", F.lit(0)).cast("long").alias("new_people"),
        F.coalesce("_known", F.lit(0)).cast("long").alias("known_rows"),
    )


def _lags(run: FeedRun) -> DataFrame:
    return run.accepted.select(
        "provider",
        "individual_id",
        "id_status",
        "location_id",
        F.date_diff(utc_date(F.col("modified_at")), F.col("vaccination_date")).alias("lag_days"),
    )


def late_report_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: how many days after vaccination accepted rows arrive."""
    return (
        _lags(_run(spark, root))
        .groupBy("provider")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum((F.col("lag_days") > LATE_AFTER_DAYS).cast("long")).alias("late_rows"),
            F.sum((F.col("lag_days") < 0).cast("long")).alias("future_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            F.avg("lag_days").alias("mean_lag_days"),
        )
    )


def approx_report_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 reporting lag per provider from a mergeable summary."""
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _lags(_run(spark, root))
        .groupBy("provider")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select(
            "provider",
            "n_rows",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_distinct_people_per_provider(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct people per provider: HLL over supplied ids plus new people."""
    return (
        _lags(_run(spark, root))
        .groupBy("provider")
        .agg(
            F.hll_sketch_agg("individual_id", HLL_LG_K).alias("_ids"),
            F.sum((F.col("id_status") == "none").cast("long")).alias("_new"),
        )
        .select(
            "provider",
            (F.hll_sketch_estimate("_ids") + F.col("_new")).cast("double").alias("approx_people"),
        )
    )


def approx_top_sites(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten busiest sites by accepted rows.

    Sites are a small, fixed domain, so per-partition partial counts are tiny
    and the counts here are exact; only the final top-k is kept.
    """
    return (
        _run(spark, root)
        .accepted.groupBy("location_id")
        .agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
        .orderBy(F.desc("est_rows"), "location_id")
        .limit(k)
    )


def records_after_run(run: FeedRun) -> DataFrame:
    """Gold records after merging the run's records into history."""
    history = run.history.select(
        "individual_id",
        F.col("vaccine_id").cast("int"),
        "vaccination_date",
        F.col("location_id").cast("short"),
        "dose_number",
    )
    return history.unionByName(run.records)


def people_after_run(run: FeedRun) -> DataFrame:
    """Gold people after the run: everyone known plus the new people."""
    return run.people.select(run.new_people.columns).unionByName(run.new_people)


def vaccinations_by_site_month(spark: SparkSession, root: str) -> DataFrame:
    """Gold records (existing and today's) per site, vaccine and month."""
    records = records_after_run(_run(spark, root))
    return records.groupBy(
        "location_id", "vaccine_id", F.trunc("vaccination_date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("individual_id").alias("n_people"),
    )


def individual_history_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every person's full vaccination history with vaccine and site names."""
    run = _run(spark, root)
    records = records_after_run(run)
    vaccines = run.tables.vaccines.select(F.col("vaccine_id").cast("int"), "vaccine_name", "manufacturer")
    sites = run.tables.sites.select(F.col("location_id").cast("short"), "location_name", "organization")
    return (
        records.join(vaccines, "vaccine_id", "left")
        .join(sites, "location_id", "left")
        .select(
            "individual_id",
            "vaccine_id",
            "vaccine_name",
            "manufacturer",
            "vaccination_date",
            "location_id",
            "location_name",
            "organization",
            "dose_number",
        )
    )


def provider_shared_history(spark: SparkSession, root: str) -> DataFrame:
    """Records of each organization's patients that were given elsewhere."""
    tables = read_tables(spark, root)
    sites = tables.sites.select("location_id", "organization")
    records = tables.history.join(sites, "location_id", "left")
    patients = (
        records.where(F.col("organization").isNotNull())
        .select(F.col("organization").alias("_patient_org"), "individual_id")
        .distinct()
    )
    elsewhere = patients.join(records, "individual_id").where(
        F.col("organization").isNull() | (F.col("organization") != F.col("_patient_org"))
    )
    return elsewhere.select(
        F.col("_patient_org").alias("organization"),
        "individual_id",
        "vaccine_id",
        "vaccination_date",
        "location_id",
    )


def orphan_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose person, vaccine or site does not exist."""
    tables = read_tables(spark, root)
    people = tables.individuals.select("individual_id", F.lit(True).alias("_p")).dropDuplicates(
        ["individual_id"]
    )
    vaccines = tables.vaccines.select(F.col("vaccine_id").cast("int"), F.lit(True).alias("_v"))
    sites = tables.sites.select(F.col("location_id").cast("short"), F.lit(True).alias("_s"))
    problem = (
        F.when(F.col("_p").isNull(), F.lit("unknown_individual"))
        .when(F.col("_v").isNull(), F.lit("unknown_vaccine"))
        .when(F.col("location_id").isNotNull() & F.col("_s").isNull(), F.lit("unknown_location"))
    )
    return (
        tables.history.join(people, "individual_id", "left")
        .join(vaccines, "vaccine_id", "left")
        .join(sites, "location_id", "left")
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("individual_id", "vaccine_id", "location_id", "problem")
    )


def age_band(dob: F.Column, on: F.Column) -> F.Column:
    """Age band at ``on``; a 29 February birthday falls on 28 February in other years."""
    years = F.year(on) - F.year(dob)
    birthday = F.add_months(dob, years * 12)
    age = years - F.when(on < birthday, 1).otherwise(0)
    return (
        F.when(age < 0, F.lit("invalid"))
        .when(age <= 4, F.lit("0-4"))
        .when(age <= 17, F.lit("5-17"))
        .when(age <= 49, F.lit("18-49"))
        .when(age <= 64, F.lit("50-64"))
        .otherwise(F.lit("65+"))
    )


def vaccine_coverage_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct people per vaccine and age band, over gold after the run."""
    run = _run(spark, root)
    records = records_after_run(run)
    people = people_after_run(run).select("individual_id", "date_of_birth")
    return (
        records.join(people, "individual_id", "inner")
        .withColumn("age_band", age_band(F.col("date_of_birth"), F.col("vaccination_date")))
        .groupBy("vaccine_id", "age_band")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("individual_id").alias("n_people"),
        )
    )


def failed_loads_report(spark: SparkSession, root: str) -> DataFrame:
    """Earlier failed loads, and whether their file still waits in the landing folder."""
    tables = read_tables(spark, root)
    present = tables.files.select("file_path", F.lit(True).alias("_present")).dropDuplicates(
        ["file_path"]
    )
    return (
        tables.load_log.where(F.col("is_error"))
        .join(present, "file_path", "left")
        .select(
            "load_id",
            "provider",
            "file_path",
            "started_at",
            "last_step",
            "error_message",
            F.coalesce("_present", F.lit(False)).alias("still_present"),
        )
    )


def stale_open_loads(spark: SparkSession, root: str) -> DataFrame:
    """Loads started but never ended nor failed: traces of a stopped run."""
    tables = read_tables(spark, root)
    log = tables.load_log
    present = tables.files.select("file_path", F.lit(True).alias("_present")).dropDuplicates(
        ["file_path"]
    )
    latest = log.groupBy("file_path").agg(F.max("started_at").alias("_latest"))
    return (
        log.where(F.col("ended_at").isNull() & ~F.col("is_error"))
        .join(present, "file_path", "left")
        .join(latest, "file_path", "left")
        .select(
            "load_id",
            "provider",
            "file_path",
            "started_at",
            "last_step",
            F.coalesce("_present", F.lit(False)).alias("file_present"),
            (F.col("_latest") > F.col("started_at")).alias("superseded"),
        )
    )


def load_history_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: loads, failures, staged rows and load durations."""
    log = read_tables(spark, root).load_log
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return log.groupBy("provider").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.sum(F.col("is_error").cast("long")).alias("n_errors"),
        F.coalesce(F.sum("rows_staged"), F.lit(0)).cast("long").alias("rows_staged"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
        F.max("started_at").alias("last_started_at"),
    )


# ---- plain-SQL statements of the same results (DuckDB), used as cross-checks

REJECT_REASON_REPORT_SQL = with_outcomes(
    """SELECT provider, outcome AS reason, count(*) AS n_rows, count(DISTINCT file_path) AS n_files
FROM outcomes WHERE outcome <> 'accepted' GROUP BY 1, 2"""
)

NEW_PEOPLE_PER_FILE_SQL = with_outcomes(
    """SELECT p.file_path,
       count(o.file_path) FILTER (WHERE o.id_status = 'none')::BIGINT AS new_people,
       count(o.file_path) FILTER (WHERE o.id_status = 'valid')::BIGINT AS known_rows
FROM pending p LEFT JOIN (SELECT * FROM outcomes WHERE outcome = 'accepted') o USING (file_path)
GROUP BY p.file_path"""
)

LOAD_RUN_SUMMARY_SQL = with_outcomes(
    """SELECT (SELECT count(*) FROM pending) AS n_files,
       (SELECT count(*) FROM flagged) AS data_lines,
       (SELECT count(*) FROM flagged WHERE NOT is_short AND NOT is_long) AS rows_staged,
       (SELECT count(*) FROM outcomes WHERE outcome = 'accepted') AS accepted,
       (SELECT count(*) FROM outcomes WHERE outcome <> 'accepted') AS rejected,
       (SELECT count(*) FROM outcomes WHERE outcome = 'accepted' AND id_status = 'none') AS new_people"""
)

PROVIDER_QUALITY_SCORECARD_SQL = with_outcomes(
    """, per_reason AS (
    SELECT provider, outcome, count(*) AS n FROM outcomes GROUP BY 1, 2
), top AS (
    SELECT provider, outcome AS top_reason FROM (
        SELECT *, row_number() OVER (PARTITION BY provider ORDER BY n DESC, outcome) AS rk
        FROM per_reason WHERE outcome <> 'accepted') WHERE rk = 1
), totals AS (
    SELECT provider,
           sum(n) FILTER (WHERE outcome = 'accepted') AS accepted,
           sum(n) FILTER (WHERE outcome <> 'accepted') AS rejected
    FROM per_reason GROUP BY 1
), files AS (SELECT provider, count(*) AS n_files FROM pending GROUP BY 1),
lines_per AS (SELECT provider, count(*) AS data_lines FROM flagged GROUP BY 1)
SELECT f.provider, f.n_files, coalesce(l.data_lines, 0)::BIGINT AS data_lines,
       coalesce(t.accepted, 0)::BIGINT AS accepted, coalesce(t.rejected, 0)::BIGINT AS rejected,
       CASE WHEN coalesce(t.accepted, 0) + coalesce(t.rejected, 0) > 0
            THEN coalesce(t.accepted, 0) / (coalesce(t.accepted, 0) + coalesce(t.rejected, 0)) END
            AS acceptance_rate,
       top.top_reason
FROM files f LEFT JOIN lines_per l USING (provider) LEFT JOIN totals t USING (provider)
LEFT JOIN top USING (provider)"""
)

LATE_REPORT_LAG_SQL = with_outcomes(
    """SELECT provider, count(*) AS n_rows,
       count(*) FILTER (WHERE lag > 30) AS late_rows, count(*) FILTER (WHERE lag < 0) AS future_rows,
       max(lag)::INT AS max_lag_days, avg(lag) AS mean_lag_days
FROM (SELECT provider, CAST(modified_at AT TIME ZONE 'UTC' AS DATE) - vaccination_date AS lag
      FROM outcomes WHERE outcome = 'accepted')
GROUP BY 1"""
)

FAILED_LOADS_REPORT_SQL = """
SELECT l.load_id, l.provider, l.file_path, l.started_at, l.last_step, l.error_message,
       EXISTS (SELECT 1 FROM feed_files f WHERE f.file_path = l.file_path) AS still_present
FROM load_log l WHERE l.is_error
"""

STALE_OPEN_LOADS_SQL = """
SELECT l.load_id, l.provider, l.file_path, l.started_at, l.last_step,
       EXISTS (SELECT 1 FROM feed_files f WHERE f.file_path = l.file_path) AS file_present,
       EXISTS (SELECT 1 FROM load_log o WHERE o.file_path = l.file_path AND o.started_at > l.started_at)
           AS superseded
FROM load_log l WHERE l.ended_at IS NULL AND NOT l.is_error
"""

LOAD_HISTORY_BY_PROVIDER_SQL = """
SELECT provider, count(*) AS n_loads, count(*) FILTER (WHERE is_error) AS n_errors,
       coalesce(sum(rows_staged), 0)::BIGINT AS rows_staged,
       avg(date_diff('microsecond', started_at, ended_at) / 1e6) AS mean_seconds,
       max(date_diff('microsecond', started_at, ended_at) / 1e6) AS max_seconds,
       max(started_at) AS last_started_at
FROM load_log GROUP BY provider
"""

ORPHAN_HISTORY_ROWS_SQL = """
SELECT h.individual_id, h.vaccine_id, h.location_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM individuals i WHERE i.individual_id = h.individual_id)
                 THEN 'unknown_individual'
            WHEN NOT EXISTS (SELECT 1 FROM vaccines v WHERE v.vaccine_id = h.vaccine_id)
                 THEN 'unknown_vaccine'
            ELSE 'unknown_location' END AS problem
FROM vax_history h
WHERE NOT EXISTS (SELECT 1 FROM individuals i WHERE i.individual_id = h.individual_id)
   OR NOT EXISTS (SELECT 1 FROM vaccines v WHERE v.vaccine_id = h.vaccine_id)
   OR (h.location_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM vax_sites s WHERE s.location_id = h.location_id))
"""

PROVIDER_SHARED_HISTORY_SQL = """
WITH rec AS (
    SELECT h.*, s.organization FROM vax_history h LEFT JOIN vax_sites s USING (location_id)
), patients AS (
    SELECT DISTINCT organization AS org, individual_id FROM rec WHERE organization IS NOT NULL
)
SELECT p.org AS organization, r.individual_id, r.vaccine_id, r.vaccination_date, r.location_id
FROM patients p JOIN rec r USING (individual_id)
WHERE r.organization IS NULL OR r.organization <> p.org
"""

_GOLD_AFTER_RUN = """, todays AS (
    SELECT CASE WHEN id_status = 'valid' THEN individual_id
                ELSE (SELECT coalesce(max(individual_id), 0) FROM individuals)
                     + row_number() OVER (PARTITION BY id_status = 'valid'
                                          ORDER BY file_path, line_no, vaccine_id, location_id) END
               AS individual_id,
           vaccine_id, vaccination_date, location_id, dose_number, id_status, first_name, middle_initial,
           last_name, date_of_birth, sex_at_birth, address_line1, address_line2, address_city,
           CASE WHEN length(address_state) < 2 THEN rpad(address_state, 2, ' ') ELSE address_state END
               AS address_state,
           address_zip
    FROM outcomes WHERE outcome = 'accepted'
), allrec AS (
    SELECT individual_id, vaccine_id::INT AS vaccine_id, vaccination_date, location_id::SMALLINT AS location_id,
           dose_number FROM vax_history
    UNION ALL
    SELECT individual_id, vaccine_id, vaccination_date, location_id, dose_number FROM todays
), allpeople AS (
    SELECT individual_id, first_name, middle_initial, last_name, date_of_birth, sex_at_birth, address_line1,
           address_line2, address_city, address_state, address_zip FROM individuals
    UNION ALL
    SELECT individual_id, first_name, middle_initial, last_name, date_of_birth, sex_at_birth, address_line1,
           address_line2, address_city, address_state, address_zip FROM todays WHERE id_status = 'none'
)
"""

GOLD_RECORDS_AFTER_LOAD_SQL = with_outcomes(_GOLD_AFTER_RUN + "SELECT * FROM allrec")

GOLD_INDIVIDUALS_AFTER_LOAD_SQL = with_outcomes(_GOLD_AFTER_RUN + "SELECT * FROM allpeople")

APPEND_INDIVIDUALS_SQL = with_outcomes(
    _GOLD_AFTER_RUN
    + """SELECT individual_id, first_name, middle_initial, last_name, date_of_birth, sex_at_birth, address_line1,
       address_line2, address_city, address_state, address_zip FROM todays WHERE id_status = 'none'"""
)

VACCINATIONS_BY_SITE_MONTH_SQL = with_outcomes(
    _GOLD_AFTER_RUN
    + """SELECT location_id, vaccine_id, date_trunc('month', vaccination_date)::DATE AS month,
       count(*) AS n_records, count(DISTINCT individual_id) AS n_people
FROM allrec GROUP BY 1, 2, 3"""
)

INDIVIDUAL_HISTORY_EXTRACT_SQL = with_outcomes(
    _GOLD_AFTER_RUN
    + """SELECT r.individual_id, r.vaccine_id, v.vaccine_name, v.manufacturer, r.vaccination_date, r.location_id,
       s.location_name, s.organization, r.dose_number
FROM allrec r LEFT JOIN vaccines v ON v.vaccine_id = r.vaccine_id
LEFT JOIN vax_sites s ON s.location_id = r.location_id"""
)

VACCINE_COVERAGE_BY_AGE_BAND_SQL = with_outcomes(
    _GOLD_AFTER_RUN
    + """, aged AS (
    SELECT r.vaccine_id, r.individual_id,
           year(r.vaccination_date) - year(p.date_of_birth)
             - CASE WHEN r.vaccination_date < (p.date_of_birth
                    + to_years((year(r.vaccination_date) - year(p.date_of_birth))::INT))::DATE THEN 1 ELSE 0 END
             AS age
    FROM allrec r JOIN allpeople p USING (individual_id)
)
SELECT vaccine_id,
       CASE WHEN age < 0 THEN 'invalid' WHEN age <= 4 THEN '0-4' WHEN age <= 17 THEN '5-17'
            WHEN age <= 49 THEN '18-49' WHEN age <= 64 THEN '50-64' ELSE '65+' END AS age_band,
       count(*) AS n_records, count(DISTINCT individual_id) AS n_people
FROM aged GROUP BY 1, 2"""
)
