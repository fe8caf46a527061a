"""Dry-run jobs: what today's pending drop would produce, writing nothing.

They answer "which lines load, which are rejected and why, which records and
people come out" before (or instead of) running the load itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators.cleanse import padded_state
from feedflow.plans.context import FeedRun
from feedflow.plans.sql import with_outcomes
from feedflow.sources.tables import read_tables
from feedflow.spec import ADDRESS_COLUMNS

OUTCOME_KEY = ("file_path", "line_no", "vaccine_id", "location_id")


def _run(spark: SparkSession, root: str) -> FeedRun:
    return FeedRun(read_tables(spark, root))


def line_outcomes(run: FeedRun) -> DataFrame:
    return run.verdicts.select(*OUTCOME_KEY, "outcome")


def feed_line_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every data line (and matched lookup pair) of the pending drop with its outcome."""
    return line_outcomes(_run(spark, root))


def check_unique_record(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking one-record-per-(person, vaccine): against history or the drop."""
    rows = _run(spark, root).verdicts.where(F.col("dup_conflict").isNotNull())
    return rows.select(*OUTCOME_KEY, "individual_id", F.col("dup_conflict").alias("conflict"))


def split_known_new(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows split into known people (supplied id) and new people."""
    return _run(spark, root).accepted.select(
        *OUTCOME_KEY, "individual_id", (F.col("id_status") == "none").alias("is_new")
    )


def assign_silver_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense, repeatable silver ids and new person ids for accepted rows."""
    return _run(spark, root).record_keys.select(
        *OUTCOME_KEY, F.col("silver_id").cast("long"), "new_individual_id"
    )


def todays_vaccination_records(spark: SparkSession, root: str) -> DataFrame:
    """Gold vaccination records the pending drop produces (new people get fresh ids)."""
    return _run(spark, root).records


def rejects_of(run: FeedRun) -> DataFrame:
    """The rejects table of a run: every rejected row with reason and raw text."""
    return run.outcomes.where(F.col("outcome") != "accepted").select(
        "load_id", *OUTCOME_KEY, F.col("outcome").alias("reason"), "raw_line"
    )


def latest_addresses(run: FeedRun) -> DataFrame:
    """Per known person in the drop, the latest address sent and whether it differs."""
    known = run.keyed.where(F.col("individual_id").isNotNull())
    address = F.struct(
        *[
            (padded_state(run.spec) if c == run.spec.state_field else F.col(c)).alias(c)
            for c in ADDRESS_COLUMNS
        ]
    )
    latest = known.groupBy("individual_id").agg(F.max_by(address, F.col("silver_id")).alias("_a"))
    people = run.people.select(
        "individual_id", *[F.col(c).alias(f"_old_{c}") for c in ADDRESS_COLUMNS]
    )
    joined = latest.join(people, "individual_id", "left")
    changed = F.lit(False)
    for c in ADDRESS_COLUMNS:
        changed = changed | ~F.col(f"_a.{c}").eqNullSafe(F.col(f"_old_{c}"))
    return joined.select(
        "individual_id", *[F.col(f"_a.{c}").alias(c) for c in ADDRESS_COLUMNS], changed.alias("changed")
    )


def latest_known_address(spark: SparkSession, root: str) -> DataFrame:
    """Optional address update: latest address sent for known people, and if it changed."""
    return latest_addresses(_run(spark, root))


# ---- plain-SQL statements of the same results (DuckDB), used as cross-checks

TODAYS_VACCINATION_RECORDS_SQL = with_outcomes(
    """SELECT CASE WHEN id_status = 'valid' THEN individual_id
            ELSE (SELECT coalesce(max(individual_id), 0) FROM individuals)
                 + row_number() OVER (PARTITION BY id_status = 'valid'
                                      ORDER BY file_path, line_no, vaccine_id, location_id) END
           AS individual_id,
       vaccine_id, vaccination_date, location_id, dose_number
FROM outcomes WHERE outcome = 'accepted'"""
)

ASSIGN_SILVER_KEYS_SQL = with_outcomes(
    """SELECT file_path, line_no, vaccine_id, location_id,
       row_number() OVER (ORDER BY file_path, line_no, vaccine_id, location_id) AS silver_id,
       CASE WHEN id_status = 'none'
            THEN (SELECT coalesce(max(individual_id), 0) FROM individuals)
                 + row_number() OVER (PARTITION BY id_status = 'none'
                                      ORDER BY file_path, line_no, vaccine_id, location_id) END
           AS new_individual_id
FROM outcomes WHERE outcome = 'accepted'"""
)

SPLIT_KNOWN_NEW_SQL = with_outcomes(
    """SELECT file_path, line_no, vaccine_id, location_id, individual_id, id_status = 'none' AS is_new
FROM outcomes WHERE outcome = 'accepted'"""
)

CHECK_UNIQUE_RECORD_SQL = with_outcomes(
    """SELECT file_path, line_no, vaccine_id, location_id, individual_id,
       CASE WHEN EXISTS (SELECT 1 FROM vax_history h
                         WHERE h.individual_id = o.individual_id AND h.vaccine_id = o.vaccine_id)
            THEN 'history' ELSE 'batch' END AS conflict
FROM outcomes o WHERE outcome = 'duplicate_record'"""
)

LATEST_KNOWN_ADDRESS_SQL = with_outcomes(
    """, latest AS (
    SELECT individual_id,
           arg_max(struct_pack(a1 := address_line1, a2 := address_line2, c := address_city,
                               s := CASE WHEN length(address_state) < 2 THEN rpad(address_state, 2, ' ')
                                         ELSE address_state END,
                               z := address_zip),
                   (file_path, line_no, vaccine_id, location_id)) AS a
    FROM outcomes WHERE outcome = 'accepted' AND id_status = 'valid'
    GROUP BY individual_id
)
SELECT l.individual_id, l.a.a1 AS address_line1, l.a.a2 AS address_line2, l.a.c AS address_city,
       l.a.s AS address_state, l.a.z AS address_zip,
       NOT (l.a.a1 IS NOT DISTINCT FROM i.address_line1 AND l.a.a2 IS NOT DISTINCT FROM i.address_line2
            AND l.a.c IS NOT DISTINCT FROM i.address_city AND l.a.s IS NOT DISTINCT FROM i.address_state
            AND l.a.z IS NOT DISTINCT FROM i.address_zip) AS changed
FROM latest l LEFT JOIN individuals i USING (individual_id)"""
)
