"""Jobs that show the per-field rules on the staged rows of today's drop.

Each job applies one cleansing, lookup or constraint rule to the staged rows
(full-width data lines of pending files) and returns its result per line, so
a data steward can see exactly what the load will do to each value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators import outcomes
from feedflow.operators.lookup import attach_ids, name_collisions
from feedflow.plans.context import FeedRun
from feedflow.plans.sql import with_outcomes
from feedflow.sources.tables import read_tables

LINE_KEY = ("file_path", "line_no")


def _run(spark: SparkSession, root: str) -> FeedRun:
    return FeedRun(read_tables(spark, root))


def staged_typed(run: FeedRun) -> DataFrame:
    """Cleansed, typed values of every staged row."""
    flagged = outcomes.staging_flags(run.staged, run.spec)
    return outcomes.typed_lines(flagged, run.spec, LINE_KEY)


def normalize_individual_id(spark: SparkSession, root: str) -> DataFrame:
    """Raw person id -> 64-bit id, no id ('none') or malformed number ('bad')."""
    return staged_typed(_run(spark, root)).select(
        *LINE_KEY, "raw_id", "individual_id", F.col("id_status").alias("status")
    )


def clean_text_fields(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, blank-to-null, width-truncated text fields of each staged row."""
    run = _run(spark, root)
    return staged_typed(run).select(*LINE_KEY, *[r.column for r in run.spec.text_rules])


def whitelist_sex_code(spark: SparkSession, root: str) -> DataFrame:
    """Sex code kept only when it is F or M (any case), else NULL."""
    return staged_typed(_run(spark, root)).select(*LINE_KEY, "sex_at_birth")


def parse_vaccination_date(spark: SparkSession, root: str) -> DataFrame:
    """Free-form vaccination date parsed with the accepted styles."""
    return staged_typed(_run(spark, root)).select(*LINE_KEY, "vaccination_date")


def parse_birth_date(spark: SparkSession, root: str) -> DataFrame:
    """Birth date parsed like the vaccination date, NULL before the minimum date."""
    return staged_typed(_run(spark, root)).select(*LINE_KEY, "date_of_birth")


def require_fields(spark: SparkSession, root: str) -> DataFrame:
    """Which required value (first name, last name, vaccination date) a row lacks."""
    return staged_typed(_run(spark, root)).select(*LINE_KEY, F.col("_missing").alias("missing"))


def lookup_vaccine(spark: SparkSession, root: str) -> DataFrame:
    """Vaccine ids each staged row's vaccine name resolves to (NULL when none)."""
    run = _run(spark, root)
    matched = attach_ids(staged_typed(run), "vaccine_name", run.vaccine_index, "_ids")
    return matched.select(*LINE_KEY, F.explode_outer("_ids").alias("vaccine_id"))


def lookup_location(spark: SparkSession, root: str) -> DataFrame:
    """Site ids each staged row's site name resolves to (NULL when none)."""
    run = _run(spark, root)
    matched = attach_ids(staged_typed(run), "location_name", run.site_index, "_ids")
    return matched.select(*LINE_KEY, F.explode_outer("_ids").alias("location_id"))


def lookup_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Lookup names shared by several ids, which multiply loaded rows."""
    tables = read_tables(spark, root)
    return name_collisions(tables.vaccines, tables.sites)


def _expanded(run: FeedRun) -> DataFrame:
    """Staged rows fanned out to lookup pairs, materialised with their typed values."""
    return outcomes.pre_classify(run.staged, run.spec, run.vaccine_index, run.site_index, LINE_KEY)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows that would reach silver without a birth date or sex."""
    run = _run(spark, root)
    rows = _expanded(run).where(
        F.col("vaccine_id").isNotNull()
        & F.col("location_id").isNotNull()
        & F.col("_missing").isNull()
        & (F.col("date_of_birth").isNull() | F.col("sex_at_birth").isNull())
    )
    return rows.select(
        *LINE_KEY,
        "vaccine_id",
        "location_id",
        F.when(F.col("date_of_birth").isNull(), F.lit("bad_date_of_birth"))
        .otherwise(F.lit("bad_sex"))
        .alias("reason"),
    )


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows whose supplied person id names no existing person."""
    run = _run(spark, root)
    typed = staged_typed(run).where(F.col("id_status") == "valid")
    people = run.people.select("individual_id").dropDuplicates()
    return typed.join(people, "individual_id", "left_anti").select(
        *LINE_KEY, "individual_id", F.lit("unknown_individual").alias("reason")
    )


def check_convertible_id(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows whose id looks numeric but is not a 64-bit integer."""
    return (
        staged_typed(_run(spark, root))
        .where(F.col("id_status") == "bad")
        .select(*LINE_KEY, "raw_id", F.lit("bad_individual_id").alias("reason"))
    )


# ---- plain-SQL statements of the same results (DuckDB), used as cross-checks

LOOKUP_NAME_COLLISIONS_SQL = """
SELECT 'vaccine' AS lookup, lower(rtrim(vaccine_name, ' ')) AS match_name,
       list_sort(list_distinct(list(vaccine_id::INT))) AS ids
FROM vaccines WHERE vaccine_name IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'site', lower(rtrim(location_name, ' ')), list_sort(list_distinct(list(location_id::INT)))
FROM vax_sites WHERE location_name IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
"""

_STAGED = "FROM typed WHERE NOT is_short AND NOT is_long"

NORMALIZE_INDIVIDUAL_ID_SQL = with_outcomes(
    f"SELECT file_path, line_no, raw_id, individual_id, id_status AS status {_STAGED}"
)

CLEAN_TEXT_FIELDS_SQL = with_outcomes(
    "SELECT file_path, line_no, first_name, middle_initial, last_name, address_line1, address_line2, "
    f"address_city, address_state, address_zip, vaccine_name, location_name, dose_number {_STAGED}"
)

WHITELIST_SEX_CODE_SQL = with_outcomes(f"SELECT file_path, line_no, sex_at_birth {_STAGED}")

PARSE_VACCINATION_DATE_SQL = with_outcomes(f"SELECT file_path, line_no, vaccination_date {_STAGED}")

PARSE_BIRTH_DATE_SQL = with_outcomes(f"SELECT file_path, line_no, date_of_birth {_STAGED}")

REQUIRE_FIELDS_SQL = with_outcomes(
    """SELECT file_path, line_no,
       CASE WHEN first_name IS NULL THEN 'missing_first_name'
            WHEN last_name IS NULL THEN 'missing_last_name'
            WHEN vaccination_date IS NULL THEN 'bad_vaccination_date' END AS missing
"""
    + _STAGED
)

LOOKUP_VACCINE_SQL = with_outcomes(
    f"""SELECT t.file_path, t.line_no, v.vaccine_id
FROM (SELECT * {_STAGED}) t
LEFT JOIN vaccines v ON lower(rtrim(v.vaccine_name, ' ')) = lower(rtrim(t.vaccine_name, ' '))"""
)

LOOKUP_LOCATION_SQL = with_outcomes(
    f"""SELECT t.file_path, t.line_no, s.location_id
FROM (SELECT * {_STAGED}) t
LEFT JOIN vax_sites s ON lower(rtrim(s.location_name, ' ')) = lower(rtrim(t.location_name, ' '))"""
)

CHECK_NOT_NULL_SQL = with_outcomes(
    """SELECT file_path, line_no, vaccine_id, location_id,
       CASE WHEN date_of_birth IS NULL THEN 'bad_date_of_birth' ELSE 'bad_sex' END AS reason
FROM expanded
WHERE NOT is_short AND NOT is_long AND vaccine_id IS NOT NULL AND location_id IS NOT NULL
  AND first_name IS NOT NULL AND last_name IS NOT NULL AND vaccination_date IS NOT NULL
  AND (date_of_birth IS NULL OR sex_at_birth IS NULL)"""
)

CHECK_FOREIGN_KEY_SQL = with_outcomes(
    f"""SELECT file_path, line_no, individual_id, 'unknown_individual' AS reason {_STAGED}
  AND id_status = 'valid'
  AND individual_id NOT IN (SELECT individual_id FROM individuals WHERE individual_id IS NOT NULL)"""
)

CHECK_CONVERTIBLE_ID_SQL = with_outcomes(
    f"SELECT file_path, line_no, raw_id, 'bad_individual_id' AS reason {_STAGED} AND id_status = 'bad'"
)
