"""Column rules on small hand-built values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from feedflow.functions import filenames
from feedflow.functions.dates import parse_birth_date, parse_date
from feedflow.functions.ids import id_parts
from feedflow.functions.text import clean_text, whitelist_code
from feedflow.operators.lines import longest_field, with_fields
from feedflow.spec import VACCINATION_DATE_FORMATS as FORMATS
from feedflow.spec import VACCINATION_FEED


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_date_styles(spark):
    cases = {
        "2026-05-04": dt.date(2026, 5, 4),
        "5/4/2026": dt.date(2026, 5, 4),
        "05/04/2026": dt.date(2026, 5, 4),
        "2026/5/4": dt.date(2026, 5, 4),
        "5-4-2026": dt.date(2026, 5, 4),
        "May 4, 2026": dt.date(2026, 5, 4),
        "may 4, 2026": dt.date(2026, 5, 4),
        "September 30, 2026": dt.date(2026, 9, 30),
        "4 MAY 2026": dt.date(2026, 5, 4),
        "2026-05-04 13:05:00": dt.date(2026, 5, 4),
        "2026-05-04T13:05:00": dt.date(2026, 5, 4),
        "5/4/2026 1:05 pm": dt.date(2026, 5, 4),
        "3/4/85": dt.date(1985, 3, 4),
        "3/4/49": dt.date(2049, 3, 4),
        "  2026-05-04  ": dt.date(2026, 5, 4),
        "2026-02-30": None,
        "02/29/2026": None,
        "2026-13-01": None,
        "20260504": None,
        "TBD": None,
        "00/00/0000": None,
        "": None,
        "\t2026-05-04": None,
        "2026-05-04 25:00:00": None,
        "5/4/2026 13:05 pm": None,
        "Sept 4, 2026": None,
        None: None,
    }
    got = _one_col(spark, list(cases), lambda c: parse_date(c, FORMATS))
    assert dict(zip(cases, got)) == cases


def test_birth_date_floor(spark):
    got = _one_col(spark, ["1700-01-01", "1752-12-31", "1753-01-01"], lambda c: parse_birth_date(c, FORMATS, "1753-01-01"))
    assert got == [None, None, dt.date(1753, 1, 1)]


def test_person_id_rule(spark):
    cases = {
        "": (None, "none"), "0": (None, "none"), "0  ": (None, "none"), "00": (0, "valid"),
        " 0": (0, "valid"), " 12": (12, "valid"), "+7": (7, "valid"), "n/a": (None, "none"),
        "NULL": (None, "none"), "12-34": (None, "none"), "1.5": (None, "bad"), "1,000": (None, "bad"),
        "$5": (None, "bad"), "1e3": (None, "bad"), "-": (None, "bad"), "12345678901234567890": (None, "bad"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    ids, status = id_parts(F.col("v"))
    got = {r.v: (r.i, r.s) for r in df.select("v", ids.alias("i"), status.alias("s")).collect()}
    assert got == cases


def test_text_and_codes(spark):
    assert _one_col(spark, ["  Massachusetts ", "   ", "\tx ", "Ó"], lambda c: clean_text(c, 2)) == ["Ma", None, "\tx", "Ó"]
    assert _one_col(spark, [" f", "M ", "X", "Female", "", "1"], lambda c: whitelist_code(c, ("F", "M"))) == ["f", "M", None, None, None, None]


def test_provider_from_base_name(spark):
    paths = [
        "/a/drop_here/vax_MGH_20230401.csv", "/a/drop_here/vax_MGH.csv", "/a/vax__1.csv", "/a/vax.csv",
        "/a/vax_A B+C_1.csv", "/a/vax_" + "P" * 101 + "_1.csv",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    name = filenames.base_name(F.col("p"))
    got = [(r[0], r[1]) for r in df.select(filenames.provider(name, 100), filenames.skip_reason(name, 100)).collect()]
    assert got == [
        ("MGH", None), ("MGH.csv", None), (None, "blank_provider"), (None, "no_provider"),
        ("A B+C", None), (None, "provider_too_long"),
    ]


def test_lines_and_dates_are_split_once(spark):
    """Reading several parts of a value doesn't split it again for each."""
    lines = spark.range(2).select(F.concat(F.col("id").cast("string"), F.lit("|2020-01-0"), F.col("id").cast("string")).alias("raw_line"))
    split = with_fields(lines, VACCINATION_FEED).where((F.col("n_fields") >= 1) & (longest_field(VACCINATION_FEED) <= 500))
    dates = lines.select(parse_date(F.col("raw_line"), ("yyyy-M-d",)).alias("date"))
    for rows in (split, dates):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [r.fields[1] for r in split.collect()] == ["2020-01-00", "2020-01-01"]
