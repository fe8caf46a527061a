"""Invariants of the line outcomes and keys over a whole data set."""

from pyspark.sql import functions as F

from feedflow.plans.context import FeedRun
from feedflow.sources.tables import read_tables

from .conftest import data_dir


def test_every_data_line_has_an_outcome_and_ids_are_dense(spark):
    run = FeedRun(read_tables(spark, data_dir("sf0.01")))
    out = run.outcomes
    lines = run.data_lines.count()
    assert out.select("file_path", "line_no").distinct().count() == lines
    # A line with unmatched lookups is one row with no ids; matched lines fan out with both ids set.
    per_line = out.groupBy("file_path", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("vaccine_id").isNull().cast("int")).alias("nulls")
    )
    assert per_line.where((F.col("nulls") > 0) & ((F.col("n") > 1) | (F.col("nulls") != 1))).count() == 0
    keyed = run.keyed
    n = keyed.count()
    stats = keyed.agg(
        F.min("silver_id"), F.max("silver_id"), F.count_distinct("silver_id"),
        F.count("new_individual_id"), F.count_distinct("new_individual_id"),
        F.min("new_individual_id"), F.max("new_individual_id"),
    ).first()
    base = run.people.agg(F.max("individual_id")).first()[0]
    assert (stats[0], stats[1], stats[2]) == (1, n, n)
    assert stats[3] == stats[4] == stats[6] - base and stats[5] == base + 1
    records = run.records
    assert records.count() == records.select("individual_id", "vaccine_id").distinct().count()


def test_keys_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in FeedRun(read_tables(spark, root)).keyed.select(
            "file_path", "line_no", "vaccine_id", "location_id", "silver_id", "new_individual_id").collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in FeedRun(read_tables(spark, root)).keyed.select(
            "file_path", "line_no", "vaccine_id", "location_id", "silver_id", "new_individual_id").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
