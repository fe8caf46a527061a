"""What judging staged rows moves between tasks."""

from pyspark.sql import functions as F

from feedflow.plans import loads
from feedflow.spec import VACCINATION_FEED


def test_only_the_raw_line_is_moved_to_a_judged_row(spark, tmp_path):
    # The line is made up for the test.
    fields = ["", " Anna ", "", "Berg", "5/1/1980", "F", "1 Elm St", "", "Ham", "Mass", "01234", "Flu", "2/7/2026", "Clinic", "2"]
    staged = {"row_number": F.lit(1).cast("long"), "load_id": F.lit(4).cast("long"), "file_path": F.lit("/drop/a_B_1.csv"), "provider": F.lit("B")}
    texts = {name: F.lit(text) for name, text in zip(VACCINATION_FEED.field_names, fields)}
    columns = staged | texts | {"raw_line": F.lit("|".join(fields))}
    spark.range(1).select(*(c.alias(name) for name, c in columns.items())).write.parquet(str(tmp_path / "bronze"))
    bronze = spark.read.parquet(str(tmp_path / "bronze"))
    judged = spark.createDataFrame([(1, "accepted", 4)], "row_number long, outcome string, file_path long")
    rows = loads.with_details(judged, bronze, VACCINATION_FEED)
    row = rows.first()
    assert (row.first_name, row.middle_initial, row.address_state, row.dose_number) == ("Anna", None, "Ma", "2")
    assert (row.file_path, row.raw_line) == ("/drop/a_B_1.csv", None)
    read = rows._jdf.queryExecution().executedPlan().toString().split("ReadSchema: ")[1].splitlines()[0]
    assert "raw_line" in read and "address" not in read
