"""Which known person the details in a drop belong to."""

import datetime as dt

from feedflow.operators import matching

# The people are made up for the test.
BORN = dt.date(1980, 5, 1)


def test_equal_known_people_count_once_and_the_nearest_name_wins(spark):
    people = spark.createDataFrame(
        [(7, "Anna", "Berg", BORN, "F"), (3, " anna", "Berg ", BORN, "f"), (1, "Anne", "Berg", BORN, "F"), (2, "Anna", "Berg", BORN, "M")],
        "individual_id long, first_name string, last_name string, date_of_birth date, sex_at_birth string",
    )
    details = spark.createDataFrame(
        [(10, BORN, "F", "anna", "berg"), (11, BORN, "F", "annex", "berg"), (12, BORN, "F", "otto", "lund")],
        "person long, birth date, sex string, first string, last string",
    )
    found = {r.person: r.matched_id for r in matching.known_person(details, people).collect()}
    assert found == {10: 3, 11: 1}
