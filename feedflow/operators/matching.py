"""Tell who the rows without a person id are: people already known, or new ones.

Each set of personal details in a drop is looked up once, however many rows have it. People and
details meet by birth date, sex and an unchanged segment of the name (see ``people``), and the exact
distance decides. Only known people with a birth date of the drop take part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.text import trim_spaces
from feedflow.operators.keys import dense_ranks
from feedflow.operators.outcomes import ORDER_COLUMNS, order_struct
from feedflow.operators.people import MAX_NAME_DISTANCE, own_keys, sought_keys

DETAILS = ("birth", "sex", "first", "last")


def _details() -> list[Column]:
    names = [F.lower(trim_spaces(F.col(c))) for c in ("first_name", "last_name")]
    return [c.alias(name) for c, name in zip((F.col("date_of_birth"), F.upper(trim_spaces(F.col("sex_at_birth"))), *names), DETAILS)]


def known_person(details: DataFrame, people: DataFrame) -> DataFrame:
    """``details`` (``person``, birth, sex, first, last) that fit a known person, with the ``matched_id``.

    The nearest name wins, then the smallest id; so of known people with equal details one is enough.
    Names have many keys each, so these meet as hashes with ids only; the details follow for the pairs found.
    """
    known = people.select("individual_id", *_details()).dropna().join(details.select("birth", "sex").distinct(), ["birth", "sex"], "left_semi")
    known = known.groupBy(*DETAILS).agg(F.min("individual_id").alias("individual_id"))
    name = F.concat("first", F.lit("\n"), "last")

    def keyed(rows: DataFrame, who: str, keys: Callable[[Column], Column]) -> DataFrame:
        segments = rows.select(who, "birth", "sex", F.explode(keys(name)).alias("segment")).dropna()
        return segments.select(who, F.xxhash64("birth", "sex", "segment").alias("key"))

    own_a, sought_a = (keyed(details, "person", keys) for keys in (own_keys, sought_keys))
    own_b, sought_b = (keyed(known, "individual_id", keys) for keys in (own_keys, sought_keys))
    pairs = own_a.join(sought_b, "key").unionByName(sought_a.join(own_b, "key")).select("person", "individual_id").distinct()
    sides = [rows.select(who, F.struct(*DETAILS).alias(side)) for rows, who, side in ((details, "person", "a"), (known, "individual_id", "b"))]
    distance = F.levenshtein("a.first", "b.first") + F.levenshtein("a.last", "b.last")
    return (
        pairs.join(sides[0], "person")
        .join(sides[1], "individual_id")
        .where((F.col("a.birth") == F.col("b.birth")) & (F.col("a.sex") == F.col("b.sex")))
        .select("person", "individual_id", distance.alias("distance"))
        .where(F.col("distance") <= MAX_NAME_DISTANCE)
        .groupBy("person")
        .agg(F.min_by("individual_id", F.struct("distance", "individual_id")).alias("matched_id"))
    )


def resolve_people(rows: DataFrame, people: DataFrame, last_id: int) -> DataFrame:
    """Give classified rows without a person id one, and all rows an ``id_source``.

    ``matched`` rows get a known person's id. The others are ``new`` people: rows with equal birth
    date, sex and name are one person, and ids go on after ``last_id`` in the order of the first row of
    each, which is the one that ``creates_person``. Rejected rows stay as they are.
    """
    nameless = F.col("_pre").isNull() & (F.col("id_status") == "none")
    who = F.unhex(F.md5(F.to_json(F.struct(*_details()))))
    persons = (
        rows.where(nameless)
        .select(who.alias("who"), *_details(), order_struct().alias("row"))
        .groupBy("who", *DETAILS)
        .agg(F.min("row").alias("row"))
        .withColumn("person", F.monotonically_increasing_id())
        .checkpoint()
    )
    matched = known_person(persons, people)
    found = persons.join(matched, "person", "left").select("who", "matched_id", *(F.col(f"row.{c}").alias(c) for c in ORDER_COLUMNS)).checkpoint()
    ranked = dense_ranks(found, "file_path", "line_no", ("vaccine_id", "location_id"), {"rank": F.col("matched_id").isNull()}).select(
        "who", "matched_id", (F.lit(last_id) + F.col("rank")).alias("new_id"), order_struct().alias("first_row")
    )
    # Rows that need no person get keys of their own, so they don't meet in one task.
    joined = rows.withColumn("who", F.when(nameless, who).otherwise(F.concat_ws(":", "file_path", "line_no").cast("binary"))).join(ranked, "who", "left")
    source = F.when(F.col("matched_id").isNotNull(), "matched").when(F.col("new_id").isNotNull(), "new").when(F.col("individual_id").isNotNull(), "supplied")
    return joined.withColumns(
        {
            "id_source": source,
            "individual_id": F.coalesce("matched_id", "new_id", "individual_id"),
            "creates_person": F.coalesce(F.col("new_id").isNotNull() & (order_struct() == F.col("first_row")), F.lit(False)),
        }
    ).drop("who", "matched_id", "new_id", "first_row")
