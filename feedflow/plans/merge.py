"""Merge people who were registered several times into one gold person each.

A merge is a run of its own, as the store only grows. It writes the merged people, their vaccination
records under the id that remains, and which id stands for which from now on. Readers then leave out
what earlier runs knew of these people, and later feed rows with a retired id reach the person who
remains. Records that the merge makes surplus are kept aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.functions.text import trim_spaces
from feedflow.plans.loads import new_store
from feedflow.plans.people import clusters
from feedflow.sources.store import TableStore

ADDRESS = ("address_line1", "address_line2", "address_city", "address_state", "address_zip")
IDENTITY = ("first_name", "last_name", "date_of_birth", "sex_at_birth")


def _standing_reviews(store: TableStore, reviews: DataFrame) -> DataFrame:
    """Reviews by the ids that remain; those of two ids that are one person by now are settled."""
    retired = store.retired_ids()
    if retired is None:
        return reviews
    for side in ("individual_id_a", "individual_id_b"):
        now = retired.select(F.col("individual_id").alias(side), "remaining_id")
        reviews = reviews.join(now, side, "left").withColumn(side, F.coalesce("remaining_id", side)).drop("remaining_id")
    return reviews.where("individual_id_a <> individual_id_b")


def _if_given(column: str, value: Column) -> Column:
    """``value`` where ``column`` holds more than spaces."""
    return F.when(F.length(trim_spaces(F.col(column))) > 0, value)


def merged_people(people: DataFrame) -> DataFrame:
    """One person per ``remaining_id`` of ``people``.

    Name, birth date and sex are those of the smallest id. The middle initial is the first one given,
    by id, and the address the last one, all its columns from one registration. Without any, the values
    of the smallest id stay.
    """
    own = F.col("individual_id")
    address = F.struct(*ADDRESS)
    merged = people.groupBy("remaining_id").agg(
        F.min_by(F.struct(*IDENTITY, "middle_initial", address.alias("address")), own).alias("first"),
        F.min_by("middle_initial", _if_given("middle_initial", own)).alias("initial"),
        F.max_by(address, _if_given("address_line1", own)).alias("latest"),
    )
    latest = F.coalesce("latest", "first.address")
    columns = {
        "individual_id": F.col("remaining_id"),
        **{c: F.col("first")[c] for c in IDENTITY},
        "middle_initial": F.coalesce("initial", "first.middle_initial"),
        **{c: latest[c] for c in ADDRESS},
    }
    return merged.select(*(value.alias(name) for name, value in columns.items()))


def moved_records(records: DataFrame) -> DataFrame:
    """Records under their ``remaining_id``; of several for one vaccine only the earliest ``stays``, then that of the smallest old id."""
    order = Window.partitionBy("remaining_id", "vaccine_id").orderBy("vaccination_date", "individual_id", "location_id", "dose_number")
    return records.withColumn("stays", F.row_number().over(order) == 1).withColumnsRenamed(
        {"individual_id": "old_individual_id", "remaining_id": "individual_id"}
    )


def merge_people(store: TableStore, reviews: DataFrame | None = None) -> int | None:
    """Merge all people that fuzzy matches and clerks' ``reviews`` (default: those of the store) link; the run's id, or None if there are none."""
    people = store.individuals()
    reviews = _standing_reviews(store, store.base.pair_reviews if reviews is None else reviews)
    linked = clusters(store.spark, people, reviews).where("cluster_size > 1")
    remaining = linked.groupBy("cluster_id").agg(F.min("individual_id").alias("remaining_id"))
    ids = linked.join(remaining, "cluster_id").select("individual_id", "remaining_id")
    if ids.isEmpty():
        return None
    run_id = store.open_run("merge")
    earlier = store.retired_ids()
    if earlier is not None:  # ids that stood for someone who is retired now
        moved = ids.select(F.col("individual_id").alias("before"), F.col("remaining_id").alias("now"))
        ids = ids.unionByName(earlier.join(moved, F.col("remaining_id") == F.col("before")).select("individual_id", F.col("now").alias("remaining_id")))
    store.write("merged_ids", run_id, ids)
    ids = store.of_run("merged_ids", run_id)
    store.write("merged_people", run_id, merged_people(people.join(ids, "individual_id")))
    store.write("moved_records", run_id, moved_records(store.records().join(ids, "individual_id")))
    store.close_run(run_id, "merge")
    return run_id


def merge_duplicate_people(spark: SparkSession, root: str) -> DataFrame:
    """Merge duplicate people; every person who remains, with the number of their ids and records."""
    store = new_store(spark, root)
    merge_people(store)
    people, retired = store.individuals(), store.retired_ids()
    n_records = store.records().groupBy("individual_id").agg(F.count("*").alias("n_records"))
    counted = people.join(n_records, "individual_id", "left").withColumn("n_records", F.coalesce("n_records", F.lit(0).cast("long")))
    if retired is None:
        counted = counted.withColumn("n_ids", F.lit(1).cast("long"))
    else:
        n_retired = retired.groupBy(F.col("remaining_id").alias("individual_id")).agg(F.count("*").alias("n_retired"))
        counted = counted.join(n_retired, "individual_id", "left").withColumn("n_ids", F.coalesce("n_retired", F.lit(0).cast("long")) + 1)
    return counted.select("individual_id", "first_name", "middle_initial", "last_name", "date_of_birth", "sex_at_birth", *ADDRESS, "n_ids", "n_records")
