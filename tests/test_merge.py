"""Merged people against a plain loop, merged again, and met by a later load."""

from pyspark.sql import functions as F

from feedflow.plans import loads, merge
from feedflow.sources.store import TableStore, fresh_root
from feedflow.sources.tables import read_tables

from .conftest import data_dir


def _given(value):
    return bool(value and value.strip(" "))


def test_merged_store_takes_later_loads(spark):
    store = TableStore(spark, fresh_root(spark), read_tables(spark, data_dir("sf0.001")))
    # Reviews made up for the test: two people of today's drop are one, and later a third is too.
    named = loads.FeedRun(store.base).outcomes.where("outcome = 'accepted' AND individual_id IS NOT NULL")
    a, b, c = sorted(r.individual_id for r in named.select("individual_id").distinct().orderBy("individual_id").limit(3).collect())
    columns = "review_id long, individual_id_a long, individual_id_b long, is_same_person boolean, reviewed_at timestamp"

    def same(*pairs):
        df = spark.createDataFrame([(i, x, y, True) for i, (x, y) in enumerate(pairs)], columns.rsplit(",", 1)[0])
        return df.withColumn("reviewed_at", F.current_timestamp())

    n_records = store.records().count()
    merge.merge_people(store, same((b, c)))
    assert {r.individual_id: r.remaining_id for r in store.retired_ids().collect()}[c] == b
    merge.merge_people(store, same((b, c), (c, a)))
    retired = {r.individual_id: r.remaining_id for r in store.retired_ids().collect()}
    assert retired[b] == retired[c] == retired.get(a, a)
    assert merge.merge_people(store, same((b, c), (c, a))) is None
    kept = store.records()
    aside = store.table("moved_records").where("NOT stays").count()
    assert aside + kept.count() == n_records

    loads.load_files(store)
    ids = [r.individual_id for r in store.individuals().collect()]
    assert len(ids) == len(set(ids)) and not set(ids) & set(retired)
    silver = store.table("silver")
    lines = named.where(F.col("individual_id") == c).select("file_path", "line_no")
    reached = {r.record_individual_id for r in silver.join(lines, ["file_path", "line_no"]).collect()}
    assert reached <= {retired[c]}
    assert not {r.record_individual_id for r in silver.collect()} & set(retired)
    assert store.records().groupBy("individual_id", "vaccine_id").count().where("count > 1").isEmpty()
