"""Lineage, pending rows, audit events and kept doses of a load, against the tables they follow from."""

from feedflow.plans import dryrun, loads

from .conftest import data_dir

ROOT = data_dir("sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_all_doses_are_kept(spark):
    usual, every = dryrun.todays_vaccination_records(spark, ROOT), loads.feed_load_keeping_all_doses(spark, ROOT)
    key = ["individual_id", "vaccine_id", "vaccination_date"]
    assert every.groupBy(key).count().where("count > 1").count() == 0
    supplied = dryrun.split_known_new(spark, ROOT).where("NOT is_new").select("individual_id").distinct()
    known = set(_rows(every.join(supplied, "individual_id", "left_semi")))
    assert set(_rows(usual.join(supplied, "individual_id", "left_semi"))) <= known
    assert every.count() > usual.count()


def test_store_keeps_its_lookups(spark):
    store = loads.new_store(spark, ROOT)
    loads.seed_lookups(store)
    n = store.base.vaccines.count()
    store.base.vaccines = store.base.vaccines.limit(1)
    loads.seed_lookups(store)
    assert store.base.vaccines.count() == n
