"""Approximate reports stay within their stated error bounds (checked against exact values)."""

from pyspark.sql import functions as F

from feedflow.plans import reports
from feedflow.plans.context import FeedRun
from feedflow.sources.tables import read_tables

from .conftest import data_dir


def _lags(run):
    return reports._lags(run)


def test_quantiles_hold_rank_bounds(spark):
    root = data_dir("sf0.01")
    lags = {}
    for r in _lags(FeedRun(read_tables(spark, root))).select("provider", "lag_days").collect():
        lags.setdefault(r.provider, []).append(r.lag_days)
    for row in reports.approx_report_lag_quantiles(spark, root).collect():
        values = sorted(lags[row.provider])
        n = len(values)
        assert row.n_rows == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_people_within_five_percent(spark):
    root = data_dir("sf0.01")
    acc = FeedRun(read_tables(spark, root)).accepted
    exact = {
        r.provider: r.n
        for r in acc.groupBy("provider").agg(
            (F.count_distinct("individual_id") + F.sum((F.col("id_status") == "none").cast("long"))).alias("n")
        ).collect()
    }
    for r in reports.approx_distinct_people_per_provider(spark, root).collect():
        want = exact[r.provider]
        assert r.approx_people == want if want < 100 else abs(r.approx_people - want) <= 0.05 * want


def test_top_sites(spark):
    root = data_dir("sf0.01")
    counts = {
        r.location_id: r.n
        for r in FeedRun(read_tables(spark, root)).accepted.groupBy("location_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    c10 = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    got = reports.approx_top_sites(spark, root).collect()
    assert len(got) == min(10, len(counts))
    for r in got:
        assert abs(r.est_rows - counts[r.location_id]) <= 0.01 * counts[r.location_id]
        assert counts[r.location_id] >= 0.99 * c10
