"""Physical plan checks: broadcast lookups, no Python in the line path, no feed-wide single partition."""

import re

from feedflow.operators import outcomes
from feedflow.plans.context import LINE_KEEP, FeedRun
from feedflow.sources.tables import read_tables

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _line_plan(spark):
    run = FeedRun(read_tables(spark, data_dir("sf0.01")))
    flagged = outcomes.staging_flags(run.split, run.spec)
    typed = outcomes.typed_lines(flagged, run.spec, LINE_KEEP)
    return run, outcomes.expand_matches(typed, run.vaccine_index, run.site_index)


def test_lookups_are_broadcast_and_no_python(spark):
    _, expanded = _line_plan(spark)
    plan = _plan(expanded)
    assert len(re.findall(r"BroadcastHashJoin", plan)) >= 3  # manifest, vaccines, sites
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    run, _ = _line_plan(spark)
    plan = run.data_lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(line_no), GreaterThanOrEqual(line_no,2)" in plan


def test_no_single_partition_exchange_over_lines(spark):
    run, expanded = _line_plan(spark)
    plan = _plan(expanded)
    # Any single-partition exchange may only sit above the small file manifest.
    for block in plan.split("Exchange SinglePartition")[1:]:
        head = block.split("\n")[1:6]
        assert not any("feed_lines" in line for line in head)
