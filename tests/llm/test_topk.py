"""Nearest vectors against a plain search over all pairs."""

import math
import random

import pytest

from feedflow.llm import topk


def brute(rows, queries, k):
    def whole(v):
        if v is None or any(x is None or not math.isfinite(x) for x in v):
            return None
        return [math.floor(256 * x) for x in v]

    known = [(i, whole(v)) for i, v in rows if whole(v) is not None]
    expected = set()
    for q, v in queries:
        if whole(v) is None:
            continue
        scored = sorted((-sum(a * b for a, b in zip(whole(v), w)), i) for i, w in known if i != q)
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)}
    return expected


SCHEMA = "vec_id long, embedding array<float>, id string, vector string, block int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "id", "vector", 7) for i, v in rows], SCHEMA)


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("blocks", [(256, 2048), (3, 16)])
def test_equals_plain_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", blocks[1])
    r = random.Random(1)
    rows = [(i, [r.randrange(-64, 64) / 64 for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(60)]  # ties far beyond k
    rows += [(400, None), (450, [1.0, None]), (500, [math.nan] * 8), (550, [math.inf] * 8), (600, []), (650, [0.5, -0.25]), (651, [90.0] * 8)]
    queries = [x for x in rows if x[0] % 50 == 0]
    got = found(topk.nearest(table(spark, rows), table(spark, queries), 5))
    assert got == brute(rows, queries, 5)


def test_fewer_candidates_than_asked_for(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])]
    assert found(topk.nearest(table(spark, rows), table(spark, rows[:1]), 5)) == brute(rows, rows[:1], 5)
    assert found(topk.nearest(table(spark, rows[:1]), table(spark, rows[:1]), 5)) == set()
    assert found(topk.nearest(table(spark, []), table(spark, []), 5)) == set()


def test_repeated_candidates_all_count(spark):
    rows = [(0, [1.0]), (1, [1.0]), (1, [1.0]), (2, [0.5])]
    got = sorted(tuple(r) for r in topk.nearest(table(spark, rows), table(spark, rows[:1]), 3).collect())
    assert got == [(0, 1, 1, 65536), (0, 2, 1, 65536), (0, 3, 2, 32768)]


def test_copies_of_queries_are_not_broadcast(spark, capsys):
    rows = [(i, [i / 8, 1.0]) for i in range(20)]
    found_rows = topk.nearest(table(spark, rows), table(spark, rows), 2)
    assert found_rows.count() == 40
    found_rows.collect()
    found_rows.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
