"""Near-duplicate groups against similarities counted out in full."""

import random
from collections import Counter

import numpy as np
import pytest

from feedflow.llm import neardup

from .odd import ODD_TEXTS, documents, words


def similarity(a, b):
    a, b = (Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split()))
    return sum((a & b).values()) / sum((a | b).values())


def edited(text, n, seed):
    w, r = text.split(), random.Random(seed)
    for i in r.sample(range(len(w)), n):
        w[i] = f"new{seed}x{i}"
    return " ".join(w)


def test_groups_follow_similarity(spark, monkeypatch):
    base, chain = words(20, 300), words(21, 300)
    texts = [*ODD_TEXTS, base, *(edited(base, 4, s) for s in range(40)), *(edited(base, 15, s) for s in range(90, 99)), chain, edited(chain, 6, 1), edited(edited(chain, 6, 1), 6, 2), words(22, 300), "one two", "one  two", "two one", words(23, 4000), words(23, 4000) + " end"]
    expected = list(range(len(texts)))
    for i in range(len(texts)):  # whole components, by every pair
        for j in range(i):
            if (texts[i] or "").split() and (texts[j] or "").split() and similarity(texts[i], texts[j]) >= 0.8 and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    docs = documents(spark, texts).unionByName(documents(spark, [base], first=12))
    got = neardup.near_duplicate_groups(docs).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: r.group_id for r in got} == dict(enumerate(expected))

    monkeypatch.setattr(neardup, "BUCKET_MEMBERS", 8)  # large buckets are split
    assert {r.doc_id: r.group_id for r in neardup.near_duplicate_groups(docs).collect()} == dict(enumerate(expected))
    kept = neardup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected)


def test_members_of_a_large_bucket_all_meet(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BUCKET_MEMBERS", 8)
    centre = words(30, 300)
    around = [edited(centre, 5, s) for s in range(200)]
    assert min(similarity(centre, t) for t in around) >= 0.8 > similarity(around[0], around[1])
    docs = documents(spark, [*around, centre])  # only the text with the highest id is like all others
    assert {r.group_id for r in neardup.near_duplicate_groups(docs).collect()} == {0}


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b")], "doc_id long, text string")
    assert sorted(neardup.near_duplicate_groups(docs).collect(), key=str) == [(3, 3), (None, None), (None, None)]
    assert neardup.keep_one_of_each(docs).count() == 3
    assert neardup.near_duplicate_groups(documents(spark, [])).count() == 0


def test_signatures_estimate_weighted_similarity():
    one, two = np.array([5.0, 1.0, 2.5]), np.array([2.5, 1.0, 5.0])
    rows = []
    for seed in range(60):
        elements = np.random.default_rng(seed).integers(1, 2**63, 3, dtype=np.uint64)
        s = neardup.signatures(np.repeat([0, 1], 3), np.tile(elements, 2), np.concatenate([one, two]), 2)
        rows.append((s[0] == s[1]).mean())
    assert np.mean(rows) == pytest.approx(np.minimum(one, two).sum() / np.maximum(one, two).sum(), abs=0.03)


def test_one_of_equal_rows_stays(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (2, "g h")]
    kept = neardup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted(set(rows))
