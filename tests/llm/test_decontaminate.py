"""Benchmark matches against a plain search for every window."""

import re

import pytest

from feedflow.llm import decontaminate

from .odd import ODD_TEXTS, documents, words


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    found, hits, ids = split(text), set(), set()
    for item, item_text in items:
        w = split(item_text)
        size = min(10, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i : i + size]) in windows:
                hits.update(range(i, i + size))
                ids.add(item)
    return len(found), sorted(hits), sorted(ids)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_matches_equal_a_plain_search(spark, block_bytes):
    leak, other = words(10, 25), words(11, 40)
    items = [(1, leak), (2, "Short-item, three"), (3, None), (4, ""), (5, leak), (10, other), (11, "x"), (12, "a b " * 12), (None, other)]
    texts = [
        *ODD_TEXTS,
        words(12, 50) + " " + leak.upper().replace(" ", ", ") + ". " + words(13, 50),
        " ".join(leak.split()[3:13]),
        " ".join(leak.split()[3:12]),
        "short item three short item",
        other[:180] + " " + leak[20:150],
        "a b " * 40,
        "A B a b a",
        "item three",
    ]
    docs = documents(spark, texts).unionByName(documents(spark, [texts[12]], first=12))
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    rows = decontaminate.matches(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts) + 1
    expected = [brute(t, [x for x in items if x[0] is not None]) for t in texts]
    for r in rows:
        assert (r.n_words, r.hits, r["items"]) == expected[r.doc_id], repr(texts[r.doc_id])
    clean = decontaminate.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, e in enumerate(expected) if not e[1]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.matches(documents(spark, ["a b", None]), none).where("size(hits) > 0").count() == 0
    assert decontaminate.matches(documents(spark, []), none).count() == 0
