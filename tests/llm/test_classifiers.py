"""Quality rules, toxicity and URL filters: plain counts by brute force, verdicts on held-out rows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedflow.llm import quality, queries, toxicity, urls

from .odd import ODD_TEXTS, documents, words


def brute_counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    n = Counter(windows)
    repeat = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeat)


def good(i):
    return words(i, 60 + i % 7)


def junk(i):
    return " ".join(w + "%%%$$$###&&&"[3 * (k % 4) :][:3] for k, w in enumerate(good(i).split()))


@pytest.fixture(scope="module")
def labelled():
    texts = [good(i) if i % 3 else junk(i) for i in range(240)]
    return pa.table({"text": texts, "label": [int(i % 3 > 0) for i in range(240)]})


def test_quality_counts_and_verdicts(spark, labelled):
    model = quality.fit(labelled)
    texts = [*ODD_TEXTS, words(3, 500), "a b c d e f g h " * 9, words(4, 30) + "\nx\n x\nx\n\n\n" + words(4, 30), *map(good, range(900, 950)), *map(junk, range(900, 950))]
    rows = {r.doc_id: r for r in quality.judge(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(text), repr(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert [rows[len(texts) - 100 + i].kept for i in range(100)] == [True] * 50 + [False] * 50
    kept = quality.keep_good(documents(spark, texts), model)
    assert kept.columns == documents(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}


@pytest.mark.parametrize("labels", [[], [1, 1], [0, 0]])
def test_quality_without_both_classes(labels):
    model = quality.fit(pa.table({"text": pa.array(["a b"] * len(labels), pa.string()), "label": pa.array(labels, pa.int32())}))
    assert model.shift == (-3.0 if labels and not labels[0] else 3.0)


def test_toxicity_learns_words_and_their_number(spark):
    # Invented stand-ins for insults.
    texts = [good(i) + (" Zorkelish!" * (1 + i // 7 % 12) if i % 7 == 0 else "") for i in range(700)]
    sample = pa.table({"text": texts, "label": [int(i % 7 == 0) for i in range(700)]})
    model = toxicity.fit(sample["text"], toxicity.grades_from_flags(sample))
    assert (np.diff(model.thresholds) >= 0).all()
    new = [good(1001), "zorkelish " + good(1002), "zorkelish " * 9 + good(1003), None, ""]
    got = {r.doc_id: r for r in toxicity.severity(documents(spark, new), model).collect()}
    assert [got[i].toxic for i in range(5)] == [False, True, True, False, False]
    assert got[0].severity < got[1].severity < got[2].severity


def brute_url(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r.where for r in queries.URL_RULES if ("." + host).endswith("." + r.where.split("/")[0]) and path.startswith(r.where[r.where.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_url_rules_and_trees(spark):
    given = [None, "", "example.org/x", "http://org", "http://org/", "http://EXAMPLE.org/en/12?a=1", "https://a.b.example.org/es/", "ftp://notexample.org/es/", "http://x.com?u=://y.org/", "http://É.com/de/#a", "http://a\nb.com/fr/x"]
    given += [f"http://{'cheap-pills' if i % 5 == 0 else 'plain' + words(i, 1)}.example.net/en/{i}" for i in range(200)]
    pages = spark.createDataFrame([(i, u, "h", "v", "s") for i, u in enumerate(given)], "page_id long, url string, host string, verdict string, suffix string")
    got = {r.page_id: r for r in urls.judge(pages, queries.URL_RULES, urls.label_by_terms(pages, ["pills"])).collect()}
    verdicts = {r.where: r.verdict for r in queries.URL_RULES}
    for i, url in enumerate(given):
        assert (got[i].host, got[i].path, got[i].rule) == brute_url(url), url
        assert got[i].verdict == (verdicts[got[i].rule] if got[i].rule else "block" if "pills" in (url or "") else "allow"), url


def test_urls_without_labels(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert urls.judge(pages, [], urls.label_by_terms(pages.limit(0), [])).first().verdict == "allow"


def test_toxicity_without_labelled_rows(spark):
    docs = documents(spark, ["some words", None])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = toxicity.severity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert [r.grade for r in got] == [0, 0]
