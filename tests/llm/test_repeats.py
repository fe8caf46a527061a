"""Removal of repeated passages and byte strings against a plain search."""

import random
import re

import pytest

from feedflow.llm import repeats
from feedflow.llm.substrings import remove_repeated_passages
from feedflow.llm.suffixes import remove_repeated_bytes

from .odd import ODD_TEXTS, documents, words


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    passages = [words(30 + i, 45) for i in range(6)]
    made = []
    for i in range(60):
        parts = [words(1000 + i * 9 + k, r.randrange(1, 40)) for k in range(4)]
        for p in r.sample(passages, r.randrange(3)):
            cut = p.split()[r.randrange(8) :]
            parts.insert(r.randrange(len(parts)), " ".join(cut))
        made.append("\n ".join(parts))
    return [*ODD_TEXTS, *made, made[3], made[3], "Der " * 90, "Der " * 60 + "x", "é" * 60, "é" * 61, " ".join(made[5].split()[:20]), " ".join(made[5].split()[:19])]


def brute_words(texts, size=20):
    seen, out = set(), []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(w) - size + 1):
            window = tuple(w[i : i + size])
            gone.update(range(i, i + size)) if window in seen else seen.add(window)
        out.append((len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return out


def brute_bytes(texts, size=50):
    seen, out = set(), []
    for text in texts:
        b = (text or "").encode()
        windows = [b[i : i + size] for i in range(len(b) - size + 1)]
        gone = {i + k for i, x in enumerate(windows) if x in seen for k in range(size)}
        seen.update(windows)
        out.append((len(b), len(gone), sum(i - 1 not in gone for i in gone), bytes(x for i, x in enumerate(b) if i not in gone)))
    return out


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 2000])
def test_passages(spark, texts, bucket_bytes, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    docs = documents(spark, texts).repartition(5)
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(rows) == len(texts)
    for i, (n, removed, kept) in enumerate(brute_words(texts)):
        assert (rows[i].n_words, rows[i].n_removed, re.findall(r"[^\x20\x09-\x0D]+", rows[i].text or "")) == (n, removed, kept), i
        if not removed:
            assert rows[i].text == texts[i]


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 2000])
def test_bytes(spark, texts, bucket_bytes, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    docs = documents(spark, texts).repartition(5)
    rows = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    assert len(rows) == len(texts)
    for i, expected in enumerate(brute_bytes(texts)):
        r = rows[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected, i


def test_repeated_and_missing_ids(spark):
    text = words(50, 40)
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, 40)]
    assert sorted((r.doc_id or 0, r.n_spans) for r in remove_repeated_bytes(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, 1)]
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_different_texts_under_one_id(spark):
    first, own, short = words(51, 60), words(52, 90), words(53, 25)
    rows = [(1, first), (2, first), (2, own), (2, short), (3, own + " " + short)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_words): r.n_removed for r in remove_repeated_passages(docs).collect()}
    assert got == {(1, 60): 0, (2, 60): 60, (2, 90): 0, (2, 25): 0, (3, 115): 115}
    sizes = {(i, len(t)): t for i, t in rows}
    for r in remove_repeated_bytes(docs).collect():
        text = sizes[r.doc_id, r.n_bytes]
        if r.doc_id < 3:
            assert bytes(r.kept) == (b"" if (r.doc_id, text) == (2, first) else text.encode())
