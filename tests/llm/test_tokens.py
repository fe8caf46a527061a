"""Token counts and byte-level BPE against the tokenizer libraries on whole texts."""

import os

import pytest
import tiktoken
from tokenizers import Tokenizer

from feedflow.llm import bpe, tokencounts

from .odd import ODD_TEXTS, documents, words

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs tokenizer files")
LONG_RUN = "x" * 300 + " " + words(5, 80)


def test_prefix_tables_match_the_library(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tok = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, words(1, 3000), words(1, 3000)]
    got = {r.doc_id: r for r in tokencounts.prefix_token_counts(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        assert got[i].n_bytes == len(text.encode())
        assert (got[i].prefix_tokens or [0])[-1] == len(tok.encode(text, add_special_tokens=False)), repr(text)
        split = tokencounts.split_words(text)
        for k in range(0, min(len(split), 40)):
            assert got[i].prefix_tokens[k] == len(tok.encode(" ".join(split[: k + 1]), add_special_tokens=False))


def test_budget_is_answered_from_the_table(spark):
    df = spark.createDataFrame([(1, [2, 5, 9]), (2, [])], "doc_id long, prefix_tokens array<int>")
    got = df.select("doc_id", tokencounts.total_tokens().alias("n"), tokencounts.words_within(5).alias("w")).collect()
    assert [tuple(r) for r in got] == [(1, 9, 2), (2, 0, 0)]


@pytest.mark.parametrize("chunk,overlap", [(64, 40), (1 << 15, 1 << 10)])
def test_chunked_encoding_equals_whole_encoding(spark, chunk, overlap):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    tok: tiktoken.Encoding = bpe.tokenizer(path)
    texts = [*ODD_TEXTS, words(2, 400), words(2, 400), LONG_RUN, "a \n\n  b" * 60, "don't we'll " * 30]
    docs = documents(spark, texts).unionByName(documents(spark, [texts[12]], first=12))  # one row twice
    got = bpe.decode(bpe.encode(docs, path, chunk=chunk, overlap=overlap), path).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(len(texts)), 12])
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == tok.encode_ordinary(text), repr(text[:80])
        assert bytes(r.decoded) == text.encode()
    at_once = bpe.encode(docs, path, chunk=chunk, overlap=overlap, decoded=True).collect()
    assert sorted(map(tuple, at_once)) == sorted(map(tuple, got))


def test_empty_table(spark):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).count() == 0
