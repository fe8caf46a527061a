"""Exact token counts at every word end of a text, without encoding any prefix again.

The tokenizer never merges across white space, so the counts follow a recurrence: a
prefix that ends behind word i has the tokens of the prefix behind word i - 1 and those of
word i. One pass over a text fills the table of all its prefixes. The table then answers
how long the text is, whether it fits a budget, and where to cut it to make it fit.

Words recur, so their own counts are remembered within a task, up to a bounded number.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedflow.session import ship_package

#: Python also splits at the separators U+001C to U+001F, which the tokenizer takes for signs.
_ODD_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS_WITH_SEPARATORS = re.compile("(?:\\S|[\x1c-\x1f])+")
_REMEMBERED_WORDS = 400_000


@functools.cache
def tokenizer(tokenizer_file: str) -> Tokenizer:
    """The tokenizer of a JSON file, without padding or truncation, once per process."""
    loaded = Tokenizer.from_file(tokenizer_file)
    loaded.no_padding()
    loaded.no_truncation()
    return loaded


def split_words(text: str) -> list[str]:
    return _WORDS_WITH_SEPARATORS.findall(text) if _ODD_SEPARATORS.search(text) else text.split()


def word_counts(texts: list[list[str]], tok: Tokenizer, known: dict[str, int]) -> list[np.ndarray]:
    """Tokens of each word of each text; ``known`` remembers words between calls."""
    fresh = list({w for words in texts for w in words if w not in known})
    if len(known) + len(fresh) > _REMEMBERED_WORDS:
        known.clear()
        fresh = list({w for words in texts for w in words})
    for i in range(0, len(fresh), 10_000):
        part = fresh[i : i + 10_000]
        known.update(zip(part, map(len, tok.encode_batch_fast(part, add_special_tokens=False))))
    return [np.fromiter(map(known.__getitem__, words), np.int32, len(words)) for words in texts]


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The table of each text: ``id_col``, ``n_bytes`` and ``prefix_tokens`` (array of int).

    Element i of the table is the exact number of tokens of the text up to the end of its
    i-th word (words are divided by white space). One row per input row, repeated ids
    included; a null, empty or blank text has an empty table. Other columns are ignored.
    The tokenizer must drop white space and must not merge across it.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        tok, known = tokenizer(tokenizer_file), {}
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [t or "" for t in part["_text"].to_pylist()]
                tables = [np.cumsum(c, dtype=np.int32) for c in word_counts([split_words(t) for t in texts], tok, known)]
                ends = pa.array(np.cumsum([0, *map(len, tables)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part[id_col], pa.array([len(t.encode()) for t in texts], pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(tables)))],
                    [id_col, "n_bytes", "prefix_tokens"],
                )

    return docs.mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, prefix_tokens array<int>")


def total_tokens(prefix_tokens: str | Column = "prefix_tokens") -> Column:
    """Tokens of the whole text, from its table."""
    table = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    return F.coalesce(F.try_element_at(table, F.lit(-1)), F.lit(0)).cast("long")


def words_within(budget: int, prefix_tokens: str | Column = "prefix_tokens") -> Column:
    """How many words from the start of the text fit a token budget, from its table."""
    table = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    return F.size(F.filter(table, lambda n: n <= budget)).cast("long")
