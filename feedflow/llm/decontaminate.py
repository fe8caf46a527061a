"""Benchmark decontamination: find benchmark passages in training documents.

Each block of training text is a shard with a suffix array: the places where its words
begin, in the order of the words that follow. Every suffix of a benchmark item is looked up
in it by binary search, which gives all places that share its next ten words. Places whose
first words begin no benchmark suffix could never be found, so they are left out of the array,
which keeps it small.

The benchmark is the query set. It goes to the tasks in blocks of bounded size, each in a
pass of its own, so neither a task nor the driver holds more than one block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.textbatch import LETTERS_DIGITS, LOWER, Block, Runs, Words, blocks, covered, free_name
from feedflow.session import ship_package

WINDOW = 10
BENCHMARK_BLOCK_BYTES = 32 << 20
_LEAD = 3
_FILTER_BITS = 22


def _following(codes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` codes from each place on, one row each; behind the end they are 0."""
    padded = np.concatenate([codes, np.zeros(size, np.uint64)])
    return padded[at[:, None] + np.arange(size)]


@dataclass
class Suffixes:
    """Distinct benchmark windows: ``rows`` of codes, their lengths, and the items that have each."""

    rows: np.ndarray
    lengths: np.ndarray
    item_ids: np.ndarray
    items_from: np.ndarray
    lead: int
    leads: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Suffixes:
        rows, lengths, owners = [np.zeros((0, window), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in blocks(items["text"], LOWER):
            words = block.words(LETTERS_DIGITS)
            left = words.offsets[1:][words.docs] - np.arange(len(words))
            at = np.flatnonzero((left >= window) | (np.arange(len(words)) == words.offsets[words.docs]))
            length = np.minimum(left[at], window)
            rows.append(np.where(np.arange(window) < length[:, None], _following(words.codes, at, window), 0))
            lengths.append(length)
            owners.append(block.first + words.docs[at])
        rows, lengths, owners = map(np.concatenate, (rows, lengths, owners))
        rows, which = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack([which.reshape(-1), owners]), axis=0)
        length_of = np.zeros(len(rows), np.int64)
        length_of[which.reshape(-1)] = lengths
        lead = int(min(_LEAD, lengths.min(initial=_LEAD)))
        leads = np.zeros(1 << _FILTER_BITS, bool)
        if len(rows):
            leads[_lead_hash(Runs(rows[:, :lead].reshape(-1)).windows(lead)[::lead])] = True
        return cls(rows, length_of, items["id"].to_numpy()[pairs[:, 1]], np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1)), lead, leads)


def _lead_hash(prints: np.ndarray) -> np.ndarray:
    return prints >> np.uint64(64 - _FILTER_BITS)


class SuffixArray:
    """The places of a shard that can begin a benchmark window, in the order of their next words."""

    def __init__(self, words: Words, test: Suffixes):
        places, leads = words.windows(test.lead)
        places = places[test.leads[_lead_hash(leads)]]
        size = test.rows.shape[1]
        rows = _following(words.codes, places, size)
        # A document's last places have fewer words of their own.
        rows[np.arange(size) >= (words.offsets[1:][words.docs[places]] - places)[:, None]] = 0
        order = np.lexsort(rows.T[::-1])
        self.places, self.rows = places[order], rows[order]

    def bound(self, test: Suffixes, behind: bool) -> np.ndarray:
        """For each test suffix, the first entry that is not before it, or with ``behind`` the first after it."""
        low, high = np.zeros(len(test.rows), np.int64), np.full(len(test.rows), len(self.rows))
        within = np.arange(test.rows.shape[1]) < test.lengths[:, None]
        for _ in range(len(self.rows).bit_length()):
            middle = np.minimum((low + high) // 2, len(self.rows) - 1)
            differs = (self.rows[middle] != test.rows) & within
            at = differs.argmax(1)[:, None]
            before = np.where(differs.any(1), np.take_along_axis(self.rows[middle], at, 1)[:, 0] < np.take_along_axis(test.rows, at, 1)[:, 0], behind)
            going = low < high
            low, high = np.where(going & before, middle + 1, low), np.where(going & ~before, middle, high)
        return low


def find(block: Block, test: Suffixes) -> tuple[Words, np.ndarray, list[np.ndarray]]:
    """The words of a block, which of them lie in a benchmark window, and each document's items."""
    words = block.words(LETTERS_DIGITS)
    hit, none = np.zeros(len(words), bool), np.zeros(0, test.item_ids.dtype)
    items = [none] * block.n_docs
    shard = SuffixArray(words, test) if len(test.rows) and len(words) >= test.lead else None
    if shard is None or not len(shard.rows):
        return words, hit, items
    low, high = shard.bound(test, False), shard.bound(test, True)
    found = np.flatnonzero(high > low)
    times = (high - low)[found]
    suffixes = np.repeat(found, times)
    entries = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[suffixes]
    places = shard.places[entries]
    for length in np.unique(test.lengths[suffixes]):
        hit |= covered(np.unique(places[test.lengths[suffixes] == length]), int(length), len(words))
    for doc, suffix in _by_first(np.unique(np.column_stack([words.docs[places], suffixes]), axis=0)):
        items[doc] = np.unique(np.concatenate([test.item_ids[test.items_from[s] : test.items_from[s + 1]] for s in suffix]))
    return words, hit, items


def _by_first(pairs: np.ndarray):
    edges = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
    return zip(pairs[edges, 0], np.split(pairs[:, 1], edges[1:])) if len(pairs) else ()


def _benchmark_blocks(benchmark: DataFrame, window: int, block_bytes: int, id_col: str, text_col: str):
    """Broadcast suffixes of the benchmark, one bounded block at a time; at least one."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // block_bytes) + 1
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(Suffixes.of(block, window))


def matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", window: int = WINDOW, block_bytes: int = BENCHMARK_BLOCK_BYTES
) -> DataFrame:
    """What each document shares with the benchmark.

    Columns: ``id_col``; ``n_words``; ``hits``, the places (from 0) of words that lie in a
    window of ``window`` words of some item; ``items``, the ids of items with such windows,
    ascending. An item of fewer words is one window as a whole. Words are runs of letters,
    digits and non-ASCII characters, A-Z in lower case.

    One row per input row. Null texts have no words; items without an id or text are left out.
    Equal items count each. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def search(shared):
        def run(batches):
            for batch in (b for b in batches if b.num_rows):
                out = {"n_words": [], "hits": [], "items": []}
                for block in blocks(batch["text"], LOWER):
                    words, hit, items = find(block, shared.value)
                    out["n_words"].extend(words.counts)
                    hits = np.flatnonzero(hit)
                    per_doc = np.split(hits, np.searchsorted(hits, words.offsets[1:-1]))
                    out["hits"].extend(h - first for h, first in zip(per_doc, words.offsets))
                    out["items"].extend(items)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["text_hash"], pa.array(out["n_words"], pa.int64()), pa.array(out["hits"], pa.list_(pa.int32())), pa.array(out["items"], pa.list_(pa.int64()))],
                    ["id", "text_hash", "n_words", "hits", "items"],
                )

        return run

    schema = f"id {kind}, text_hash long, n_words long, hits array<int>, items array<long>"
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    passes = [hashed.mapInArrow(search(shared), schema) for shared in _benchmark_blocks(benchmark, window, block_bytes, item_col, text_col)]
    found = passes[0]
    if len(passes) > 1:
        for more in passes[1:]:
            found = found.unionAll(more)

        def merged(column):
            return F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)

        # Each row came once from every pass; equal rows are counted and given back as often.
        found = (
            found.groupBy("id", "text_hash")
            .agg(F.first("n_words").alias("n_words"), merged("hits"), merged("items"), (F.count("*") / len(passes)).cast("int").alias("times"))
            .withColumn("times", F.explode(F.sequence(F.lit(1), "times")))
        )
    return found.select(F.col("id").alias(id_col), "n_words", "hits", "items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns.

    Documents without an id are judged together: if one of them is affected, all go.
    """
    key = free_name("affected", docs)
    affected = matches(docs, benchmark, id_col, text_col).where(F.size("hits") > 0).select(F.col(id_col).alias(key)).distinct()
    return docs.join(affected, F.col(id_col).eqNullSafe(F.col(key)), "left_anti")
