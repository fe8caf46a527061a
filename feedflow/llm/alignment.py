"""Align the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE, B a piece model with byte fallback. Both split a text, with a space put
before it, into runs of bytes. Where a token of A and one of B end at the same byte, the text is cut;
the tokens between two cuts form a group, and each A token of a group is linked with each B token in it.

Documents pass in Arrow arrays: token lists are flattened, byte ends follow from cumulative sums,
and a hash join on the ends finds the cuts. How many documents link two ids is first counted per
block of documents. Spark adds up these partial counts and hands each block those of its own pairs,
so a pair that every document has makes one row per block, not per document.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.bpe import SPLIT_PATTERN
from feedflow.llm.textbatch import blocks
from feedflow.session import ensure_checkpoint_dir, ship_package

#: Text that is aligned at once, and text per block of partial counts.
STEP_BYTES, BLOCK_BYTES = 1 << 19, 32 << 20
#: In a group with more links than this, equal ids are counted before they are paired.
WIDE_GROUP = 1000


@dataclass(frozen=True)
class Vocabulary:
    """How a tokenizer splits texts, and the bytes of each of its tokens."""

    encode: Callable[[list[str]], list]
    tokens: pa.BinaryArray

    def lists(self, texts: list[str]) -> pa.ListArray:
        ids = self.encode(texts)
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate([np.asarray(x, np.int32) for x in ids]), pa.int32()))


def _shown_bytes() -> dict[str, int]:
    """Byte-level vocabularies show printable Latin-1 bytes as such and number the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in shown} | {chr(0x100 + n): b for n, b in enumerate(sorted({*range(256)} - {*shown}))}


@functools.cache
def byte_level(vocabulary_file: str) -> Vocabulary:
    """A byte-level BPE from its JSON file, once per process; a space goes before each text.

    Its merges must have ids in their order, as the encoder takes ids for ranks. Added tokens
    are left out: their strings are plain text.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        content = json.load(file)
    byte_of, vocabulary = _shown_bytes(), content["model"]["vocab"]
    added = {t["content"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{vocabulary_file}: ids don't follow the order of merges")
    tok = tiktoken.Encoding(vocabulary_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return Vocabulary(lambda texts: [tok.encode_to_numpy(" " + t, disallowed_special=()) for t in texts], pa.array(tokens, pa.binary()))


@functools.cache
def pieces(model_file: str) -> Vocabulary:
    """A piece model, once per process; it puts a space before each text by itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(len(model))]
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pa.array(tokens, pa.binary()))


@functools.cache
def _numbers(n: int) -> pa.StringArray:
    """All ids as text, followed by a comma, by a bar, and by a semicolon."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(n)])


class Side:
    """The tokens that one tokenizer makes of some documents, in order."""

    def __init__(self, vocabulary: Vocabulary, texts: list[str]):
        self.lists, self.vocabulary = vocabulary.lists(texts), vocabulary
        self._measure()

    def _measure(self) -> None:
        self.ids = pc.list_flatten(self.lists).to_numpy()
        self.docs = pc.list_parent_indices(self.lists).to_numpy()
        self.offsets = self.lists.offsets.to_numpy()
        self.ends = np.cumsum(pc.binary_length(self.vocabulary.tokens).to_numpy()[self.ids], dtype=np.int64)

    def spelled(self) -> list[bytes]:
        """The joined bytes of each document's tokens."""
        data = (self.vocabulary.tokens.take(pa.array(self.ids)).buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        at = np.concatenate([[0], self.ends])[self.offsets]
        return [data[a:b] for a, b in zip(at[:-1], at[1:])]

    def keep(self, docs: np.ndarray) -> None:
        """Leave only these documents their tokens."""
        sizes = np.diff(self.offsets) * docs
        self.lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(self.ids[docs[self.docs]]))
        self._measure()


def _cuts(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Where both have a token that ends at the same byte: how many tokens of each lie before the cut."""
    tables = [pa.table({"end": side.ends, name: np.arange(1, len(side.ends) + 1)}) for side, name in ((a, "a"), (b, "b"))]
    both = tables[0].join(tables[1], "end", join_type="inner", use_threads=False)
    return np.sort(both["a"].to_numpy()), np.sort(both["b"].to_numpy())


def _links(a: Side, b: Side, cuts: tuple[np.ndarray, np.ndarray], n_b: int) -> pa.Table:
    """``doc``, ``pair`` and ``uses``: how often each document links an A id with a B id (as ``a * n_b + b``)."""
    (first_a, size_a), (first_b, size_b) = ((c - np.diff(c, prepend=0), np.diff(c, prepend=0)) for c in cuts)
    wide = size_a * size_b > WIDE_GROUP
    group = np.repeat(np.arange(len(wide)), size_a)
    at = np.flatnonzero(~wide[group])
    times = size_b[group[at]]
    of_a = np.repeat(at, times)
    of_b = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - first_b[group[at]], times)
    parts = [(a.docs[of_a], a.ids[of_a].astype(np.int64) * n_b + b.ids[of_b], np.ones(len(of_a), np.int64))]
    for g in np.flatnonzero(wide):
        (ids_a, uses_a), (ids_b, uses_b) = (np.unique(s.ids[f : f + n], return_counts=True) for s, f, n in ((a, first_a[g], size_a[g]), (b, first_b[g], size_b[g])))
        pair = (ids_a.astype(np.int64)[:, None] * n_b + ids_b).ravel()
        parts.append((np.full(len(pair), a.docs[first_a[g]]), pair, np.outer(uses_a, uses_b).ravel()))
    doc, pair, uses = map(np.concatenate, zip(*parts))
    # One key of document and pair groups faster than two.
    bits = 40
    counted = pa.table({"key": (doc.astype(np.int64) << bits) | pair, "uses": uses}).group_by("key", use_threads=False).aggregate([("uses", "sum")]).sort_by("key")
    key = counted["key"].to_numpy()
    return pa.table({"doc": key >> bits, "pair": key & ((1 << bits) - 1), "uses": counted["uses_sum"]})


def _written(a: Side, b: Side, cuts: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """Each document's groups as text: ids of A, a bar, ids of B; semicolons between groups."""
    n = max(len(a.vocabulary.tokens), len(b.vocabulary.tokens))
    index = np.empty(len(a.ids) + len(b.ids), np.int64)
    sizes = [np.diff(c, prepend=0) for c in cuts]
    for side, cut, mark, before in ((a, cuts[0], 1, cuts[1] - sizes[1]), (b, cuts[1], 2, cuts[0])):
        marks = np.zeros(len(side.ids), np.int64)
        marks[cut - 1] = mark * n
        index[np.arange(len(side.ids)) + np.repeat(before, np.diff(cut, prepend=0))] = side.ids + marks
    text = _numbers(n).take(pa.array(index))
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, np.int32)[: len(text) + 1][a.offsets + b.offsets]
    data = data.to_pybytes() if data else b""
    return [data[i : j - 1] if j > i else b"" for i, j in zip(at[:-1], at[1:])]


def _aligned(texts: list[str | None], a: Vocabulary, b: Vocabulary) -> tuple[dict, pa.Table]:
    texts = [t or "" for t in texts]
    sides = Side(a, texts), Side(b, texts)
    wanted = [(" " + t).encode() if t else None for t in texts]
    same = np.array([x == y == z for x, y, z in zip(wanted, *(s.spelled() for s in sides))], bool)
    if not same.all():
        for side in sides:
            side.keep(same)
    cuts = _cuts(*sides)
    links = _links(*sides, cuts, len(b.tokens))
    ends = np.searchsorted(links["doc"].to_numpy(), np.arange(len(texts) + 1))
    n_groups = np.bincount(sides[0].docs[cuts[0] - 1], minlength=len(texts))
    n_links = np.bincount(links["doc"].to_numpy(), links["uses"].to_numpy(), minlength=len(texts)).astype(np.int64)
    counts = {"n_a": np.diff(sides[0].offsets).astype(np.int64), "n_b": np.diff(sides[1].offsets).astype(np.int64), "n_groups": n_groups, "n_links": n_links}
    lists = {name: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links[column].combine_chunks().cast(pa.int32())) for name, column in (("links", "pair"), ("uses", "uses"))}
    return counts | {"groups": pa.array(_written(*sides, cuts), pa.binary()).cast(pa.string())} | lists, links


_COUNTS = "n_a long, n_b long, n_groups long, n_links long"


def align(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens, groups and links of every document, for :func:`with_link_counts`.

    Columns: ``id_col``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups`` in text form
    (``a1,a2|b1;a3|b2``); ``links`` and ``uses``, each linked id pair and how often. A null or empty text,
    and one that either tokenizer doesn't spell exactly, has no tokens. One row per input row; repeated
    ids stay apart. Rows with ``pairs`` instead of a document hold the partial counts of a ``block``.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    columns = ["block", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "uses", "pairs", "pair_docs"]

    def run(batches):
        a, b = byte_level(byte_level_file), pieces(piece_file)
        block, size, counts = TaskContext.get().partitionId() << 32, 0, []

        def partial():
            merged = pa.concat_tables(counts).group_by("pair", use_threads=False).aggregate([("n", "sum")])
            counts[:] = [pa.table({"pair": merged["pair"], "n": merged["n_sum"]})]
            return counts[0]

        def total():
            found = partial()
            lists = [pa.array([found[c].to_numpy()], pa.list_(pa.int64())) for c in ("pair", "n")]
            return pa.RecordBatch.from_arrays([pa.array([block]), pa.nulls(1, id_type), *empty, *lists], columns)

        id_type, empty = None, [pa.nulls(1, t) for t in (*[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int32())] * 2)]
        for batch in batches:
            id_type = batch["id"].type
            for part in blocks(batch["text"], size=STEP_BYTES):
                rows = batch.slice(part.first, part.n_docs)
                aligned, links = _aligned(rows["text"].to_pylist(), a, b)
                counts.append(links.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"]))
                none = pa.nulls(part.n_docs, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([block] * part.n_docs, pa.int64()), rows["id"], *(pa.array(v) if isinstance(v, np.ndarray) else v for v in aligned.values()), none, none], columns)
                size += len(part.data)
                if len(counts) == 16:
                    partial()
                if size > BLOCK_BYTES:
                    yield total()
                    block, size, counts = block + 1, 0, []
        if counts:
            yield total()

    return docs.mapInArrow(run, f"block long, id {kind}, {_COUNTS}, groups string, links array<int>, uses array<int>, pairs array<long>, pair_docs array<long>").withColumnRenamed("id", id_col)


def with_link_counts(aligned: DataFrame, piece_file: str) -> DataFrame:
    """The documents of :func:`align` with ``n_best`` and ``count_sum`` over their links.

    The count of an id pair is the number of documents in which it is linked. ``count_sum`` adds the counts
    of a document's links; ``n_best`` says how many of them have the highest count that their A id has
    anywhere. Columns added to those of ``align`` stay.
    """
    spark = aligned.sparkSession
    written = f"{ensure_checkpoint_dir(spark)}/aligned-{uuid.uuid4()}"
    aligned.write.parquet(written)
    aligned = spark.read.parquet(written)
    n_b = len(pieces(piece_file).tokens)

    partial = aligned.where("pairs IS NOT NULL").select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pair_docs").alias("n"))))
    counts = partial.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.floor(F.col("pair") / n_b))
    best = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = partial.select(F.col("block").alias("of_block"), "pair").join(judged, "pair").select("of_block", "pair", "count", "best")

    docs = aligned.where("pairs IS NULL").drop("pairs", "pair_docs")
    kept = [c for c in docs.columns if c not in ("block", "links", "uses")]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)

    def look_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("pair")
        links = rows["links"].combine_chunks()
        at = np.searchsorted(found["pair"].to_numpy(), pc.list_flatten(links).to_numpy())
        uses = pc.list_flatten(rows["uses"].combine_chunks()).to_numpy()
        of = pc.list_parent_indices(links).to_numpy()
        best, count = (np.bincount(of, uses * values.to_numpy()[at], minlength=len(rows)).astype(np.int64) for values in (found["best"].cast(pa.int64()), found["count"]))
        return rows.select(kept).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(count))

    return docs.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(look_up, f"{schema}, n_best long, count_sum long")
