"""Find every stretch of text that also stands earlier in the corpus, whatever the corpus size.

A stretch is ``window`` units long, units being words or bytes. Sorting all suffixes of a corpus
would move many times its size, so they are sorted by growing depth, and what is already told
apart takes no further part:

1. Every window has an anchor: of the runs of ``lead`` units inside it, the one with the least
   fingerprint. Equal windows have equal anchors at equal places. Anchors are few, and only they
   are sorted in the first pass. An anchor found once ends there, with all its windows.
2. In the second pass all windows of one repeated anchor are compared as a whole, by the text they
   span. All but the first of equal ones are settled with all their windows. Stretches of words skip
   this pass: they have too few windows for it to pay.
3. In the third pass the windows that are left are sorted by all their units: the first of each
   whole, and those at the edges of repeated text. All but the first of equal windows are reported.

A text that equals an earlier one is settled as a whole beforehand.

Each pass deals fingerprints out to buckets whose number grows with the corpus. Before that, a
task settles what repeats among its own documents and sends on only the first place of each, so
a stretch that half of all documents share still makes few rows in its bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.textbatch import Block, Runs, blocks, scramble
from feedflow.session import ship_package

#: Text per bucket; a bucket's fingerprints take about as much memory.
BUCKET_BYTES = 8 << 20
#: Bytes kept of a window's fingerprint, and of an anchor's. Anchors that are taken for equal by
#: mistake only bring a few more windows into the second pass.
WINDOW_PRINT_BYTES, ANCHOR_PRINT_BYTES = 7, 4
#: Fingerprints that a task settles among its own documents at a time. This bounds its memory,
#: at about 150 bytes each, however many rows come in a batch.
SETTLED_AT_ONCE = 1 << 20
_POSITION = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Stretch:
    """What counts as repeated: ``window`` units in a row, by words or by bytes.

    ``within`` says whether an earlier place in the same document counts too.
    """

    window: int
    lead: int
    words: bool
    within: bool

    def units(self, block: Block) -> tuple[Runs, np.ndarray]:
        """Fingerprints of runs of units, and where each document's units begin."""
        if not self.words:
            return block.bytes, block.offsets
        words = block.words()
        return Runs(words.codes), words.offsets

    def anchors(self, runs: Runs, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start of each window that lies in one document, its anchor's place, and all lead fingerprints."""
        leads = runs.windows(self.lead)
        n, span = len(leads), self.window - self.lead + 1
        if n < span:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), leads
        least, width = (leads & ~_POSITION) | np.arange(n, dtype=np.uint64), 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = span - width
        least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
        inside = np.zeros(len(least) + 1, np.int32)
        begins = offsets[:-1][np.diff(offsets) >= self.window]
        np.add.at(inside, begins, 1)
        np.add.at(inside, np.minimum(offsets[1:][np.diff(offsets) >= self.window] - self.window + 1, len(least)), -1)
        starts = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
        return starts, (least[starts] & _POSITION).astype(np.int64), leads


def _in_order(prints: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by fingerprint, document and start; and where the first of each entry's equals stands in it."""
    order = np.lexsort((starts, docs, prints))
    fresh = np.ones(len(order), bool)
    fresh[1:] = prints[order][1:] != prints[order][:-1]
    return order, np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))


def _earlier(docs: np.ndarray, starts: np.ndarray, first: np.ndarray, within: bool) -> np.ndarray:
    """Of ordered entries, those behind the first of their equals: in a later document, or later in the same."""
    later = docs != docs[first]
    return later | (starts != starts[first]) if within else later


def _with_first(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All entries that have an equal among those found, the first of them too."""
    repeated = np.zeros(len(found), bool)
    repeated[first[found]] = True
    return repeated[first]


def _by_document(docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One row per document, with its runs of consecutive starts as pairs of first start and length."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    fresh = np.ones(len(docs), bool)
    fresh[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1)
    at = np.flatnonzero(fresh)
    pairs = np.column_stack([starts[at], starts[np.append(at[1:], len(docs)) - 1] - starts[at] + 1]) if len(at) else np.zeros((0, 2))
    heads = np.flatnonzero(np.diff(docs[at], prepend=docs[0] - 1)) if len(at) else at
    ends = pa.array(np.append(heads, len(at)) * 2, pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(docs[at][heads], pa.int64()), pa.ListArray.from_arrays(ends, pa.array(pairs.reshape(-1).astype(np.int64)))], ["doc", "runs"])


def starts_of(runs: list[int] | np.ndarray | None, base: int = 0) -> np.ndarray:
    """The ascending starts, counted from ``base`` on, that pairs of first start and length stand for."""
    pairs = np.asarray(runs if runs is not None else [], np.int64).reshape(-1, 2)
    total = pairs[:, 1].sum()
    before = np.cumsum(pairs[:, 1]) - pairs[:, 1]
    starts = np.unique(np.arange(total) + np.repeat(pairs[:, 0] - before, pairs[:, 1])) - base
    return starts[starts >= 0]


def _marked(places: pa.Array, block: Block, offsets: np.ndarray, bases: np.ndarray) -> np.ndarray:
    """Which units of a block its documents' ``places`` (runs, or null) name."""
    marked = np.zeros(offsets[-1] + 1, bool)
    for k in range(block.n_docs):
        known = starts_of(places[block.first + k].values if places[block.first + k].is_valid else None, bases[block.first + k])
        marked[offsets[k] + known[known < offsets[k + 1] - offsets[k]]] = True
    return marked


_DEALT = "bucket int, settled boolean, prints binary, places binary"


def _deal(prints: np.ndarray, docs: np.ndarray, starts: np.ndarray, settled: bool, buckets: int, size: int = WINDOW_PRINT_BYTES) -> pa.RecordBatch:
    """Pack entries into one row per bucket: by fingerprint, or by document once they are settled."""
    key = docs.astype(np.uint64) if settled else prints ^ np.uint64(0xA5A5A5A5)
    bucket = (scramble(key) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((starts, docs, bucket))
    bucket = bucket[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = [slice(a, b) for a, b in zip(edges, [*edges[1:], len(order)])]
    prints, docs, starts = b"" if settled else prints[order], docs[order], starts[order]
    columns = [
        pa.array(bucket[edges], pa.int32()),
        pa.array([settled] * len(edges), pa.bool_()),
        pa.array([b"" if settled else _planes(prints[p], size) for p in parts], pa.binary()),
        pa.array([_pack_places(docs[p], starts[p]) for p in parts], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "settled", "prints", "places"])


def _planes(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of 64-bit values, byte by byte, so that leading zeros compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), 8)[:, :size].T).tobytes()


def _from_planes(planes: bytes | pa.Buffer, size: int) -> np.ndarray:
    planes = np.frombuffer(planes, np.uint8).reshape(size, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :size] = planes.T
    return values.view(np.uint64).reshape(-1)


def _pack_places(docs: np.ndarray, starts: np.ndarray) -> bytes:
    """Documents and starts, in order, as steps (modulo their size): their count, then compressed planes."""
    steps = np.concatenate([np.diff(v.astype(np.int64), prepend=np.int64(0)) for v in (docs, starts)])
    return len(steps).to_bytes(4, "little") + pa.compress(_planes(steps, 8), "zstd", asbytes=True)


def _places(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and starts of all rows."""
    parts = [np.zeros((2, 0), np.int64)]
    for packed in column.to_pylist():
        planes = pa.decompress(packed[4:], 8 * int.from_bytes(packed[:4], "little"), "zstd")
        parts.append(np.cumsum(_from_planes(planes, 8).view(np.int64).reshape(2, -1), axis=1))
    docs, starts = np.concatenate(parts, axis=1)
    return docs, starts


def _prints(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(_from_planes(p, size) for p in column.to_pylist())])


def _settle(entries: list[tuple[np.ndarray, np.ndarray, np.ndarray]], known: list[tuple[np.ndarray, np.ndarray]], stretch: Stretch, both: bool, buckets: int):
    """Split the entries of a task's documents into settled places and the ones to ask other tasks about.

    With ``both``, repeated entries are wanted, the first of them too; else only later ones.
    Places in ``known`` are settled already. Both lists are emptied.
    """
    if known:
        docs, starts = map(np.concatenate, zip(*known))
        known.clear()
        if len(docs):
            yield _deal(np.zeros(0, np.uint64), docs, starts, True, buckets)
    prints, docs, starts = map(np.concatenate, zip(*entries))
    entries.clear()
    if not len(prints):
        return
    order, first = _in_order(prints, docs, starts)
    prints, docs, starts = prints[order], docs[order], starts[order]
    later = _earlier(docs, starts, first, stretch.within)
    settled = _with_first(later, first) if both else later
    if settled.any():
        yield _deal(prints[settled], docs[settled], starts[settled], True, buckets)
    yield _deal(prints[~later], docs[~later], starts[~later], False, buckets, ANCHOR_PRINT_BYTES if both else WINDOW_PRINT_BYTES)


def _compare(dealt: DataFrame, stretch: Stretch, both: bool, buckets: int) -> DataFrame:
    """Runs of places by document (``doc``, ``runs``) whose fingerprint repeats, or has an earlier equal."""

    def judge(group: pa.Table) -> pa.Table:
        settled = group.filter(group["settled"])
        group = group.filter(pc.invert(group["settled"]))
        prints = _prints(group["prints"], ANCHOR_PRINT_BYTES if both else WINDOW_PRINT_BYTES)
        docs, starts = _places(group["places"])
        order, first = _in_order(prints, docs, starts)
        docs, starts = docs[order], starts[order]
        found = _earlier(docs, starts, first, stretch.within)
        found = _with_first(found, first) if both else found
        return pa.concat_tables([settled, pa.Table.from_batches([_deal(prints[:0], docs[found], starts[found], True, buckets)])])

    def gather(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_by_document(*_places(group["places"]))])

    # Entries are packed by bucket on both ways, so rows don't multiply with documents times buckets.
    return dealt.groupBy("bucket").applyInArrow(judge, _DEALT).groupBy("bucket").applyInArrow(gather, "doc long, runs array<long>")


def later_copies(texts: DataFrame) -> DataFrame:
    """``doc`` and ``copied``, the hashes of its texts that equal one with a smaller id."""
    hashed = texts.where("doc IS NOT NULL").select("doc", F.md5("text").alias("hash"))
    first = hashed.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return hashed.join(first, "hash").where("doc > first").groupBy("doc").agg(F.collect_set("hash").alias("copied"))


def text_bases(texts: DataFrame) -> DataFrame:
    """``doc`` and ``bases`` by hash, for ids with several texts: where each text but the first begins.

    The texts of an id are laid end to end, by hash, so that a place tells which of them it is in.
    """
    hashed = texts.where("doc IS NOT NULL AND text IS NOT NULL").select("doc", F.md5("text").alias("hash"), F.octet_length("text").cast("long").alias("size")).distinct()
    before = Window.partitionBy("doc").orderBy("hash").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("base", F.sum("size").over(before)).where("base > 0").groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("hash", "base"))).alias("bases"))


def with_repeats(docs: DataFrame, stretch: Stretch, id_col: str, text_col: str) -> DataFrame:
    """``doc`` (the id), ``text``, ``copy``, ``base``, and ``runs``: pairs of first start and length of windows that stand earlier.

    ``copy`` is true for a text that equals an earlier one; then all its windows do, and ``runs`` is
    null. Documents are ordered by their integer id. A document without an id takes no part. Rows
    with one id are the same document: equal ones count once, different texts follow each other.
    ``runs`` are those of the whole document, in which the row's text begins at ``base``.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    buckets = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES) + 1

    def entries(batches, step: str):
        both = step == "anchors"
        found, settled, waiting = [], [], 0
        for batch in batches:
            batch = batch.filter(pc.and_(pc.is_valid(batch["doc"]), pc.is_null(batch["copy"])))
            batch = batch if both else batch.filter(pc.is_valid(batch["anchors"]))
            ids, bases = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc", "base"))
            for block in blocks(batch["text"]):
                runs, offsets = stretch.units(block)
                starts, places, leads = stretch.anchors(runs, offsets)

                def located(at: np.ndarray, offsets=offsets, first=block.first) -> tuple[np.ndarray, np.ndarray]:
                    """Document and place in it."""
                    of = np.searchsorted(offsets, at, "right") - 1
                    return ids[first + of].astype(np.int64), at - offsets[of] + bases[first + of]

                if both:
                    starts = np.unique(places)
                    prints = leads[starts]
                else:
                    near = _marked(batch["anchors"], block, offsets, bases)[places]
                    starts, places = starts[near], places[near]
                    if step == "wholes":
                        # Windows of one anchor follow each other, so their text is one run too.
                        heads = np.flatnonzero(np.diff(places, prepend=-1))
                        first, last = starts[heads], starts[np.append(heads[1:], len(starts)) - 1] if len(heads) else starts
                        starts, prints = places[heads], runs.of(first, last + stretch.window)
                    else:
                        whole = _marked(batch["wholes"], block, offsets, bases)[places]
                        settled.append(located(starts[whole]))
                        waiting += int(whole.sum())
                        starts = starts[~whole]
                        prints = runs.of(starts, starts + stretch.window)
                found.append((prints, *located(starts)))
                waiting += len(prints)
                if waiting >= SETTLED_AT_ONCE:
                    yield from _settle(found, settled, stretch, both, buckets)
                    waiting = 0
        if waiting:
            yield from _settle(found, settled, stretch, both, buckets)

    # All three joins start from the same shuffle of the texts.
    marked = (
        texts.join(later_copies(texts).join(text_bases(texts), "doc", "full"), "doc", "left")
        .withColumns({"copy": F.when(F.array_contains("copied", F.md5("text")), True), "base": F.coalesce(F.col("bases")[F.md5("text")], F.lit(0).cast("long"))})
        .drop("copied", "bases")
    )
    anchors = _compare(marked.mapInArrow(lambda batches: entries(batches, "anchors"), _DEALT), stretch, True, buckets)
    near = marked.join(anchors.withColumnRenamed("runs", "anchors"), "doc", "left")
    if stretch.words:
        left = near.withColumn("wholes", F.lit(None).cast("array<long>"))
    else:
        wholes = _compare(near.mapInArrow(lambda batches: entries(batches, "wholes"), _DEALT), stretch, False, buckets)
        left = near.join(wholes.withColumnRenamed("runs", "wholes"), "doc", "left")
    windows = _compare(left.mapInArrow(lambda batches: entries(batches, "windows"), _DEALT), stretch, False, buckets)
    return marked.join(windows, "doc", "left")
