"""Near-duplicate documents by DartMinHash over word shingles.

A text is a weighted set: its shingles of five words, each weighing as often as it occurs.
Darts are thrown at the plane of weight and time over every shingle; where they land depends
on the shingle alone, so equal shingles get equal darts. A dart hits if its weight is below
the shingle's. The earliest hit in each coordinate of a signature is kept. Two texts agree in a
coordinate with the probability of their weighted Jaccard similarity, and the number of darts
hardly depends on the length of the text.

Signatures meet in bands: texts that agree in all coordinates of one band are compared by their
whole signatures. Groups are the connected components of the links found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.operators.components import components
from feedflow.llm.textbatch import Block, Runs, blocks, free_name, scramble
from feedflow.session import ensure_checkpoint_dir, ship_package

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
COORDINATES = 512
BANDS, BAND_ROWS = 40, 8
#: Signatures estimate a similarity of 0.8 with a standard error of 0.018. Pairs count from 1.5 times
#: that below the limit, so that few at the limit are lost.
TOLERANCE = 0.027
#: So many darts hit on average; then about one text in eight misses one coordinate.
DARTS = COORDINATES * (np.log(COORDINATES) + 2)
#: Texts whose darts are held at a time.
SIGNED_TEXTS = 256
#: Members of a bucket that are compared with each other, or with as many others, in one task.
BUCKET_MEMBERS = 4096


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, fingerprint and number of each distinct shingle; and a fingerprint of each word sequence.

    A text of fewer than five words is one shingle as a whole; one without words has none.
    """
    words = block.words()
    at, prints = words.windows(SHINGLE_WORDS)
    whole = Runs(words.codes).of(words.offsets[:-1], words.offsets[1:])
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    docs, prints = np.concatenate([words.docs[at], short]), np.concatenate([prints, whole[short]])
    order = np.lexsort((prints, docs))
    docs, prints = docs[order], prints[order]
    first = np.ones(len(docs), bool)
    first[1:] = (docs[1:] != docs[:-1]) | (prints[1:] != prints[:-1])
    at = np.flatnonzero(first)
    return docs[at], prints[at], np.diff(np.append(at, len(docs))), np.where(words.counts > 0, whole, 0)


def signatures(docs: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_docs: int) -> np.ndarray:
    """One row of COORDINATES dart numbers per document; 0 where no dart has hit."""
    total = np.bincount(docs, weights, minlength=n_docs)
    until = DARTS / np.maximum(total, 1e-300)
    hits = []
    # The weight axis is cut into strips of doubling width: [0, 1), [1, 3), [3, 7) and so on.
    for strip in range(int(np.log2(weights.max(initial=0) + 1)) + 1 if len(weights) else 0):
        floor, width = 2.0**strip - 1, 2.0**strip
        alive = np.flatnonzero(weights > floor)
        doc, weight = docs[alive], weights[alive]
        dart = scramble(elements[alive] + np.uint64(0x632BE59BD9B4E019 * (strip + 1) % 2**64))
        time = np.zeros(len(alive))
        while len(dart):
            # Waiting times are exponential, so the darts of a strip form a Poisson process.
            dart = scramble(dart + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
            go_on = time < until[doc]
            doc, weight, dart, time = doc[go_on], weight[go_on], dart[go_on], time[go_on]
            place = scramble(dart)
            hit = floor + width * (place >> np.uint64(40)).astype(np.float64) * 2.0**-24 < weight
            hits.append((doc[hit] * COORDINATES + (place[hit] & np.uint64(COORDINATES - 1)).astype(np.int64), time[hit], dart[hit]))
    out = np.zeros(n_docs * COORDINATES, np.uint64)
    if hits:
        slot, time, dart = map(np.concatenate, zip(*hits))
        order = np.argsort(-time)  # the earliest is written last
        out[slot[order]] = dart[order]
    return out.reshape(n_docs, COORDINATES)


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``words`` (fingerprint of the word sequence), ``signature`` (a byte a coordinate) and ``bands``."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        for batch in (b.slice(i, SIGNED_TEXTS) for b in batches for i in range(0, b.num_rows, SIGNED_TEXTS)):
            ids = batch["id"]
            for block in blocks(batch["text"]):
                of, elements, weights, whole = shingles(block)
                full = signatures(of, elements, weights.astype(np.float64), block.n_docs)
                bands = Runs(full.reshape(-1)).windows(BAND_ROWS)[::BAND_ROWS].reshape(block.n_docs, -1)[:, :BANDS]
                bands = scramble(bands + np.arange(BANDS, dtype=np.uint64))
                small = (scramble(full) >> np.uint64(32)).astype(np.uint8)  # the lowest bits only name the coordinate
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(block.first, block.n_docs),
                        pa.array(whole.view(np.int64), mask=whole == 0),
                        pa.array([row.tobytes() for row in small], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(block.n_docs + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1).view(np.int64))),
                    ],
                    ["id", "words", "signature", "bands"],
                )

    return docs.mapInArrow(run, "id long, words long, signature binary, bands array<long>")


def _agreeing(least: float) -> float:
    """Coordinates in which texts of ``least`` similarity agree.

    Signatures keep one byte a coordinate, so one in 256 agrees by chance.
    """
    least -= TOLERANCE
    return COORDINATES * (least + (1 - least) / 256)


def link_similar(signature: np.ndarray, least: float) -> np.ndarray:
    """Component of each row, named by its first row; rows are linked from ``least`` similarity on."""
    agree = _agreeing(least)
    label, left = np.full(len(signature), -1), np.arange(len(signature))
    while len(left):
        root, left = left[0], left[1:]
        label[root], frontier = root, np.array([root])
        while len(frontier) and len(left):
            next_, frontier = frontier[:16], frontier[16:]
            near = np.zeros(len(left), bool)
            for row in next_:
                near |= (signature[left] == signature[row]).sum(1) >= agree
            label[left[near]] = root
            frontier, left = np.concatenate([frontier, left[near]]), left[~near]
    return label


def link_groups(one: np.ndarray, other: np.ndarray, of_one: np.ndarray, of_other: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar rows of ``one`` and ``other`` whose groups differ, as far as they join groups not yet joined."""
    agree, of_one, of_other = _agreeing(least), of_one.copy(), of_other.copy()
    rows, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row in range(len(one)):
        apart = np.flatnonzero(of_other != of_one[row])
        near = apart[(other[apart] == one[row]).sum(1) >= agree]
        if len(near):
            joined, at = np.unique(of_other[near], return_index=True)
            rows.append(np.full(len(at), row))
            others.append(near[at])
            of_other[np.isin(of_other, joined)] = of_one[row]
            of_one[np.isin(of_one, joined)] = of_one[row]
    return np.concatenate(rows), np.concatenate(others)


def _links_across(large: DataFrame, links: DataFrame, least: float) -> DataFrame:
    """Links between members of large buckets that ``links`` leave in different groups.

    Every member meets every other one outside its group. Each two parts of a bucket are a task of
    their own, so a task's work doesn't grow with the bucket.
    """
    grouped = large.join(components(links), F.col("id") == F.col("node"), "left").select("band", "id", "signature", F.coalesce("component", "id").alias("root"))
    sizes = grouped.groupBy("band", "root").agg(F.count("*").alias("n")).checkpoint()
    unsettled = sizes.groupBy("band").agg(F.sum(F.when(F.col("n") <= BUCKET_MEMBERS, F.col("n"))).alias("n_rest"), F.count("*").alias("groups")).where("groups > 1")
    # Large groups have parts to themselves, which needn't meet each other.
    alone = sizes.where(F.col("n") > BUCKET_MEMBERS).select("band", "root", F.col("n").alias("n_alone"), F.col("root").alias("alone"))
    part = F.xxhash64("alone", F.pmod(F.xxhash64("id", "band"), F.ceil(F.coalesce("n_alone", "n_rest") / BUCKET_MEMBERS)))
    parts = (
        grouped.join(F.broadcast(unsettled), "band")
        .join(F.broadcast(alone), ["band", "root"], "left")
        .groupBy("band", part.alias("part"))
        .agg(*(F.collect_list(c).alias(c) for c in ("id", "root", "signature")), F.min("root").alias("low"), F.max("root").alias("high"))
        .checkpoint()
    )
    others = parts.groupBy("band").agg(F.collect_list(F.struct("part", "low", "high")).alias("others"))
    pairs = (
        parts.join(F.broadcast(others), "band")
        .withColumn("other", F.explode("others"))
        .where("least(low, other.low) < greatest(high, other.high)")
        .select("band", F.least("part", "other.part").alias("one"), F.greatest("part", "other.part").alias("two"), "id", "root", "signature")
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, roots = ([np.array(x, np.int64) for x in group[c].to_pylist()] for c in ("id", "root"))
        signature = [np.frombuffer(b"".join(x), np.uint8).reshape(-1, COORDINATES) for x in group["signature"].to_pylist()]
        # A part that meets itself comes once.
        a, b = link_groups(signature[0], signature[-1], roots[0], roots[-1], least)
        return pa.table({"a": ids[0][a], "b": ids[-1][b]})

    return pairs.groupBy("band", "one", "two").applyInArrow(compare, "a long, b long").checkpoint()


def _links(texts: DataFrame, least: float) -> DataFrame:
    """Links between the distinct texts that meet in a band and are similar."""
    bands = texts.select("id", F.explode("bands").alias("band"))
    # Bands in which the same texts meet need to be looked at once only.
    met = (
        bands.groupBy("band")
        .agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"), F.sum(F.shiftright(F.xxhash64("id"), 16)).alias("members"))
        .where("n > 1")
        .groupBy("n", "low", "high", "members")
        .agg(F.min("band").alias("band"))
        .select("band", "n")
    )
    members = bands.join(met, "band").join(texts.select("id", "signature"), "id").checkpoint()

    def compare(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        order = np.argsort(ids)
        signature = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(-1, COORDINATES)[order]
        return pa.table({"band": group["band"], "a": ids[order], "b": ids[order][link_similar(signature, least)]})

    parts = members.withColumn("part", F.pmod(F.xxhash64("id", "band"), F.ceil(F.col("n") / BUCKET_MEMBERS)))
    links = parts.groupBy("band", "part").applyInArrow(compare, "band long, a long, b long").select("a", "b").checkpoint()
    large = members.where(F.col("n") > BUCKET_MEMBERS)
    return links if large.isEmpty() else links.unionAll(_links_across(large, links, least))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = MIN_SIMILARITY) -> DataFrame:
    """``id_col`` and ``group_id`` of every document: the least id among its near duplicates, itself included.

    Ids must be integers. One row per input row; rows that share an id belong together. Texts
    without words are no duplicates of anything. A null id has a null group and joins no other.
    Texts are told apart by their words, so white space makes no difference. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    every = sketches(docs, id_col, text_col).checkpoint()
    known = every.where("id IS NOT NULL AND words IS NOT NULL")
    texts = known.groupBy("words").agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    copies = known.select("words", "id").join(texts.select("words", F.col("id").alias("first")), "words")
    # Several texts under one id would otherwise share a node without being linked through it.
    links = _links(texts, least).unionAll(copies.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = components(links)
    return (
        every.select("id")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.coalesce("component", "id").alias("group_id"))
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their near duplicates: the one with the least id of each group stays, unchanged.

    Of rows with one id and one text, one stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    other, twice = free_name("other", docs), free_name("several", docs)
    others = groups.where(F.col(id_col) != F.col("group_id")).select(F.col(id_col).alias(other)).distinct()
    kept = docs.join(others, F.col(id_col) == F.col(other), "left_anti")
    several = groups.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias(twice)).agg(F.count("*").alias(free_name("n", docs))).where(F.col(free_name("n", docs)) > 1).select(twice).checkpoint()
    if several.isEmpty():
        return kept
    shared = F.col(id_col) == F.col(twice)
    return kept.join(several, shared, "left_anti").unionByName(kept.join(several, shared, "left_semi").dropDuplicates([id_col, text_col]))
