"""Exact nearest vectors by distributed histogram selection.

Queries and candidates are dealt out in blocks, and each pair of blocks is scored by one matrix
product. No score is kept. Instead every pass counts the scores of each query in the bins of a
histogram and looks up the bin that holds its k-th highest score; the next pass divides that bin
further, until bins are one wide and the k-th score is known exactly. A last pass lets only scores
from there on through, and ties at the limit go to the smaller ids.

Components are scaled and rounded down to whole numbers, so scores are exact and don't depend on the
order of summation.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.session import ensure_checkpoint_dir, ship_package

#: Rows of a block. Each candidate is sent once per block of queries, so these are large.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 2048
#: Components of a block at most, so that blocks of long vectors have fewer rows.
BLOCK_COMPONENTS = 2**19
#: Queries scored at once; their scores take 8 bytes times the candidates of a block.
SCORED_AT_ONCE = 256
#: Candidate blocks that meet one copy of a query block.
BLOCKS_PER_COPY = 8
BINS = 1024
#: Groups of a block's candidates whose highest scores tell which others can't be among the best.
GROUPS = 64


def whole_components(vector: str | Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null if one is missing or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros."""
    ends = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    sizes = np.diff(ends)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)] = vectors.flatten().to_numpy()
    return out


def _block_rows(most: int, width: int) -> int:
    return max(1, min(most, BLOCK_COMPONENTS // width))


def _blocks(width: int, rows: int):
    """Pack rows of ``id`` and ``vector`` into one row per block of candidates, by id, components as 32-bit numbers."""

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows).sort_by("id")
                ids = part["id"].to_numpy()
                packed = _matrix(part["vector"], width).astype(np.int32).tobytes()
                yield pa.RecordBatch.from_pydict({"ids": pa.array([ids], pa.list_(pa.int64())), "vectors": pa.array([packed], pa.binary())})

    return run


def _scores(batches, width: int):
    """For each pair of blocks, some queries at a time: these with their limits, candidate ids, and scores (-inf for a query's own row)."""
    for batch in batches:
        for k in range(batch.num_rows):
            ids = batch["ids"][k].values.to_numpy()
            candidates = np.frombuffer(batch["vectors"][k].as_buffer(), np.int32).reshape(-1, width).T.astype(np.float64)
            block = batch["queries"][k].values
            for i in range(0, len(block), SCORED_AT_ONCE):
                queries = pa.concat_arrays([block.slice(i, SCORED_AT_ONCE)])
                own = queries.field("id").to_numpy()
                scores = _matrix(queries.field("vector"), width) @ candidates
                scores[own[:, None] == ids] = -np.inf
                yield own, queries.field("low").to_numpy(), queries.field("missing").to_numpy(), ids, scores


def _at_least(scores: np.ndarray, k: int) -> np.ndarray:
    """Per query a score that ``k`` of the block reach: the k-th highest of the maxima of ``GROUPS`` groups of candidates."""
    size = scores.shape[1] // GROUPS
    if size == 0 or k > GROUPS:
        return np.full(len(scores), -np.inf)
    highest = scores[:, : size * GROUPS].reshape(-1, size, GROUPS).max(1)
    return np.partition(highest, -k, 1)[:, -k]


def _count(bin_width: int, width: int, k: int):
    """Scores of each query by bin. Those below the k best of a block can't be the k-th of all and are left out."""

    def run(batches):
        for own, low, _, _, scores in _scores(batches, width):
            row, at = np.nonzero(scores >= np.maximum(low, _at_least(scores, k))[:, None])
            bins = (scores[row, at] - low[row]) // bin_width
            valid = (bins >= 0) & (bins < BINS)
            cell, n = np.unique(row[valid] * BINS + bins[valid].astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"id": own[cell // BINS], "bin": (cell % BINS).astype(np.int32), "n": n})

    return run


def _select(width: int):
    """Scores above each query's limit, and of those that equal it as many as are missing, by id."""

    def run(batches):
        for own, low, missing, ids, scores in _scores(batches, width):
            row, at = np.nonzero(scores >= low[:, None])
            score = scores[row, at]
            equal = score == low[row]
            ties = np.cumsum(equal)
            before = np.concatenate([[0], ties])[np.searchsorted(row, row)]
            kept = ~equal | (ties - before <= missing[row])
            yield pa.RecordBatch.from_pydict({"query_id": own[row[kept]], "vec_id": ids[at[kept]], "score": score[kept].astype(np.int64)})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` candidates with the highest inner products.

    Every row of ``vectors`` is a candidate for every query, but for those with the query's own id. Ties
    go to the smaller id. With fewer than ``k`` candidates a query gets all. Rows without an id, and
    vectors that are null or hold null or non-finite components, take no part; nor do vectors with
    components so large that scores would not fit 53 bits. A shorter vector counts as filled up with
    zeros. Rows that repeat an id all count as candidates; as a query, the least of their vectors
    stands for them. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)

    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).cast("long").alias("id"), whole_components(vector_col, scale).alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")

    candidates = clean(vectors)
    size = F.array_max(F.transform("vector", F.abs))
    width = int(candidates.agg(F.max(F.size("vector"))).first()[0] or 0) or 1
    fits = F.coalesce(size, F.lit(0.0)) <= math.isqrt(2**52 // width)
    candidates = candidates.where(fits)
    n, largest = candidates.agg(F.count("*"), F.max(size)).first()
    query_rows, candidate_rows = _block_rows(QUERY_BLOCK, width), _block_rows(CANDIDATE_BLOCK, width)
    packed = candidates.mapInArrow(_blocks(width, candidate_rows), "ids array<long>, vectors binary").checkpoint()

    asked = clean(queries).where(fits).groupBy("id").agg(F.min("vector").alias("vector"))
    n_queries, longest = asked.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.abs(x)))).first()
    query_blocks, copies = n_queries // query_rows + 1, n // (candidate_rows * BLOCKS_PER_COPY) + 1
    cells = packed.withColumn("copy", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(copies))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def paired(limits: DataFrame) -> DataFrame:
        """Each block of candidates beside each block of queries with their limits so far."""
        blocks = limits.groupBy(F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("block")).agg(F.collect_list(F.struct("id", "vector", "low", "missing")).alias("queries"))
        # All copies together are many times the size of the queries, too much for a broadcast.
        copied = blocks.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))).hint("merge")
        return cells.join(copied, ["block", "copy"]).select("ids", "vectors", "queries")

    # No score lies outside [-bound, bound].
    bound = int((longest or 0) * (largest or 0))
    limits = asked.select("id", "vector", F.lit(float(-bound)).alias("low"), F.lit(k).cast("long").alias("missing"))
    bin_width = BINS ** max(0, math.ceil(math.log(2 * bound + 2, BINS)) - 1)
    while True:
        counts = paired(limits).mapInArrow(_count(bin_width, width, k), "id long, bin int, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        from_top = Window.partitionBy("id").orderBy(F.desc("bin"))
        # The bin of the k-th score is the first from the top that completes k, or the last one there is.
        found = (
            counts.withColumn("above", F.sum("n").over(from_top) - F.col("n"))
            .join(limits.select("id", "missing"), "id")
            .where("above < missing")
            .groupBy("id")
            .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
        )
        limits = (
            limits.join(found, "id")
            .select("id", "vector", (F.col("low") + F.col("bin") * F.lit(float(bin_width))).alias("low"), (F.col("missing") - F.col("above")).alias("missing"))
            .checkpoint()
        )
        if bin_width == 1:
            break
        bin_width //= BINS
    best = paired(limits).mapInArrow(_select(width), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
