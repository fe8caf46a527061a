"""Dense, repeatable surrogate keys without a single-partition sort.

A global ``row_number()`` moves every row into one task. Instead, rows are cut
into buckets of at most ``bucket_lines`` consecutive line numbers of one file
(so no bucket grows with the data, however big one file is). Each bucket is
counted with a map-side-combined aggregate, the small table of bucket counts
gets a running sum (its offset), and rows are numbered inside their bucket.
A row's rank is its bucket offset plus its number inside the bucket; it does
not depend on partitioning, file order on disk or how the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.session import ensure_checkpoint_dir

DEFAULT_BUCKET_LINES = 100_000


def dense_ranks(
    df: DataFrame,
    group_col: str,
    seq_col: str,
    tie_cols: tuple[str, ...] = (),
    counters: dict[str, Column] | None = None,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
) -> DataFrame:
    """Add one 1-based dense rank column per counter, in (group, seq, ties) order.

    ``counters`` maps an output column to a boolean condition: the column
    numbers the rows meeting the condition (NULL on the others). With no
    counters, a single ``rank`` column numbers every row. ``df`` is evaluated twice:
    first with its key columns alone, to count buckets, then in full.
    """
    counters = counters or {"rank": F.lit(True)}
    bucket = F.floor(F.col(seq_col) / F.lit(bucket_lines)).cast("long")
    # The hash comes first in sorts: group names often begin alike, which makes them slow to compare.
    flagged = df.withColumn("_bucket", bucket).withColumn("_hash", F.xxhash64(group_col, "_bucket"))
    place = ["_hash", group_col, "_bucket"]
    for name, cond in counters.items():
        flagged = flagged.withColumn(f"_is_{name}", F.coalesce(cond, F.lit(False)).cast("long"))

    counts = flagged.groupBy(*place).agg(
        *[F.sum(f"_is_{name}").alias(f"_n_{name}") for name in counters]
    )
    # The bucket table has one row per bucket of lines: small next to the feed.
    before = Window.orderBy(group_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ensure_checkpoint_dir(df.sparkSession)
    offsets = counts.select(
        *place,
        *[
            F.coalesce(F.sum(f"_n_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
            for name in counters
        ],
    ).checkpoint()
    inside = Window.partitionBy(*place).orderBy(seq_col, *tie_cols)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged
    for name in counters:
        numbered = numbered.withColumn(f"_in_{name}", F.sum(f"_is_{name}").over(running))

    joined = numbered.join(offsets, place, "inner")
    for name in counters:
        joined = joined.withColumn(
            name,
            F.when(F.col(f"_is_{name}") == 1, F.col(f"_off_{name}") + F.col(f"_in_{name}")),
        )
    helper = ["_bucket", "_hash"] + [f"_{k}_{n}" for n in counters for k in ("is", "in", "off")]
    return joined.drop(*helper)
