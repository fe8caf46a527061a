"""Read a landing folder of provider text files into the manifest and line tables.

``list_folder`` and ``read_lines`` return the same two tables the rest of the library reads
(``feed_files``: file_path, file_size, modified_at; ``feed_lines``: file_path,
line_no, raw_line), so a load can run straight from the files providers drop.

* The manifest comes from one listing of the folder; no file is opened for it.
* Lines come from the ``text`` source, which handles LF, CRLF and lone CR. Only the
  files asked for are read.
  Line numbers are physical: inside one file split (``_metadata``'s block
  start) rows keep their read order, so ``monotonically_increasing_id`` minus
  the split's first id numbers them; each split is offset by the line counts
  of the file's earlier splits (a small table, one row per split).
* ``_metadata.file_path`` is URL-encoded while listed paths are not; both are
  brought to the decoded form, with a local ``file:`` scheme removed.

Spark's sources pass over files whose names start with ``_`` or ``.``. The listing has
them, so a load can record that it skipped them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _plain_path(uri: Column) -> Column:
    return F.regexp_replace(uri, r"^file:(//)?(?=/)", "")


def _decoded(uri: Column) -> Column:
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def is_hidden(path_col: str) -> Column:
    """Whether Spark's sources pass over the file because of its name."""
    return F.rlike(F.col(path_col), F.lit(r"(^|/)[_.][^/]*$"))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, file_size, modified_at for every file directly under ``folder``, hidden ones too."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    files = [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in listed if f.isFile()]
    return spark.createDataFrame(files, "path string, file_size long, mtime long").select(
        _plain_path(F.col("path")).alias("file_path"), "file_size", F.timestamp_millis("mtime").alias("modified_at")
    )


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """file_path, line_no (1-based, physical), raw_line for every line of the files, or of the folders, in ``paths``."""
    if not paths:
        return spark.createDataFrame([], "file_path string, line_no long, raw_line string")
    raw = spark.read.text([re.sub(r"([\\*?\[\]{}])", r"\\\1", p) for p in paths]).select(
        _plain_path(_decoded(F.col("_metadata.file_path"))).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("raw_line"),
    )
    blocks = raw.groupBy("file_path", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")
    )
    return raw.join(offsets, ["file_path", "_block"]).select(
        "file_path",
        (F.col("_mid") - F.col("_first") + F.col("_off") + 1).alias("line_no"),
        "raw_line",
    )
