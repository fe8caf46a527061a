"""Read the feed's tables from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table: the landing manifest
(``feed_files``), its physical lines (``feed_lines``), the two lookups
(``vaccines``, ``vax_sites``), the gold tables known before the run
(``individuals``, ``vax_history``), the load log of earlier runs
(``load_log``) and clerk reviews of suspected duplicate people
(``pair_reviews``). Each table is read lazily on first use, so a job only
touches the files it needs; Parquet column pruning and filter pushdown do the
rest.
"""

from __future__ import annotations

import copy
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.sources.landing import is_hidden, list_folder, read_lines

TABLE_NAMES = (
    "feed_files",
    "feed_lines",
    "vaccines",
    "vax_sites",
    "individuals",
    "vax_history",
    "load_log",
    "pair_reviews",
)


class FeedTables:
    """Lazily opened input tables under one folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        files: DataFrame | None = None,
        lines: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        if files is not None:
            self.__dict__["files"] = files
        if lines is not None:
            self.__dict__["lines"] = lines

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def files(self) -> DataFrame:
        return self.read("feed_files")

    @cached_property
    def lines(self) -> DataFrame:
        return self.read("feed_lines")

    def lines_in(self, files: DataFrame) -> DataFrame:
        """Lines that include all those of ``files``; sources that can read single files read no others.

        A scan with fewer pieces than there are cores is dealt out to all of them, as parsing takes
        longer than moving the lines. Larger ones stay where they are.
        """
        cores = self.spark.sparkContext.defaultParallelism
        few = self.lines.rdd.getNumPartitions() < cores
        return self.lines.repartition(cores, "file_path", "line_no") if few else self.lines

    def only(self, paths: list[str]) -> FeedTables:
        """The same tables with the lines of a few files; the names are pushed down to the scan."""
        few = copy.copy(self)
        few.lines = self.lines.where(F.col("file_path").isin(paths))
        return few

    @property
    def hidden_files(self) -> DataFrame | None:
        """Files that lie in the landing folder but that Spark can't read, if the source has any."""
        return None

    @cached_property
    def vaccines(self) -> DataFrame:
        return self.read("vaccines")

    @cached_property
    def sites(self) -> DataFrame:
        return self.read("vax_sites")

    @cached_property
    def individuals(self) -> DataFrame:
        return self.read("individuals")

    @cached_property
    def history(self) -> DataFrame:
        return self.read("vax_history")

    @cached_property
    def load_log(self) -> DataFrame:
        return self.read("load_log")

    @cached_property
    def pair_reviews(self) -> DataFrame:
        return self.read("pair_reviews")


def read_tables(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(spark, root)


class LandingTables(FeedTables):
    """Tables under ``root`` with the manifest and lines of a landing folder of text files."""

    def __init__(self, spark: SparkSession, root: str, landing_folder: str):
        super().__init__(spark, root)
        self.listed = list_folder(spark, landing_folder)

    @cached_property
    def files(self) -> DataFrame:
        return self.listed.where(~is_hidden("file_path"))

    @property
    def hidden_files(self) -> DataFrame:
        return self.listed.where(is_hidden("file_path"))

    @cached_property
    def lines(self) -> DataFrame:
        return self.lines_in(self.files)

    def lines_in(self, files: DataFrame) -> DataFrame:
        """The lines of ``files``; no other file is opened. The list of paths comes to the caller."""
        return read_lines(self.spark, [r.file_path for r in files.where("file_size > 0").select("file_path").collect()])


def with_landing(spark: SparkSession, root: str, landing_folder: str) -> FeedTables:
    return LandingTables(spark, root, landing_folder)
