"""Resolve cleansed names against lookup tables.

Matching ignores case and trailing spaces; leading characters, accents and
inner spaces must match exactly. A name may belong to several ids, and every
id is a match. Each lookup is first reduced to one row per match key holding
the sorted array of its ids. Spark broadcasts that index if it is small in bytes,
and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.text import match_key

def lookup_index(dim: DataFrame, name_col: str, id_col: str, id_type: str, match_case: bool = False) -> DataFrame:
    """One row per match key: ``_key`` and ``_ids`` (sorted distinct ids)."""
    return (
        dim.where(F.col(name_col).isNotNull())
        .groupBy(match_key(F.col(name_col), match_case).alias("_key"))
        .agg(F.array_sort(F.collect_set(F.col(id_col).cast(id_type))).alias("_ids"))
    )


def attach_ids(df: DataFrame, name_col: str, index: DataFrame, out_col: str, match_case: bool = False) -> DataFrame:
    """Add ``out_col``: the array of matching ids, NULL when the name matches nothing."""
    keyed = df.withColumn("_lookup_key", match_key(F.col(name_col), match_case))
    idx = index.withColumnRenamed("_key", "_lookup_key").withColumnRenamed("_ids", out_col)
    return keyed.join(idx, "_lookup_key", "left").drop("_lookup_key")


def name_collisions(vaccines: DataFrame, sites: DataFrame) -> DataFrame:
    """Normalised lookup names shared by two or more rows, with their ids."""

    def shared(dim: DataFrame, name_col: str, id_col: str, label: str) -> DataFrame:
        return (
            dim.where(F.col(name_col).isNotNull())
            .groupBy(match_key(F.col(name_col)).alias("match_name"))
            .agg(
                F.count(F.lit(1)).alias("_n"),
                F.array_sort(F.collect_set(F.col(id_col).cast("int"))).alias("ids"),
            )
            .where(F.col("_n") >= 2)
            .select(F.lit(label).alias("lookup"), "match_name", "ids")
        )

    return shared(vaccines, "vaccine_name", "vaccine_id", "vaccine").unionByName(
        shared(sites, "location_name", "location_id", "site")
    )
