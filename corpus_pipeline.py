"""Prepare a corpus for language-model training, stage by stage.

Documents pass the quality rules, lose their near duplicates and repeated passages, are cleared
of benchmark text, and are turned into tokens. Each stage takes ``(spark, docs, folder)``, the
documents that the stage before it kept and the folder with the other tables, and returns a
DataFrame. ``run`` writes each result as Parquet in the shared checkpoint folder and reads it
again, so a lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm import bpe, decontaminate, neardup, quality, substrings
from feedflow.llm.queries import table, tokenizer_file
from feedflow.llm.textbatch import free_name
from feedflow.session import ensure_checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the plain rules or that the quality model rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs, table(spark, folder, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return neardup.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document too; every document stays."""
    key, cut, md5 = (free_name(name, docs) for name in ("key", "cut", "md5"))
    kept = substrings.remove_repeated_passages(docs).select(F.col("doc_id").alias(key), F.col("text").alias(cut), F.col("md5").alias(md5)).dropDuplicates([key, md5])
    joined = docs.join(kept, (F.col("doc_id") == F.col(key)) & (F.md5("text") == F.col(md5)), "left")
    text = F.when(F.col(key).isNull(), F.col("text")).otherwise(F.col(cut))
    return joined.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    return decontaminate.remove_contaminated(docs, table(spark, folder, "benchmark"))


def byte_bpe(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = bpe.encode(docs, ranks, decoded=True)
    return tokens.select("doc_id", F.col("decoded").cast("string").alias("text"), F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_decontamination),
    ("byte-level BPE", byte_bpe),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` through all stages; the result is read from its written table."""
    home = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{home}/{number}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
