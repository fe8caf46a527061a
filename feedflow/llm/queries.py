"""Ready-made corpus jobs: each takes a session and a folder of ``<table>.parquet`` and returns a DataFrame.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm import alignment, bpe, decontaminate, licenses, neardup, quality, substrings, suffixes, tokencounts, topk, toxicity, urls

#: Longest text, in tokens, that a training example can hold.
CONTEXT_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and how many of its words fit a training example."""
    counts = tokencounts.prefix_token_counts(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    n_tokens = tokencounts.total_tokens()
    return counts.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > CONTEXT_TOKENS).alias("over_limit"),
        tokencounts.words_within(CONTEXT_TOKENS).alias("words_within_limit"),
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = bpe.encode(table(spark, folder, "documents"), ranks, decoded=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, probability of good quality and verdict for every document."""
    docs = table(spark, folder, "documents")
    return quality.judge(docs, quality.fit_quality(docs, table(spark, folder, "labels")))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxicity of every document."""
    docs = table(spark, folder, "documents")
    return toxicity.severity(docs, toxicity.fit_toxicity(docs, table(spark, folder, "labels")))


#: What the corpus takes from and leaves out, by host and path.
URL_RULES = [
    urls.Rule("allow", "org/"),
    urls.Rule("block", "example.org/es/"),
    urls.Rule("block", "example.org/en/1"),
    urls.Rule("allow", "com/fr/"),
    urls.Rule("block", "com/de/"),
]


#: Words in host names that public blocklists are full of.
BAD_HOST_TERMS = ["ads", "adult", "bet", "bets", "casino", "escort", "malware", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx"]


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = table(spark, folder, "pages")
    return urls.judge(pages, URL_RULES, urls.label_by_terms(pages, BAD_HOST_TERMS))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also stands in the benchmark, and a digest of the items."""
    found = decontaminate.matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.size("hits").cast("long")
    items = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return neardup.near_duplicate_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document also stand earlier in the corpus, and a digest of the rest."""
    kept = substrings.remove_repeated_passages(table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document an earlier one has too, and a digest of the rest."""
    kept = suffixes.remove_repeated_bytes(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license of every document by its own notice. Each is a folder of its own, as none is part of another's project."""
    docs = table(spark, folder, "documents")
    files = docs.select("text", F.concat(F.col("doc_id").cast("string"), F.lit("/text")).alias("path"))
    found = licenses.scan(files)
    return found.withColumn("doc_id", F.split_part("path", F.lit("/"), F.lit(1)).cast("long")).select("doc_id", "license", "found_in", "cosine", "licensed_directory")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, for judging approximate indexes."""
    vectors = table(spark, folder, "embeddings")
    return topk.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, with a digest of the groups."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    found = alignment.with_link_counts(aligned.withColumn("groups", digest), files[1])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
