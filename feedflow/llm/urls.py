"""URL filters: allow and block rules first, gradient-boosted trees for what no rule decides.

The trees see lexical features only: lengths, path depth, share of digits, entropy of the
characters, number of parameters, hyphens, and how often labelled URLs under the same host
suffix are bad. They learn from labelled URLs. Where nobody has labelled any,
``label_by_terms`` takes hosts that are named after what blocklists list as bad ones, and the
trees carry that over to hosts that look alike.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("n_chars", "host_labels", "host_chars", "depth", "digit_ratio", "entropy", "n_params", "n_hyphens", "suffix_bad")


@dataclass(frozen=True)
class Rule:
    """``where`` is a host and a path prefix, as in ``example.org/news``; it holds for subdomains too."""

    verdict: str
    where: str

    def fits(self, host: Column, path: Column) -> Column:
        rule_host, slash, rule_path = self.where.partition("/")
        return F.endswith(F.concat(F.lit("."), host), F.lit("." + rule_host)) & F.startswith(path, F.lit(slash + rule_path))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(pages: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``verdict`` of the longest rule that fits, else null."""
    host, path = host_and_path(F.col(url_col))
    pages = pages.withColumns({"host": host, "path": path})
    by_length = sorted(rules, key=lambda r: (-len(r.where), r.where))
    fits = [(r, r.fits(F.col("host"), F.col("path"))) for r in by_length]
    none = F.lit(None).cast("string")
    return pages.withColumns(
        {
            "rule": F.coalesce(none, *(F.when(fit, r.where) for r, fit in fits)),
            "verdict": F.coalesce(none, *(F.when(fit, r.verdict) for r, fit in fits)),
        }
    )


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def lexical_features(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the features that follow from the URL alone, and ``suffix``, the last label of its host."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    n = F.length(url)
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: _share((n - F.length(F.replace(url, c, F.lit("")))).cast("double"), n))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return pages.withColumns(
        {
            "n_chars": n,
            "host_labels": F.size(F.split("host", r"\.")),
            "host_chars": F.length("host"),
            "depth": F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))),
            "digit_ratio": _share(F.length(F.regexp_replace(url, r"[^0-9]", "")).cast("double"), n),
            "entropy": F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p)),
            "n_params": F.when(query != "", F.size(F.split(query, "&"))).otherwise(0),
            "n_hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit(""))),
            "suffix": F.regexp_extract("host", r"[^.]*$", 0),
        }
    )


def label_by_terms(pages: DataFrame, terms: list[str], url_col: str = "url") -> DataFrame:
    """``url`` and ``bad``: whether the host has one of ``terms`` as a word (``cheap-pills.example.com``)."""
    host, _ = host_and_path(F.col(url_col))
    return pages.select(F.col(url_col).alias("url"), F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, terms))).alias("bad"))


def suffix_statistics(labelled: DataFrame, weight: float = 20.0) -> DataFrame:
    """Share of bad URLs by ``suffix``, drawn to one half where a suffix has few."""
    return labelled.groupBy("suffix").agg(((F.sum("label") + weight / 2) / (F.count("*") + weight)).alias("suffix_bad"))


def fit(labelled: DataFrame, rows: int = 20_000, trees: int = 12, depth: int = 4) -> PipelineModel | float:
    """Fit on up to ``rows`` rows with all FEATURES and a ``label`` (1: bad), chosen by the hash of their URL.

    With labels of one kind only, that label is the model; with none, no URL is bad.
    """
    sample = labelled.select("_url", "label", *FEATURES).orderBy(F.xxhash64("_url"), "_url", "label").limit(rows).drop("_url")
    low, high = sample.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return high or 0.0
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    trees = GBTClassifier(featuresCol="_features", predictionCol="_bad", maxIter=trees, maxDepth=depth, seed=1)
    return PipelineModel([vectors, trees.fit(vectors.transform(sample))])


def judge(pages: DataFrame, rules: list[Rule], labelled: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every URL.

    The longest rule that fits decides; else the trees do, fitted on ``labelled`` (``url`` and
    ``bad``). One row per input row, repeated ones included. A null URL, or one without
    ``://``, has an empty host and path, so no rule fits. Other columns are ignored.
    """
    examples = lexical_features(with_rules(labelled.select(F.col("url").alias("_url"), F.col("bad").cast("double").alias("label")).dropna(), [], "_url"), "_url")
    suffixes = suffix_statistics(examples)
    model = fit(examples.join(suffixes, "suffix"))

    pages = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"))
    urls = lexical_features(with_rules(pages, rules, "_url"), "_url").join(suffixes, "suffix", "left").fillna(0.5, "suffix_bad")
    judged = urls.withColumn("_bad", F.lit(model)) if isinstance(model, float) else model.transform(urls)
    learned = F.when(F.col("_bad") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("_id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"))
