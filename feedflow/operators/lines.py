"""Line-level operators: scan, split, route short lines, width and shape checks.

Everything here is a narrow transformation of the line table (no shuffle),
except the two detectors that group identical texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.text import strip_one_trailing_cr
from feedflow.spec import FeedSpec

FIRST_DATA_LINE = 2


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the given files (a semi-join on file_path).

    The file side holds one row per file; Spark broadcasts it when its size
    estimate is under the broadcast threshold and otherwise shuffles, so the
    line table is never collected anywhere.
    """
    return lines.join(files.select("file_path"), "file_path", "left_semi")


def scan_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line 2 on) with one trailing carriage return removed."""
    return lines.where(F.col("line_no") >= FIRST_DATA_LINE).select(
        "file_path", "line_no", strip_one_trailing_cr(F.col("raw_line")).alias("raw_line")
    )


def _escaped(delimiter: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in delimiter)


def with_fields(scanned: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add ``n_fields`` and ``fields`` (the first ``spec.n_fields`` pieces, unchanged).

    Splitting has no quoting or escaping; an empty line is one empty piece.
    """
    pieces = F.split(F.col("raw_line"), _escaped(spec.delimiter), -1)
    # Exploding an array of one keeps Spark from splitting the line anew for each use of a field.
    return (
        scanned.select("*", F.explode(F.array(pieces)).alias("_pieces"))
        .select("*", F.size("_pieces").alias("n_fields"), F.explode(F.array(F.slice("_pieces", 1, spec.n_fields))).alias("fields"))
        .drop("_pieces")
    )


def split_fields(scanned: DataFrame, spec: FeedSpec) -> DataFrame:
    return with_fields(scanned, spec).select("file_path", "line_no", "n_fields", "fields")


def longest_field(spec: FeedSpec, fields_col: str = "fields") -> F.Column:
    """Length of the longest of the fields that ``spec`` names (plain expressions, no lambda)."""
    return F.greatest(
        F.lit(0), *[F.coalesce(F.length(F.get(F.col(fields_col), i)), F.lit(0)) for i in range(spec.n_fields)]
    )


def fits_staging(spec: FeedSpec) -> F.Column:
    """Whether ``raw_line`` has all fields and none wider than staging takes.

    Only lines longer than one field may be are split for it.
    """
    line, delimiter = F.col("raw_line"), F.lit(spec.delimiter)
    n_delimiters = (F.length(line) - F.length(F.replace(line, delimiter, F.lit("")))) / len(spec.delimiter)
    fields = F.slice(F.split(line, _escaped(spec.delimiter), -1), 1, spec.n_fields)
    narrow = (F.length(line) <= spec.staging_width) | F.forall(fields, lambda field: F.length(field) <= spec.staging_width)
    return (n_delimiters >= spec.n_fields - 1) & narrow


def route_short_lines(split: DataFrame, spec: FeedSpec) -> DataFrame:
    """Lines with too few fields, kept as ``short_line`` rejects with their true line numbers."""
    return split.where(F.col("n_fields") < spec.n_fields).select(
        "file_path", "line_no", "n_fields", "raw_line", F.lit("short_line").alias("reason")
    )


def check_width(split: DataFrame, spec: FeedSpec) -> DataFrame:
    """Full-width lines with a field longer than the staging width."""
    longest = longest_field(spec)
    return split.where(
        (F.col("n_fields") >= spec.n_fields) & (longest > spec.staging_width)
    ).select(
        "file_path",
        "line_no",
        longest.cast("int").alias("max_length"),
        F.lit("field_too_long").alias("reason"),
    )


def field_count_anomalies(split: DataFrame, spec: FeedSpec) -> DataFrame:
    """Empty, delimiter-only and wrong-field-count lines, first anomaly only."""
    pieces = F.split(F.col("raw_line"), _escaped(spec.delimiter), -1)
    all_blank = F.forall(pieces, lambda x: F.rtrim(x, F.lit(" ")) == F.lit(""))
    anomaly = (
        F.when(F.col("raw_line") == "", F.lit("empty_line"))
        .when(all_blank, F.lit("delimiter_only"))
        .when(F.col("n_fields") < spec.n_fields, F.lit("too_few_fields"))
        .when(F.col("n_fields") > spec.n_fields, F.lit("too_many_fields"))
    )
    return (
        split.withColumn("anomaly", anomaly)
        .where(F.col("anomaly").isNotNull())
        .select("file_path", "line_no", F.col("n_fields").cast("int"), "anomaly")
    )


def repeated_lines(scanned: DataFrame) -> DataFrame:
    """Non-empty line texts that occur at least twice, with their first position.

    Aggregation is partial per partition first, so a text repeated a
    million times costs one partial row per partition before the shuffle.
    """
    return (
        scanned.where(F.col("raw_line") != "")
        .groupBy("raw_line")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("file_path").alias("n_files"),
            F.min(F.struct("file_path", "line_no")).alias("_first"),
        )
        .where(F.col("n_copies") >= 2)
        .select(
            "raw_line",
            "n_copies",
            "n_files",
            F.col("_first.file_path").alias("first_file_path"),
            F.col("_first.line_no").alias("first_line_no"),
        )
    )


def resent_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files whose lines repeat an earlier file byte for byte.

    Each file is reduced to a content fingerprint: per line a 64-bit hash of
    (line_no, raw_line), summed per file together with a second independent
    hash and the line count. Files with equal fingerprints are grouped; the
    group's original is the oldest file (ties to the smallest path). The
    fingerprint groups are then confirmed line by line against the original,
    so a hash collision can never produce a false match.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("raw_line"))
    h2 = F.hash(F.col("raw_line"), F.col("line_no"))
    sized = files.where(F.col("file_size") > 0).select("file_path", "modified_at")
    prints = (
        lines.join(sized.select("file_path"), "file_path", "left_semi")
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(h1.cast("decimal(38,0)")).alias("_h1"),
            F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
        )
        .join(sized, "file_path")
    )
    group = Window.partitionBy("n_lines", "_h1", "_h2")
    ranked = prints.withColumn(
        "original_path",
        F.first("file_path").over(group.orderBy("modified_at", "file_path")),
    ).withColumn("_group_size", F.count(F.lit(1)).over(group))
    candidates = ranked.where(
        (F.col("_group_size") > 1) & (F.col("file_path") != F.col("original_path"))
    ).select("file_path", "original_path", "n_lines")

    # Confirm: every line of the copy equals the original's line of the same number.
    # Only lines of the files concerned take part in the comparison.
    copy_lines = lines.join(candidates.select("file_path", "original_path"), "file_path")
    originals = candidates.select(F.col("original_path").alias("file_path")).distinct()
    orig_lines = lines_of(lines, originals).select(
        F.col("file_path").alias("original_path"),
        "line_no",
        F.col("raw_line").alias("_orig_line"),
    )
    mismatched = (
        copy_lines.join(orig_lines, ["original_path", "line_no"], "left")
        .where(~F.col("raw_line").eqNullSafe(F.col("_orig_line")))
        .select("file_path")
        .distinct()
    )
    return candidates.join(mismatched, "file_path", "left_anti")
