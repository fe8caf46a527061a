"""Classify every data line: accepted, or rejected with its first reason.

One row comes out per data line and per matched (vaccine, site) pair: when
both lookups match, the line fans out to every pair of ids; otherwise it stays
one row with both ids NULL. Reasons apply in the feed's precedence order.

Scale notes. Rows are materialised once after parsing and lookups (a
reliable checkpoint), so the two joins below do not re-parse the feed. Spark broadcasts the lookups if they are small in bytes. The two checks that
need other big tables are joins keyed by person: existence in ``individuals``
and uniqueness of (person, vaccine) against history and earlier rows. Rows
without a person id carry a NULL key; to keep them from piling into a single
reducer, their join key is salted with a hash of the line, which can never
match a person. A hot person id (one key with a large share of rows) is left
to adaptive execution's skew-join splitting, and the "earliest row per pair"
rule is computed with a map-side-combined ``min`` aggregate instead of a
window over the pair, so no task ever sorts a whole hot group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.operators.cleanse import cleansed_columns, missing_reason, raw_field_columns
from feedflow.operators.lines import longest_field
from feedflow.operators.lookup import attach_ids
from feedflow.session import ensure_checkpoint_dir
from feedflow.spec import FeedSpec

ORDER_COLUMNS = ("file_path", "line_no", "vaccine_id", "location_id")

#: Mark lines that never reach staging.
STAGING_FLAGS = ("_short", "_too_long")


def order_struct() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def staging_flags(split: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add ``_short`` and ``_too_long``: lines that never reach staging. Rows that have the flags keep them."""
    if set(STAGING_FLAGS) <= set(split.columns):
        return split
    short = F.col("n_fields") < spec.n_fields
    return split.withColumn("_short", short).withColumn(
        "_too_long", ~short & (longest_field(spec) > spec.staging_width)
    )


def typed_lines(flagged: DataFrame, spec: FeedSpec, keep: tuple[str, ...]) -> DataFrame:
    """Raw fields split into columns, then cleansed and typed (see cleanse)."""
    raw = flagged.select(*keep, "_short", "_too_long", *raw_field_columns(spec))
    cols = cleansed_columns(spec)
    return raw.select(
        *keep, "_short", "_too_long", *[expr.alias(name) for name, expr in cols.items()]
    ).withColumn("_missing", missing_reason(spec))


def expand_matches(typed: DataFrame, vaccine_index: DataFrame, site_index: DataFrame, match_case: bool = False) -> DataFrame:
    """Fan each staged line out to its matched (vaccine, site) pairs."""
    with_v = attach_ids(typed, "vaccine_name", vaccine_index, "_vaccine_ids", match_case)
    with_vs = attach_ids(with_v, "location_name", site_index, "_site_ids", match_case)
    staged = ~F.col("_short") & ~F.col("_too_long")
    both = staged & F.col("_vaccine_ids").isNotNull() & F.col("_site_ids").isNotNull()
    no_id = F.array(F.lit(None))
    return (
        with_vs.withColumn(
            "vaccine_id", F.explode(F.when(both, F.col("_vaccine_ids")).otherwise(no_id.cast("array<int>")))
        ).withColumn(
            "location_id", F.explode(F.when(both, F.col("_site_ids")).otherwise(no_id.cast("array<short>")))
        )
    )


def row_checks(spec: FeedSpec) -> Column:
    """Reasons decided by the row alone (and its lookups), in precedence order."""
    return (
        F.when(F.col("_short"), F.lit("short_line"))
        .when(F.col("_too_long"), F.lit("field_too_long"))
        .when(F.col("_missing").isNotNull(), F.col("_missing"))
        .when(F.col("_vaccine_ids").isNull(), F.lit("unknown_vaccine"))
        .when(F.col("_site_ids").isNull(), F.lit("unknown_location"))
        .when(F.col("id_status") == "bad", F.lit("bad_individual_id"))
        .when(F.col(spec.birth_date_field).isNull(), F.lit("bad_date_of_birth"))
        .when(F.col(spec.sex_field).isNull(), F.lit("bad_sex"))
    )


def _salt() -> Column:
    """0 for rows with a person id; a spread-out hash for rows without one."""
    return F.when(F.col("individual_id").isNull(), F.xxhash64("file_path", "line_no")).otherwise(
        F.lit(0).cast("long")
    )


def check_known_people(rows: DataFrame, people: DataFrame, retired: DataFrame | None = None) -> DataFrame:
    """Add ``_known``: the supplied id names an existing person (NULL without an id).

    Ids in ``retired`` are replaced by the ``remaining_id`` that stands for them.
    """
    if retired is not None:
        stands_for = retired.select("individual_id", F.lit(0).cast("long").alias("_salt"), "remaining_id")
        rows = rows.withColumn("_salt", _salt()).join(stands_for, ["individual_id", "_salt"], "left")
        rows = rows.withColumn("individual_id", F.coalesce("remaining_id", "individual_id")).drop("remaining_id", "_salt")
    ids = people.select(
        F.col("individual_id"), F.lit(0).cast("long").alias("_salt"), F.lit(True).alias("_known")
    ).dropDuplicates(["individual_id"])
    return rows.withColumn("_salt", _salt()).join(ids, ["individual_id", "_salt"], "left").drop("_salt")


def check_duplicates(rows: DataFrame, history: DataFrame, candidate: Column, key: tuple[str, ...]) -> DataFrame:
    """Add ``dup_conflict`` for candidate rows whose record key is taken.

    A key is taken when it is in history ('history'), or when an earlier
    candidate in (file_path, line_no, vaccine_id, location_id) order holds it
    ('batch'); the column is NULL for rows that are not duplicates.
    """
    flagged = rows.withColumn("_candidate", F.coalesce(candidate, F.lit(False)))
    cand_pairs = flagged.where("_candidate").select(
        *key, order_struct().alias("_order"), F.lit(False).alias("_hist")
    )
    hist_pairs = history.withColumn("vaccine_id", F.col("vaccine_id").cast("int")).select(
        *key,
        F.lit(None).cast(cand_pairs.schema["_order"].dataType).alias("_order"),
        F.lit(True).alias("_hist"),
    )
    per_pair = (
        cand_pairs.unionByName(hist_pairs)
        .groupBy(*key)
        .agg(F.min("_order").alias("_first"), F.max("_hist").alias("_in_hist"))
        .withColumn("_salt", F.lit(0).cast("long"))
    )
    salt = F.when(F.col("_candidate"), F.lit(0).cast("long")).otherwise(
        F.xxhash64("file_path", "line_no", "vaccine_id", "location_id")
    )
    joined = flagged.withColumn("_salt", salt).join(
        per_pair, [*key, "_salt"], "left"
    )
    conflict = (
        F.when(F.col("_candidate") & F.col("_in_hist"), F.lit("history"))
        .when(F.col("_candidate") & (order_struct() > F.col("_first")), F.lit("batch"))
    )
    return joined.withColumn("dup_conflict", conflict).drop(
        "_salt", "_first", "_in_hist", "_candidate"
    )


def pre_classify(
    split: DataFrame,
    spec: FeedSpec,
    vaccine_index: DataFrame,
    site_index: DataFrame,
    keep: tuple[str, ...],
    carry: tuple[str, ...] | None = None,
) -> DataFrame:
    """Rows fanned out to lookup pairs with ``_pre``: the first row-local reason.

    ``carry`` names the cleansed columns that the caller needs; by default all go along.
    The result is materialised once in the shared checkpoint folder: both
    person-keyed checks read it, so parsing and lookups run a single time.
    """
    flagged = staging_flags(split, spec)
    typed = typed_lines(flagged, spec, keep)
    expanded = expand_matches(typed, vaccine_index, site_index, spec.match_case).withColumn(
        "_pre", row_checks(spec)
    )
    if carry is not None:
        needed = (*keep, *ORDER_COLUMNS, "individual_id", "id_status", "_pre", *spec.record_key, *carry)
        expanded = expanded.select(*dict.fromkeys(needed))
    ensure_checkpoint_dir(split.sparkSession)
    return expanded.checkpoint()


def classify(
    split: DataFrame,
    spec: FeedSpec,
    vaccine_index: DataFrame,
    site_index: DataFrame,
    people: DataFrame,
    history: DataFrame,
    keep: tuple[str, ...],
    carry: tuple[str, ...] | None = None,
    resolve: Callable[[DataFrame], DataFrame] | None = None,
    retired: DataFrame | None = None,
) -> DataFrame:
    """Outcome per data line and matched pair.

    ``split`` holds the data lines with ``n_fields`` and ``fields``; ``keep``
    names its columns to carry through (file_path and line_no at least).
    Output: the carried columns, vaccine_id, location_id, the cleansed typed
    values (or those in ``carry``), ``id_status``, ``dup_conflict`` and ``outcome``.
    ``resolve`` may give an ``individual_id`` to rows that passed all checks but the last and came
    without one; they can then be duplicates too. ``retired`` names people who were merged into others.
    """
    expanded = pre_classify(split, spec, vaccine_index, site_index, keep, carry)
    valid_id = F.col("id_status") == "valid"
    known = check_known_people(expanded, people, retired)
    unknown = F.col("_pre").isNull() & valid_id & F.col("_known").isNull()
    known = known.withColumn(
        "_pre", F.when(unknown, F.lit("unknown_individual")).otherwise(F.col("_pre"))
    )
    known = resolve(known) if resolve else known
    candidate = F.col("_pre").isNull() & (F.col("individual_id").isNotNull() if resolve else valid_id)
    checked = check_duplicates(known, history, candidate, spec.record_key)
    outcome = F.coalesce(
        F.col("_pre"),
        F.when(F.col("dup_conflict").isNotNull(), F.lit("duplicate_record")),
        F.lit("accepted"),
    )
    return checked.withColumn("outcome", outcome).drop(*HELPER_COLUMNS)


HELPER_COLUMNS = ("_pre", "_known", "_short", "_too_long", "_missing", "_vaccine_ids", "_site_ids")
