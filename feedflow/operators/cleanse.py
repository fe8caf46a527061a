"""Cleanse staged rows: typed, trimmed, truncated values and the missing-field check.

Input is one row per staged line with the raw positional fields as string
columns named by the feed specification. Output keeps the line identity and
replaces each raw field with its cleansed value; the raw id is kept as
``raw_id`` and the id's normalisation status as ``id_status``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.dates import parse_birth_date, parse_date
from feedflow.functions.ids import id_parts
from feedflow.functions.text import clean_text, pad_right, whitelist_code
from feedflow.spec import FeedSpec


def raw_field_columns(spec: FeedSpec, fields_col: str = "fields") -> list[Column]:
    """The positional pieces as named string columns ('' where a piece is empty)."""
    return [F.get(F.col(fields_col), i).alias(name) for i, name in enumerate(spec.field_names)]


def cleansed_columns(spec: FeedSpec) -> dict[str, Column]:
    """Expressions over the raw field columns, by output name."""
    individual_id, status = id_parts(F.col(spec.id_field))
    out: dict[str, Column] = {
        "raw_id": F.col(spec.id_field),
        "individual_id": individual_id,
        "id_status": status,
    }
    for rule in spec.text_rules:
        out[rule.column] = clean_text(F.col(rule.column), rule.width)
    out[spec.birth_date_field] = parse_birth_date(
        F.col(spec.birth_date_field), spec.date_formats, spec.min_birth_date
    )
    out[spec.sex_field] = whitelist_code(F.col(spec.sex_field), spec.allowed_sex_codes)
    out[spec.event_date_field] = parse_date(F.col(spec.event_date_field), spec.date_formats)
    return out


def missing_reason(spec: FeedSpec) -> Column:
    """The drop reason for a row lacking a required value, NULL when all are present.

    Refers to the cleansed columns.
    """
    return (
        F.when(F.col("first_name").isNull(), F.lit("missing_first_name"))
        .when(F.col("last_name").isNull(), F.lit("missing_last_name"))
        .when(F.col(spec.event_date_field).isNull(), F.lit("bad_vaccination_date"))
    )


def padded_state(spec: FeedSpec) -> Column:
    """The state code as stored in gold: right-padded to its fixed width."""
    return pad_right(F.col(spec.state_field), spec.state_width)
