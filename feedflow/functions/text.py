"""Text cleansing expressions.

Only the ASCII space (U+0020) is trimmed: tabs, no-break spaces and other
white space are data and stay in the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces."""
    return F.btrim(col, F.lit(SPACE))


def rtrim_spaces(col: Column) -> Column:
    """Remove trailing U+0020 spaces."""
    return F.rtrim(col, F.lit(SPACE))


def clean_text(col: Column, width: int) -> Column:
    """Trim spaces, turn an empty result into NULL, keep the first ``width`` characters.

    Characters are Unicode code points; truncation is silent, so
    'Massachusetts' in a 2-character column becomes 'Ma'.
    """
    trimmed = trim_spaces(col)
    return F.when(trimmed != F.lit(""), F.substring(trimmed, 1, width))


def pad_right(col: Column, width: int) -> Column:
    """Right-pad a shorter value with spaces to ``width`` (fixed-width code columns)."""
    return F.when(F.length(col) < width, F.rpad(col, width, SPACE)).otherwise(col)


def match_key(col: Column, match_case: bool = False) -> Column:
    """Key used to match names against a lookup: trailing spaces removed, lower-cased unless case matters."""
    return rtrim_spaces(col) if match_case else F.lower(rtrim_spaces(col))


def whitelist_code(col: Column, allowed: tuple[str, ...]) -> Column:
    """Keep the space-trimmed value, in its original case, when its upper case is allowed."""
    value = trim_spaces(col)
    return F.when(F.upper(value).isin(*allowed), value)


def strip_one_trailing_cr(col: Column) -> Column:
    """Drop one trailing carriage return, the remainder of a CRLF line ending."""
    return F.when(col.endswith("\r"), F.substring(col, F.lit(1), F.length(col) - 1)).otherwise(col)
