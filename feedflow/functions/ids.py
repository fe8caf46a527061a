"""Person id normalisation.

Person ids are screened with a lenient "is numeric" test and then converted
to a 64-bit integer, so some values look numeric but cannot be converted
(and are rejected as malformed). We reproduce that split with two
patterns: INTEGER values convert; values that only match NUMERIC are flagged
as malformed numbers; anything else means "no id supplied".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflow.functions.text import rtrim_spaces, trim_spaces

# A whole number with an optional sign: converts to a 64-bit id when it fits.
INTEGER_PATTERN = r"^[-+]?[0-9]+$"
# What the lenient numeric test accepts (decimals, thousands
# separators, a currency sign, exponents, a lone sign).
NUMERIC_PATTERN = r"^[-+]?[$]?([0-9,]*[.]?[0-9]*|([0-9]+[.]?[0-9]*|[.][0-9]+)[eEdD][-+]?[0-9]+)$"

STATUS_NONE = "none"
STATUS_VALID = "valid"
STATUS_BAD = "bad"


def id_parts(raw: Column) -> tuple[Column, Column]:
    """Return ``(individual_id, status)`` expressions for a raw id field.

    status is 'none' (no id: blank, '0', or text that is not a number),
    'valid' (individual_id holds the value) or 'bad' (a malformed number).
    """
    right_trimmed = rtrim_spaces(raw)
    value = trim_spaces(raw)
    as_long = value.try_cast("long")
    is_blank = raw.isNull() | right_trimmed.isin("", "0")
    is_valid = value.rlike(INTEGER_PATTERN) & as_long.isNotNull()
    status = (
        F.when(is_blank, F.lit(STATUS_NONE))
        .when(is_valid, F.lit(STATUS_VALID))
        .when(value.rlike(NUMERIC_PATTERN), F.lit(STATUS_BAD))
        .otherwise(F.lit(STATUS_NONE))
    )
    individual_id = F.when(~is_blank & is_valid, as_long)
    return individual_id, status
