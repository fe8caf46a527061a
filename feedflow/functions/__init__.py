"""Column expressions used by the operators: JVM-side, no Python per row."""

from feedflow.functions.dates import parse_birth_date, parse_date, utc_date
from feedflow.functions.filenames import base_name, provider, skip_reason
from feedflow.functions.ids import id_parts
from feedflow.functions.text import (
    clean_text,
    match_key,
    pad_right,
    rtrim_spaces,
    strip_one_trailing_cr,
    trim_spaces,
    whitelist_code,
)

__all__ = [
    "base_name",
    "clean_text",
    "id_parts",
    "match_key",
    "pad_right",
    "parse_birth_date",
    "parse_date",
    "provider",
    "rtrim_spaces",
    "skip_reason",
    "strip_one_trailing_cr",
    "trim_spaces",
    "utc_date",
    "whitelist_code",
]
