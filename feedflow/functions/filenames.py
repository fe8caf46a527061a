"""Landing file names: base name, provider code and why a file is skipped.

A provider file is named ``<prefix>_<PROVIDER>_<rest>.csv``. Only the base
name is split, so an underscore in a folder name never changes the provider.
The provider is the second ``_``-separated piece exactly as written (case,
spaces, '+' and non-ASCII kept); when it is the last piece the extension stays
on it, so ``vax_ABC.csv`` belongs to provider ``ABC.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_PROVIDER = "no_provider"
BLANK_PROVIDER = "blank_provider"
PROVIDER_TOO_LONG = "provider_too_long"

# Blank means empty or only white space (Unicode white space counts).
_BLANK = r"(?U)^\s*$"


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def provider_piece(name: Column) -> Column:
    """Second '_'-separated piece of a base name, NULL when there is none."""
    return F.get(F.split(name, "_", -1), 1)


def skip_reason(name: Column, max_length: int) -> Column:
    """Why a file has no usable provider, NULL when it has one."""
    piece = provider_piece(name)
    return (
        F.when(piece.isNull(), F.lit(NO_PROVIDER))
        .when(piece.rlike(_BLANK), F.lit(BLANK_PROVIDER))
        .when(F.length(piece) > max_length, F.lit(PROVIDER_TOO_LONG))
    )


def provider(name: Column, max_length: int) -> Column:
    """The provider code, NULL whenever the file is skipped."""
    return F.when(skip_reason(name, max_length).isNull(), provider_piece(name))


def has_suffix(name: Column, suffix: str) -> Column:
    """Case-insensitive test of a file extension on the base name."""
    return F.lower(name).endswith(suffix.lower())
