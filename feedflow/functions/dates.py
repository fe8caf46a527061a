"""Lenient, culture-fixed date parsing.

Providers send dates in many styles. A value is parsed with the first style
(from the feed specification) that matches the whole value and names a real
calendar date; a time of day is dropped without any zone shift. Each style is
turned into an anchored regular expression once, on the Python side, so the
per-row work is a handful of JVM regex matches and one date construction: no
Python runs per row.

Style letters (a subset of the usual datetime pattern letters):
yyyy four-digit year, yy two-digit year (00-49 -> 2000s, 50-99 -> 1900s),
M / d one or two digits, MMM English short month name, MMMM English full
month name, H hour 0-23, h hour 1-12 with a, mm minute, ss second,
a AM/PM; 'quoted' text is literal. Month names and AM/PM ignore case.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflow.functions.text import trim_spaces

# English month names, as the datetime pattern letters MMM and MMMM read them.
MONTH_SHORT = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
MONTH_FULL = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Two-digit years up to this value belong to the 2000s, later ones to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 49

_TOKEN = re.compile(r"'[^']*'|yyyy|yy|MMMM|MMM|M|d|H|h|mm|ss|a")

_TOKEN_REGEX = {
    "yyyy": r"([0-9]{4})",
    "yy": r"([0-9]{2})",
    "MMMM": r"([A-Za-z]+)",
    "MMM": r"([A-Za-z]{3})",
    "M": r"([0-9]{1,2})",
    "d": r"([0-9]{1,2})",
    "H": r"([0-9]{1,2})",
    "h": r"([0-9]{1,2})",
    "mm": r"([0-9]{2})",
    "ss": r"([0-9]{2})",
    "a": r"([AaPp][Mm])",
}


@dataclass(frozen=True)
class DateStyle:
    """One accepted style: its anchored regex, the role of each field and its separators.

    ``separators`` is a regex for the style's literal text, one character or a class of them;
    once the whole value matched ``regex``, splitting on it yields the fields
    in order, so each style costs one match and one split per value.
    """

    pattern: str
    regex: str
    roles: tuple[str, ...]
    separators: str


def compile_style(pattern: str) -> DateStyle:
    regex, roles, literals, pos = [], [], set(), 0
    for token in _TOKEN.finditer(pattern):
        literals.update(pattern[pos : token.start()])
        regex.append(re.escape(pattern[pos : token.start()]))
        text = token.group(0)
        if text.startswith("'"):
            literals.update(text[1:-1])
            regex.append(re.escape(text[1:-1]))
        else:
            regex.append(_TOKEN_REGEX[text])
            roles.append(text)
        pos = token.end()
    literals.update(pattern[pos:])
    regex.append(re.escape(pattern[pos:]))
    # A single character is split on much faster than a character class.
    alone = len(literals) == 1 and not re.search("|".join(2 * re.escape(c) for c in literals), pattern)
    separators = re.escape(min(literals)) if alone else "[" + "".join(re.escape(c) for c in sorted(literals)) + "]+"
    return DateStyle(pattern, "^" + "".join(regex) + "$", tuple(roles), separators)


def _month_number(name: Column, names: tuple[str, ...]) -> Column:
    lookup = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i + 1))])
    return F.element_at(lookup, F.lower(name))


def _style_date(value: Column, style: DateStyle, min_year: int | None = None) -> Column:
    """The date that ``style`` gives for ``value``, NULL if it does not fit."""
    # As a lambda's argument the pieces are split once, not for each part that is read.
    pieces = F.array(F.split(value, style.separators, -1))
    date = F.get(F.transform(pieces, lambda of_value: _date_of_pieces(of_value, style, min_year)), 0)
    return F.when(value.rlike(style.regex), date)


def _date_of_pieces(pieces: Column, style: DateStyle, min_year: int | None) -> Column:
    """The date that the fields of a value in ``style`` give, NULL if there is no such date."""
    parts = {role: F.get(pieces, i) for i, role in enumerate(style.roles)}
    checks = []
    if "yyyy" in parts:
        year = parts["yyyy"].cast("int")
        checks.append(year >= 1)
    else:
        short = parts["yy"].cast("int")
        year = F.when(short <= TWO_DIGIT_YEAR_PIVOT, short + 2000).otherwise(short + 1900)
    if min_year is not None:
        checks.append(year >= min_year)
    if "MMMM" in parts:
        month = _month_number(parts["MMMM"], MONTH_FULL)
    elif "MMM" in parts:
        month = _month_number(parts["MMM"], MONTH_SHORT)
    else:
        month = parts["M"].cast("int")
    day = parts["d"].cast("int")
    if "H" in parts:
        checks.append(parts["H"].cast("int") <= 23)
    if "h" in parts:
        checks.append(parts["h"].cast("int").between(1, 12))
    if "mm" in parts:
        checks.append(parts["mm"].cast("int") <= 59)
    if "ss" in parts:
        checks.append(parts["ss"].cast("int") <= 59)
    built = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    valid = F.lit(True)
    for check in checks:
        valid = valid & check
    return F.when(valid, built)


def parse_date(col: Column, formats: tuple[str, ...], min_year: int | None = None) -> Column:
    """Parse a space-trimmed free-form date with the first fitting style, else NULL.

    With ``min_year``, dates in earlier years count as unparseable.
    """
    value = trim_spaces(col)
    styles = [compile_style(f) for f in formats]
    return F.coalesce(*[_style_date(value, s, min_year) for s in styles])


def parse_birth_date(col: Column, formats: tuple[str, ...], min_date: str) -> Column:
    """Like :func:`parse_date`, but dates before ``min_date`` count as unparseable."""
    floor = dt.date.fromisoformat(min_date)
    if (floor.month, floor.day) == (1, 1):
        # A first of January floor is a year bound, checked before building the date.
        return parse_date(col, formats, min_year=floor.year)
    parsed = parse_date(col, formats)
    return F.when(parsed >= F.lit(min_date).cast("date"), parsed)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
