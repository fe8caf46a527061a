"""Plain-SQL statements of what several jobs return (DuckDB dialect).

They restate the jobs' rules over the feed tables registered as views under
their table names, independently of the Spark plans, and serve as
cross-checks in the test suite.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_OUTCOMES_FINAL = "SELECT file_path, line_no, vaccine_id, location_id, outcome FROM outcomes"


def read_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def with_outcomes(final_select: str) -> str:
    """The line-outcome statement with its final SELECT replaced.

    The replacement can use the statement's CTEs: ``pending`` (pending files
    with provider), ``flagged`` (data lines with their split fields) and
    ``outcomes`` (one row per line and lookup pair with typed values,
    ``id_status``, ``provider``, ``modified_at`` and ``outcome``).
    """
    text = read_sql("feed_line_outcomes")
    head, _, _ = text.rpartition(_OUTCOMES_FINAL)
    return head + final_select + "\n"


FEED_LINE_OUTCOMES_SQL = read_sql("feed_line_outcomes")
