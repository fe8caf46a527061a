"""What a load does per staged line: the staging check on unsplit lines, and checks on few columns."""

import pytest

from feedflow.operators import lines, outcomes
from feedflow.plans import loads
from feedflow.spec import VACCINATION_FEED as SPEC

from .conftest import data_dir


@pytest.mark.parametrize(
    ("line", "fits"),
    [
        # Lines made up for the test.
        ("", False),
        ("|" * 13, False),
        ("|" * 14, True),
        ("|" * 20, True),
        ("x" * 500 + "|" * 14, True),
        ("é" * 501 + "|" * 14, False),
        ("|" * 14 + "x" * 501, False),
        ("|" * 15 + "x" * 501, True),  # only the named fields count
        ("|".join(["x" * 400] * 15), True),
    ],
)
def test_unsplit_lines_fit_staging_as_split_ones_do(spark, line, fits):
    one = spark.createDataFrame([(line,)], "raw_line string")
    assert one.select(lines.fits_staging(SPEC)).first()[0] is fits
    split = lines.with_fields(one, SPEC)
    assert split.where((split.n_fields >= SPEC.n_fields) & (lines.longest_field(SPEC) <= SPEC.staging_width)).count() == int(fits)


def test_checks_leave_raw_lines_and_addresses_behind(spark, monkeypatch):
    """The checks shuffle rows several times, so only the columns they need may take part."""
    seen, check = [], outcomes.check_known_people
    monkeypatch.setattr(outcomes, "check_known_people", lambda rows, *more: seen.append(rows.columns) or check(rows, *more))
    loads.daily_feed_load(spark, data_dir("sf0.001"))
    assert seen and not {"raw_line", "address_line1", "last_name"} & set(seen[0])
