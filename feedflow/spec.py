"""Feed specification: everything that describes one provider feed.

A feed is a landing folder of delimited text files. Each file starts with one
header line; every other line is one record made of positional fields. The
specification names the fields, says how each one is cleansed, which lookups
resolve it and in which order reject reasons apply. Operators take a
``FeedSpec`` instead of hard-coding the vaccination layout, so a second feed
only needs a second specification.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TextRule:
    """Trim spaces, turn blank into NULL and keep the first ``width`` characters."""

    column: str
    position: int
    width: int


@dataclass(frozen=True)
class FeedSpec:
    delimiter: str
    field_names: tuple[str, ...]
    staging_width: int
    text_rules: tuple[TextRule, ...]
    id_field: str
    sex_field: str
    birth_date_field: str
    event_date_field: str
    state_field: str
    state_width: int
    date_formats: tuple[str, ...]
    min_birth_date: str
    allowed_sex_codes: tuple[str, ...]
    provider_max_length: int
    file_suffix: str
    reject_order: tuple[str, ...]
    fatal_reasons: frozenset[str] = field(default_factory=frozenset)
    #: What makes a record: a second row with the same values is a duplicate.
    record_key: tuple[str, ...] = ("individual_id", "vaccine_id")
    #: Whether lookup names must agree in case.
    match_case: bool = False

    @property
    def n_fields(self) -> int:
        return len(self.field_names)

    def position(self, name: str) -> int:
        return self.field_names.index(name)

    def width(self, column: str) -> int:
        for rule in self.text_rules:
            if rule.column == column:
                return rule.width
        raise KeyError(column)


# Positional layout of a provider vaccination file, in file order.
VACCINATION_FIELDS = (
    "individual_id",
    "first_name",
    "middle_initial",
    "last_name",
    "date_of_birth",
    "sex_at_birth",
    "address_line1",
    "address_line2",
    "address_city",
    "address_state",
    "address_zip",
    "vaccine_name",
    "vaccination_date",
    "location_name",
    "dose_number",
)

# Column widths of the cleansed text fields (characters kept after trimming).
VACCINATION_TEXT_WIDTHS = {
    "first_name": 100,
    "middle_initial": 1,
    "last_name": 100,
    "address_line1": 100,
    "address_line2": 100,
    "address_city": 100,
    "address_state": 2,
    "address_zip": 5,
    "vaccine_name": 200,
    "location_name": 100,
    "dose_number": 100,
}

# Accepted date styles, tried in this order; the first that fits wins.
VACCINATION_DATE_FORMATS = (
    "yyyy-M-d",
    "M/d/yyyy",
    "yyyy/M/d",
    "M-d-yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d MMM yyyy",
    "yyyy-M-d H:mm:ss",
    "yyyy-M-d'T'H:mm:ss",
    "M/d/yyyy h:mm a",
    "M/d/yy",
)

# Reject reasons in precedence order: a row gets the first one that applies.
VACCINATION_REJECT_ORDER = (
    "short_line",
    "field_too_long",
    "missing_first_name",
    "missing_last_name",
    "bad_vaccination_date",
    "unknown_vaccine",
    "unknown_location",
    "bad_individual_id",
    "bad_date_of_birth",
    "bad_sex",
    "unknown_individual",
    "duplicate_record",
)

# Reasons that fail a whole file under the strict policy (rows a relational
# target with key and NOT NULL constraints would refuse).
VACCINATION_FATAL_REASONS = frozenset(
    {
        "field_too_long",
        "bad_individual_id",
        "bad_date_of_birth",
        "bad_sex",
        "unknown_individual",
        "duplicate_record",
    }
)

VACCINATION_FEED = FeedSpec(
    delimiter="|",
    field_names=VACCINATION_FIELDS,
    staging_width=500,
    text_rules=tuple(
        TextRule(name, VACCINATION_FIELDS.index(name), width)
        for name, width in VACCINATION_TEXT_WIDTHS.items()
    ),
    id_field="individual_id",
    sex_field="sex_at_birth",
    birth_date_field="date_of_birth",
    event_date_field="vaccination_date",
    state_field="address_state",
    state_width=2,
    date_formats=VACCINATION_DATE_FORMATS,
    min_birth_date="1753-01-01",
    allowed_sex_codes=("F", "M"),
    provider_max_length=100,
    file_suffix=".csv",
    reject_order=VACCINATION_REJECT_ORDER,
    fatal_reasons=VACCINATION_FATAL_REASONS,
)

PERSON_COLUMNS = (
    "first_name",
    "middle_initial",
    "last_name",
    "date_of_birth",
    "sex_at_birth",
    "address_line1",
    "address_line2",
    "address_city",
    "address_state",
    "address_zip",
)

ADDRESS_COLUMNS = (
    "address_line1",
    "address_line2",
    "address_city",
    "address_state",
    "address_zip",
)
