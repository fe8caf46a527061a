"""One feed run as a set of lazily built DataFrames.

``FeedRun`` wires the operators together over a run's inputs: the landing
manifest and lines, the lookups and the gold state as of the start of the run.
Each property is a DataFrame definition built on first use and shared by the
jobs that need it; nothing is computed until a job writes or returns it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.operators import keys, lines, lookup, manifest, outcomes
from feedflow.operators.cleanse import padded_state
from feedflow.session import ensure_checkpoint_dir
from feedflow.sources.tables import FeedTables
from feedflow.spec import PERSON_COLUMNS, VACCINATION_FEED, FeedSpec

LINE_KEEP = ("file_path", "line_no", "raw_line", "provider", "load_id", "modified_at")


class FeedRun:
    """The derived tables of one run over ``tables``.

    ``pending_override`` replaces the pending-file selection (for loading one
    named file, or one file of a strict run); it must carry file_path,
    provider, file_size and modified_at.
    """

    def __init__(
        self,
        tables: FeedTables,
        spec: FeedSpec = VACCINATION_FEED,
        pending_override: DataFrame | None = None,
        people: DataFrame | None = None,
        history: DataFrame | None = None,
        load_log: DataFrame | None = None,
    ):
        self.tables = tables
        self.spec = spec
        self._pending_override = pending_override
        self.people = people if people is not None else tables.individuals
        self.history = history if history is not None else tables.history
        self.load_log = load_log if load_log is not None else tables.load_log

    # ---- manifest -------------------------------------------------------
    @cached_property
    def files_named(self) -> DataFrame:
        return manifest.provider_from_filename(self.tables.files, self.spec)

    @cached_property
    def manifest(self) -> DataFrame:
        return manifest.discover_files(self.tables.files, self.spec)

    @cached_property
    def pending(self) -> DataFrame:
        if self._pending_override is not None:
            return self._pending_override
        return manifest.pending_files(self.manifest, self.load_log)

    @cached_property
    def pending_with_ids(self) -> DataFrame:
        return manifest.with_load_ids(self.pending, self.load_log)

    @cached_property
    def pending_small(self) -> DataFrame:
        """The run's pending manifest as a checkpointed snapshot.

        Checkpointing fixes the run's file list and load ids once, and keeps
        file-name predicates from being re-evaluated on every line.
        """
        ensure_checkpoint_dir(self.tables.spark)
        return self.pending_with_ids.checkpoint()

    # ---- lines ----------------------------------------------------------
    @cached_property
    def data_lines(self) -> DataFrame:
        """Data lines of pending files with provider and load id."""
        scanned = lines.scan_lines(self.tables.lines_in(self.pending_small))
        files = self.pending_small.select("file_path", "provider", "load_id", "modified_at")
        return scanned.join(files, "file_path", "inner")

    @cached_property
    def split(self) -> DataFrame:
        return lines.with_fields(self.data_lines, self.spec)

    @cached_property
    def staged(self) -> DataFrame:
        """Full-width lines with no over-wide field: what staging accepts."""
        return self.split.where(
            (F.col("n_fields") >= self.spec.n_fields)
            & (lines.longest_field(self.spec) <= self.spec.staging_width)
        )

    @cached_property
    def staged_ranked(self) -> DataFrame:
        """Staged rows with their dense row_number in (file_path, line_no) order.

        Carries the line's lineage columns besides the raw fields, so that the
        stored bronze table can feed promotion and rejects on its own.
        """
        from feedflow.operators.cleanse import raw_field_columns

        # Lines are numbered before they are split, so that they move without their fields.
        ranked = keys.dense_ranks(
            self.data_lines.where(lines.fits_staging(self.spec)), "file_path", "line_no", counters={"row_number": F.lit(True)}
        )
        return lines.with_fields(ranked, self.spec).select(
            F.col("row_number").cast("long"),
            "load_id",
            "file_path",
            "line_no",
            *raw_field_columns(self.spec),
            "raw_line",
            "provider",
            "modified_at",
        )

    @cached_property
    def bronze(self) -> DataFrame:
        """Staged rows as the bronze table shows them: row number, load id, raw fields."""
        return self.staged_ranked.select(
            "row_number", "load_id", "file_path", "line_no", *self.spec.field_names
        )

    # ---- lookups --------------------------------------------------------
    @cached_property
    def vaccine_index(self) -> DataFrame:
        return lookup.lookup_index(self.tables.vaccines, "vaccine_name", "vaccine_id", "int", self.spec.match_case)

    @cached_property
    def site_index(self) -> DataFrame:
        return lookup.lookup_index(self.tables.sites, "location_name", "location_id", "short", self.spec.match_case)

    # ---- outcomes -------------------------------------------------------
    @cached_property
    def outcomes(self) -> DataFrame:
        return outcomes.classify(
            self.split,
            self.spec,
            self.vaccine_index,
            self.site_index,
            self.people,
            self.history,
            LINE_KEEP,
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """Outcomes with the few columns that reports and records need; raw lines and people stay behind."""
        return outcomes.classify(
            self.split,
            self.spec,
            self.vaccine_index,
            self.site_index,
            self.people,
            self.history,
            tuple(c for c in LINE_KEEP if c != "raw_line"),
            carry=("vaccination_date", "dose_number"),
        )

    @cached_property
    def accepted(self) -> DataFrame:
        return self.verdicts.where(F.col("outcome") == "accepted")

    @cached_property
    def keyed(self) -> DataFrame:
        """Accepted rows with all columns, dense silver ids and new person ids."""
        accepted = self.outcomes.where(F.col("outcome") == "accepted")
        return key_rows(accepted, manifest.max_id(self.people, "individual_id"))

    @cached_property
    def record_keys(self) -> DataFrame:
        """Accepted rows with their ids and what a record holds."""
        return key_rows(self.accepted, manifest.max_id(self.people, "individual_id"))

    @cached_property
    def silver(self) -> DataFrame:
        return silver_rows(self.keyed, self.spec)

    @cached_property
    def records(self) -> DataFrame:
        return record_rows(self.record_keys)

    @cached_property
    def new_people(self) -> DataFrame:
        return new_people_rows(self.keyed, self.spec)


def key_rows(rows: DataFrame, people_base, silver_offset=0) -> DataFrame:
    """Dense silver ids for accepted rows, and new person ids for those without one, in outcome order.

    ``people_base`` is the largest existing person id; silver ids go on after ``silver_offset``.
    Rejected rows get neither.
    """
    accepted = F.col("outcome") == "accepted"
    ranked = keys.dense_ranks(
        rows,
        "file_path",
        "line_no",
        tie_cols=("vaccine_id", "location_id"),
        counters={"silver_id": accepted, "_new_rank": accepted & (F.col("id_status") == "none")},
    )
    new_id = people_base + F.col("_new_rank")
    return ranked.withColumns(
        {"silver_id": F.col("silver_id") + F.lit(silver_offset), "new_individual_id": new_id, "creates_person": new_id.isNotNull()}
    ).drop("_new_rank")


def person_columns(spec: FeedSpec) -> list:
    """Person columns as stored in gold (the state code padded to its width)."""
    return [padded_state(spec).alias(c) if c == spec.state_field else F.col(c) for c in PERSON_COLUMNS]


def silver_rows(keyed: DataFrame, spec: FeedSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows: supplied id (NULL for new people), cleansed person and event.

    ``extra`` names lineage columns to keep after the silver columns.
    """
    return keyed.select(
        F.col("silver_id").cast("long"),
        "file_path",
        "line_no",
        "individual_id",
        *person_columns(spec),
        F.col("vaccine_id").cast("int"),
        "vaccination_date",
        F.col("location_id").cast("short"),
        "dose_number",
        *extra,
    )


def record_rows(keyed: DataFrame, *extra: Column) -> DataFrame:
    """Gold vaccination records: supplied or new person id, vaccine, date, site, dose."""
    return keyed.select(
        F.coalesce("individual_id", "new_individual_id").alias("individual_id"),
        F.col("vaccine_id").cast("int"),
        "vaccination_date",
        F.col("location_id").cast("short"),
        "dose_number",
        *extra,
    )


def new_people_rows(keyed: DataFrame, spec: FeedSpec, *extra: Column) -> DataFrame:
    """One new gold person per accepted row that creates one."""
    return keyed.where("creates_person").select(
        F.col("new_individual_id").alias("individual_id"), *person_columns(spec), *extra
    )
