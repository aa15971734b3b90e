"""A slowly changing dimension (SCD Type 2) of district names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.identity import DISTRICT_KEY, HAS_ID
from rollbook.enrollment.ledger import DISTRICT_YEAR_KEY
from rollbook.functions.windows import over, run_number
from rollbook.operators.columns import aggregate, project
from rollbook.operators.ordering import first_per_group
from rollbook.session import materialize
from rollbook.sources.tables import OutputTables

VERSION_KEY = (*DISTRICT_KEY, "version")


def get_yearly_names(districts: DataFrame) -> DataFrame:
    """Return the first reported name for each district and school year, with its source office and row number."""
    return first_per_group(
        districts.filter(HAS_ID), DISTRICT_YEAR_KEY, ["office_id", "row_no"], ["name"]
    )


def build_name_versions(names: DataFrame) -> DataFrame:
    """Build one version for each run of observed years in which a district's name is unchanged."""
    flagged = project(
        names,
        "*",
        renamed=f"NOT name <=> lag(name) {over(DISTRICT_KEY, 'school_year')}",
    )
    versioned = project(
        flagged, "*", version=run_number("renamed", DISTRICT_KEY, "school_year")
    )
    intervals = aggregate(
        versioned.groupBy(*VERSION_KEY, "name"),
        valid_from="min(school_year)",
        last_seen="max(school_year)",
    )
    return project(
        intervals,
        *VERSION_KEY,
        "name",
        "valid_from",
        valid_to=f"lead(valid_from) {over(DISTRICT_KEY, 'version')} - 1",
        last_seen="last_seen",
        is_current="valid_to IS NULL",
    )


class NameHistory:
    """Maintains the ``versions`` table and the yearly ``names`` table it is derived from."""

    def __init__(self, outputs: OutputTables):
        self.versions = outputs.table(
            "district_names", key=VERSION_KEY, bucket_by=DISTRICT_KEY
        )
        self.names = outputs.table(
            "district_yearly_names", key=DISTRICT_YEAR_KEY, bucket_by=DISTRICT_KEY
        )

    def merge(self, names: DataFrame) -> None:
        """Upsert materialized ``get_yearly_names`` output for any years and rebuild the changed districts' versions.

        The names are committed last, so a failure between the writes only makes the next run rebuild the same districts.
        """
        if not self.names.exists:
            self.versions.replace(build_name_versions(names))
            self.names.replace(names)
            return
        existing = project(
            self.names.read_for(names),
            *DISTRICT_YEAR_KEY,
            at="(office_id, row_no)",
            held_name="name",
        )
        needs_upsert = "at IS NULL OR (office_id, row_no) < at OR (office_id, row_no) = at AND name != held_name"
        changed = materialize(
            names.join(existing, list(DISTRICT_YEAR_KEY), "left")
            .filter(needs_upsert)
            .select(*names.columns)
        )
        if changed.isEmpty():
            return
        unchanged = self.names.read_for(changed).join(
            changed, list(DISTRICT_YEAR_KEY), "left_anti"
        )
        self.versions.upsert(
            build_name_versions(unchanged.unionByName(changed)),
            deletes=self.versions.read_for(changed),
        )
        self.names.upsert(changed)
