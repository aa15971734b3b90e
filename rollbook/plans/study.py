"""Build the base DataFrames that many jobs share from the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from rollbook.enrollment import cleaning, counties, identity
from rollbook.enrollment.ledger import build_ledger_entries
from rollbook.enrollment.membership import Membership
from rollbook.reconciliation.comparison import compare_membership
from rollbook.reports import panel
from rollbook.session import materialize
from rollbook.sources.inputs import InputTables


class StudyDataset(InputTables):
    """The decoded sheets and reports of one input directory, cleaned on demand.

    Numeric parsing dominates the cost of a scan, so callers pass only the ``measures`` they need.
    """

    @cached_property
    def key_rules(self) -> DataFrame:
        return self.read("key_rules")

    @cached_property
    def ledger(self) -> DataFrame:
        return build_ledger_entries(
            self.read("pupil_transfers"), self.read("pupil_adjustments")
        )

    def printed_districts(
        self, measures: Sequence[str] = cleaning.TOTAL_ONLY
    ) -> DataFrame:
        """Return first-edition district rows without id overrides, so callers can reduce the data before applying them."""
        return cleaning.parse_sheets(self.read("sheet_rows"), measures).accepted

    def districts(self, measures: Sequence[str] = cleaning.TOTAL_ONLY) -> DataFrame:
        """Return the cleaned first-edition district rows."""
        return cleaning.clean_sheets(
            self.read("sheet_rows"), self.key_rules, measures
        ).accepted

    def backfilled(self) -> DataFrame:
        """Return the district rows with missing ids backfilled from other years."""
        return identity.backfill_ids(materialize(self.districts()))

    def directory(self) -> DataFrame:
        """Return every name-id pair with the years in which it appears."""
        return identity.directory(self.districts(measures=()))

    def crosswalk(self) -> DataFrame:
        """Build the county crosswalk for jobs that need nothing else from the sheets."""
        name_id_pairs = (
            self.printed_districts(measures=())
            .selectExpr(*identity.NAME_ID_KEY)
            .distinct()
        )
        return identity.crosswalk(
            cleaning.apply_id_overrides(name_id_pairs, self.key_rules), self.key_rules
        )

    @cached_property
    def membership(self) -> Membership:
        return Membership(self.printed_districts(), self.key_rules, self.ledger)

    def panel(self, measures: Sequence[str] = panel.MEASURES) -> DataFrame:
        """Return the cleaned county rows from the reports."""
        return panel.clean_panel(
            self.read("report_rows"), self.read("report_plan"), measures
        ).accepted

    def summaries(self) -> DataFrame:
        """Return the reports' summary rows in long format."""
        return panel.unpivot_summaries(
            panel.parse_report_rows(
                self.read("report_rows"), self.read("report_plan")
            ).accepted
        )

    def comparison(self, measures: Sequence[str] = ("adm",)) -> DataFrame:
        """Compare the published rows with the recomputed averages."""
        # The join on county name already filters out counties that are not in the crosswalk.
        averages = counties.compute_rolling_averages(self.membership.totals)
        return compare_membership(
            self.panel(measures), self.membership.crosswalk, averages
        )
