"""Pipeline from cleaned district rows to county averages, with each shared step computed once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from rollbook.enrollment import counties, identity
from rollbook.enrollment.cleaning import TOTAL_ONLY, apply_id_overrides
from rollbook.enrollment.series import pack
from rollbook.session import materialize


class Membership:
    """Compute county membership from parsed ``districts``, ``key_rules`` and ``ledger`` entries.

    Districts are read once, on construction, and materialized as packed series. Id overrides are applied to the
    series unless ``ids_are_ruled`` indicates that they have already been applied.
    """

    def __init__(
        self,
        districts: DataFrame,
        key_rules: DataFrame,
        ledger: DataFrame,
        measures: Sequence[str] = TOTAL_ONLY,
        ids_are_ruled: bool = False,
    ):
        self._key_rules = key_rules
        self._ledger = ledger
        packed = pack(districts, measures)
        self._printed = materialize(
            packed if ids_are_ruled else apply_id_overrides(packed, key_rules)
        )

    @cached_property
    def crosswalk(self) -> DataFrame:
        return identity.crosswalk(self._printed, self._key_rules)

    @cached_property
    def series(self) -> DataFrame:
        """Packed district rows that have an id after backfilling."""
        return identity.backfill_ids(self._printed).filter(identity.HAS_ID)

    @cached_property
    def totals(self) -> DataFrame:
        """Yearly totals for every county, including those missing from the crosswalk."""
        return counties.compute_county_totals(
            self.series, self._key_rules, self._ledger
        )

    @cached_property
    def known_totals(self) -> DataFrame:
        return counties.filter_known_counties(
            self.totals, identity.get_known_counties(self._printed, self._key_rules)
        )

    def averages(
        self,
        window_rows: int = counties.WINDOW_ROWS,
        year_shift: int = counties.YEAR_SHIFT,
    ) -> DataFrame:
        """Return each known county's rolling mean ``adm_calculated`` per ``school_year``, with its ``fy``."""
        return counties.compute_rolling_averages(
            self.known_totals, window_rows, year_shift
        ).drop("adm")
