"""Incrementally update stored results when sheets are reissued."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.cleaning import (
    IS_DATA_ROW,
    SHEET_KEY,
    SHEET_ROW_KEY,
    clean_sheets,
)
from rollbook.enrollment.counties import COUNTY_YEAR_KEY
from rollbook.functions.conditions import first_match
from rollbook.operators.columns import aggregate, project
from rollbook.operators.joins import broadcast_if_small, lookup_join
from rollbook.operators.screening import ValidationResult
from rollbook.session import materialize
from rollbook.sources.tables import OutputTables

SHEET_COLUMNS = ("state_id", *SHEET_ROW_KEY, "cells")

# An average counts as changed only if it differs by more than this.
CHANGE_TOLERANCE = 1e-6


def get_latest_editions(reissues: DataFrame) -> DataFrame:
    """Return the highest ``edition`` of each reissued sheet."""
    return aggregate(reissues.groupBy(*SHEET_KEY), edition="max(edition)")


def _get_edition_rows(reissues: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the rows of the given editions, deduplicated by row key."""
    return lookup_join(
        reissues, editions, [*SHEET_KEY, "edition"], "left_semi"
    ).dropDuplicates(list(SHEET_ROW_KEY))


def get_current_sheets(sheets: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return the raw rows of the latest edition of every sheet."""
    editions = broadcast_if_small(materialize(get_latest_editions(reissues)))
    unchanged = lookup_join(sheets, editions, SHEET_KEY, "left_anti").selectExpr(
        *SHEET_COLUMNS
    )
    return unchanged.unionByName(
        _get_edition_rows(reissues, editions).selectExpr(*SHEET_COLUMNS)
    )


def find_affected_states(sheets: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return the states in which the reissues add or remove rows."""
    first_editions = sheets.selectExpr("state_id", *SHEET_KEY).distinct()
    superseded = first_editions.join(
        get_latest_editions(reissues), list(SHEET_KEY), "left_semi"
    )
    return superseded.select("state_id").union(reissues.select("state_id")).distinct()


def diff_county_averages(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between the ``old`` and ``new`` county averages."""
    join_key = [*COUNTY_YEAR_KEY, "fy"]
    before = project(old, *join_key, old_adm="adm_calculated", in_old="true")
    after = project(new, *join_key, new_adm="adm_calculated", in_new="true")
    is_changed = f"(old_adm IS NULL) != (new_adm IS NULL) OR abs(old_adm - new_adm) > {CHANGE_TOLERANCE}"
    change_type = first_match(
        {"insert": "in_old IS NULL", "delete": "in_new IS NULL", "update": is_changed}
    )
    changes = project(
        before.join(after, join_key, "full"),
        *join_key,
        change=change_type,
        old_adm="old_adm",
        new_adm="new_adm",
    )
    return changes.filter("change IS NOT NULL")


class EditionTable:
    """Table of district rows from the latest edition received for each sheet.

    Each reissued sheet also has a marker row recording its edition, committed together with the sheet's rows.
    It ensures that a late-arriving older edition is ignored even when the newer one has no district rows.
    """

    # Cannot collide with a district row, because sheets start with title rows.
    MARKER_ROW = 0

    def __init__(self, outputs: OutputTables, name: str, key_rules: DataFrame):
        self.table = outputs.table(name, key=SHEET_ROW_KEY, bucket_by=SHEET_KEY)
        self.quarantine = outputs.table(
            f"{name}_reissue_quarantine", key=(*SHEET_ROW_KEY, "edition")
        )
        self._key_rules = key_rules

    def add_first_editions(self, sheets: DataFrame) -> None:
        """Initialize the table from first-edition sheets, or merge only the new rows if it already exists."""
        first_editions = project(sheets, "*", edition="1")
        if not self.table.exists:
            self.table.replace(self._clean(first_editions))
            return
        existing_keys = (
            self.table.read()
            .select(*SHEET_ROW_KEY)
            .union(self.table.quarantine().select(*SHEET_ROW_KEY))
        )
        self.merge(
            materialize(
                first_editions.filter(IS_DATA_ROW).join(
                    existing_keys, list(SHEET_ROW_KEY), "left_anti"
                )
            )
        )

    def _clean(self, rows: DataFrame) -> ValidationResult:
        return clean_sheets(rows, self._key_rules, carry=["edition"])

    def merge(self, reissues: DataFrame) -> None:
        """Upsert a batch of reissued rows in one commit. Idempotent and independent of batch order.

        A newer edition replaces the whole sheet, additional rows of the stored edition are added to it, and an
        older edition is ignored.
        """
        incoming_editions = materialize(get_latest_editions(reissues))
        stored_rows = (
            self.table.read_for(incoming_editions)
            if self.table.exists
            else self._clean(reissues.limit(0)).accepted
        )
        stored_editions = project(
            stored_rows.filter(f"row_no = {self.MARKER_ROW}"),
            *SHEET_KEY,
            held="edition",
        )
        accepted = materialize(
            incoming_editions.join(stored_editions, list(SHEET_KEY), "left")
            .fillna(1, "held")
            .filter("edition >= held")
        )
        editions = broadcast_if_small(accepted)

        validated = self._clean(_get_edition_rows(reissues, editions)).materialized()
        markers = project(
            accepted.filter("edition > 1"),
            *SHEET_KEY,
            "edition",
            row_no=str(self.MARKER_ROW),
        )
        stale_rows = lookup_join(
            stored_rows, editions.filter("edition > held"), SHEET_KEY, "left_semi"
        )
        self.quarantine.upsert(validated.quarantined)
        self.table.upsert(
            validated.accepted.unionByName(markers, allowMissingColumns=True),
            deletes=stale_rows,
        )

    def districts(self) -> DataFrame:
        """Return the current district rows, each with its ``edition``."""
        return self.table.read().filter(f"row_no != {self.MARKER_ROW}")
