"""Point-in-time reconciliation of each report against the sheets that had landed when it was published.

Rerunning the study once per report would duplicate a state's rows for each of its reports. Instead, every district
row gets a validity interval, from its landing time until a higher edition of its sheet starts to land. Name-id pairs,
backfilled rows and crosswalk entries inherit those intervals. The sheets are therefore cleaned and joined once, and
each published row selects only its county's rows that were valid at publication time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.cleaning import (
    SHEET_KEY,
    TOTAL_ONLY,
    parse_sheets,
    apply_id_overrides,
)
from rollbook.enrollment.counties import (
    COUNTY_KEY,
    COUNTY_YEAR_KEY,
    WINDOW_ROWS,
    fiscal_year,
    with_county,
)
from rollbook.enrollment.identity import (
    COUNTY_SUFFIX,
    HAS_ID,
    IS_COUNTY_SYSTEM,
    LACKS_ID,
    NAME_KEY,
    NAME_ID_KEY,
)
from rollbook.enrollment.ledger import apply_ledger
from rollbook.enrollment.rules import get_extra_county_systems
from rollbook.functions.conditions import first_match
from rollbook.functions.numbers import to_whole, total
from rollbook.functions.text import parent_key, replace_first
from rollbook.functions.windows import over, rolling_mean
from rollbook.operators.columns import aggregate, project
from rollbook.operators.intervals import (
    OPEN_END,
    INTERVAL,
    join_as_of,
    join_overlapping,
    merge_intervals,
)
from rollbook.operators.joins import broadcast_if_small, lookup_join
from rollbook.reconciliation.comparison import COUNTY_FY_KEY, COUNTY_NAME_KEY
from rollbook.reports.panel import (
    REPORT_ROW_KEY,
    STATE_YEAR_KEY,
    lowercase_county_names,
)
from rollbook.session import materialize

# Sentinel edition number for first editions, lower than any possible reissue number.
FIRST_EDITION_VALID_FROM = -(2**32)

# Sentinel as-of time, later than every landing time.
CURRENT_AS_OF = OPEN_END - 1


def get_publication_times(report_rows: DataFrame) -> DataFrame:
    """Return each report's ``as_of`` time, the earliest ``landed_at`` across all of its pages."""
    return aggregate(report_rows.groupBy("report_id"), as_of="min(landed_at)")


def build_district_versions(
    sheets: DataFrame, reissues: DataFrame, key_rules: DataFrame
) -> DataFrame:
    """Return the cleaned district rows of all editions with their validity intervals in epoch microseconds.

    Redelivered rows are valid from their earliest landing time. Rows that land after a higher edition are dropped.
    """
    originals = project(
        parse_sheets(sheets, TOTAL_ONLY, ["landed_at"]).accepted,
        "*",
        edition=f"{FIRST_EDITION_VALID_FROM}L",
    )
    reissued = parse_sheets(reissues, TOTAL_ONLY, ["edition", "landed_at"]).accepted
    deduplicated = aggregate(
        reissued.groupBy(*reissued.drop("landed_at").columns),
        landed_at="min(landed_at)",
    )

    edition_starts = aggregate(
        reissues.groupBy(*SHEET_KEY, "edition"), arrived="min(unix_micros(landed_at))"
    )
    edition_window = over(SHEET_KEY, "edition DESC")
    edition_ends = project(
        edition_starts,
        *SHEET_KEY,
        replaced=f"min(arrived) {edition_window}",
        edition=f"coalesce(lead(edition) {edition_window}, {FIRST_EDITION_VALID_FROM}L)",
    )
    versions = project(
        lookup_join(
            originals.unionByName(deduplicated),
            broadcast_if_small(materialize(edition_ends)),
            [*SHEET_KEY, "edition"],
            "left",
        ),
        *NAME_ID_KEY,
        "school_year",
        "adm_tot",
        since="unix_micros(landed_at)",
        until=f"coalesce(replaced, {OPEN_END})",
    )
    return apply_id_overrides(versions.filter("since < until"), key_rules)


def compare_as_of_and_current(
    panel: DataFrame,
    publication_times: DataFrame,
    versions: DataFrame,
    key_rules: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Compare the difference at publication time with the current one for each published row and matching county."""
    versions = materialize(versions)
    name_id_pairs = materialize(merge_intervals(versions.filter(HAS_ID), NAME_ID_KEY))
    snapshots_expr = f"stack(2, true, unix_micros(as_of), false, {CURRENT_AS_OF}) AS (is_then, moment)"
    snapshots = lookup_join(
        lowercase_county_names(panel), publication_times, ["report_id"]
    ).selectExpr("*", snapshots_expr)
    resolved = materialize(
        join_as_of(
            snapshots,
            _build_crosswalk_versions(name_id_pairs, key_rules),
            COUNTY_NAME_KEY,
            "moment",
        )
    )

    averages = _compute_averages_as_of(
        resolved, _get_county_contributions(versions, name_id_pairs, key_rules, ledger)
    )
    matched = project(
        lookup_join(resolved, averages, [*COUNTY_FY_KEY, "moment"]),
        "*",
        diff=f"adm - {to_whole('adm_calculated')}",
    )
    diffs = aggregate(
        matched.groupBy(*REPORT_ROW_KEY, "county_id", *STATE_YEAR_KEY, "as_of", "adm"),
        diff_then="max(IF(is_then, diff, NULL))",
        diff_now="max(IF(is_then, NULL, diff))",
        only_then="bool_and(is_then)",
        only_now="NOT bool_or(is_then)",
    )
    status_rules = {
        "only_then": "only_then",
        "only_now": "only_now",
        "same": "diff_then <=> diff_now",
    }
    return project(diffs, "*", status=first_match(status_rules, "revised")).drop(
        "only_then", "only_now"
    )


def _build_crosswalk_versions(
    name_id_pairs: DataFrame, key_rules: DataFrame
) -> DataFrame:
    manual_systems = project(
        get_extra_county_systems(key_rules),
        "*",
        since=f"{-OPEN_END}",
        until=f"{OPEN_END}",
    )
    entries = project(
        name_id_pairs.filter(IS_COUNTY_SYSTEM).unionByName(manual_systems),
        "state_id",
        *INTERVAL,
        county=replace_first("name", COUNTY_SUFFIX),
        county_id=parent_key("district_id"),
    )
    return merge_intervals(entries, [*COUNTY_NAME_KEY, "county_id"])


def _get_county_contributions(
    versions: DataFrame,
    name_id_pairs: DataFrame,
    key_rules: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Return each row's contribution to a county-year total, with its validity interval.

    A row without an id is valid only while its name maps to one.
    """
    backfilled = join_overlapping(
        versions.filter(LACKS_ID).drop("district_id"), name_id_pairs, NAME_KEY
    )
    adjusted = apply_ledger(
        with_county(versions.filter(HAS_ID).unionByName(backfilled), key_rules), ledger
    )
    return adjusted.select(*COUNTY_YEAR_KEY, "adm_adjusted", *INTERVAL)


def _compute_averages_as_of(
    resolved_rows: DataFrame, contributions: DataFrame
) -> DataFrame:
    """Compute each county's rolling means as of each requested ``moment``, up to the latest requested fiscal year."""
    as_of_times = aggregate(
        resolved_rows.groupBy(*COUNTY_KEY, "moment"), last_fy="max(fy)"
    )
    valid_rows = join_as_of(as_of_times, contributions, COUNTY_KEY, "moment").filter(
        f"{fiscal_year()} <= last_fy"
    )
    return project(
        aggregate(
            valid_rows.groupBy(*COUNTY_YEAR_KEY, "moment"), adm=total("adm_adjusted")
        ),
        *COUNTY_KEY,
        "moment",
        fy=fiscal_year(),
        adm_calculated=rolling_mean(
            "adm", [*COUNTY_KEY, "moment"], "school_year", WINDOW_ROWS
        ),
    )
