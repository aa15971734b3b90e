"""Join published and recomputed membership, and report unmatched records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.counties import COUNTY_KEY
from rollbook.functions.numbers import percent_of, to_whole
from rollbook.operators.columns import aggregate, compute_once, project
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import first_per_group
from rollbook.operators.spelling import fuzzy_match_names
from rollbook.reports.panel import (
    PANEL_KEY,
    REPORT_ROW_KEY,
    STATE_YEAR_KEY,
    lowercase_county_names,
)
from rollbook.session import materialize

COUNTY_NAME_KEY = ("state_id", "county")
COUNTY_FY_KEY = (*COUNTY_KEY, "fy")
COMPARISON_COLUMNS = (
    *REPORT_ROW_KEY,
    "state_id",
    "county",
    "adm",
    "fy",
    "county_id",
    "school_year",
    "adm_calculated",
    "diff",
    "pct_diff",
)

# Excludes null differences but keeps infinite ones, which occur when the published value is zero.
IS_DISCREPANCY = "pct_diff != 0"


def with_county_ids(
    panel: DataFrame, crosswalk: DataFrame, how: str = "inner"
) -> DataFrame:
    """Lowercase the county names and join to the crosswalk, producing one row per matching ``county_id``."""
    return lookup_join(lowercase_county_names(panel), crosswalk, COUNTY_NAME_KEY, how)


def build_county_histories(crosswalk: DataFrame, averages: DataFrame) -> DataFrame:
    """Attach a map of county averages by fiscal year to each crosswalk entry, so a panel needs only one join."""
    by_fy_expr = "map_from_entries(collect_list(struct(fy, struct(school_year, adm_calculated))))"
    return crosswalk.join(
        aggregate(averages.groupBy(*COUNTY_KEY), by_fy=by_fy_expr), list(COUNTY_KEY)
    )


def compare_membership(
    panel: DataFrame, crosswalk: DataFrame, averages: DataFrame
) -> DataFrame:
    """Return the published rows that have a recomputed average, adding the difference in pupils and in percent."""
    return compare_with_histories(panel, build_county_histories(crosswalk, averages))


def compare_with_histories(panel: DataFrame, histories: DataFrame) -> DataFrame:
    """Like ``compare_membership``, but takes the precomputed output of ``build_county_histories``."""
    joined = project(
        with_county_ids(panel, histories), "*", average="try_element_at(by_fy, fy)"
    )
    diffs = compute_once(
        joined.filter("average IS NOT NULL").selectExpr(
            *panel.columns, "county_id", "average.*"
        ),
        diff=f"adm - {to_whole('adm_calculated')}",
        whole_adm=to_whole("adm"),
    )
    return project(diffs, "*", pct_diff=percent_of("diff", "whole_adm")).drop(
        "whole_adm"
    )


def find_unmatched_records(
    panel: DataFrame, crosswalk: DataFrame, county_years: DataFrame
) -> DataFrame:
    """Return the published names and recomputed ``county_years`` that the comparison drops, with the reason.

    A recomputed county-year is reported only if its state published data for that year.
    """
    panel_keys = lowercase_county_names(panel).selectExpr(*PANEL_KEY).distinct()
    published = materialize(lookup_join(panel_keys, crosswalk, COUNTY_NAME_KEY, "left"))
    recomputed = materialize(project(county_years, *COUNTY_FY_KEY, recomputed="true"))

    match_counts = aggregate(
        lookup_join(published, recomputed, COUNTY_FY_KEY, "left").groupBy(*PANEL_KEY),
        reason="IF(count(county_id) = 0, 'unknown_name', 'no_enrollment')",
        n_partners="count(recomputed)",
    )
    unmatched_names = match_counts.filter("n_partners = 0").selectExpr(
        *STATE_YEAR_KEY, "reason", "county AS label"
    )

    unpublished = recomputed.join(
        published.selectExpr(*COUNTY_FY_KEY).distinct(),
        list(COUNTY_FY_KEY),
        "left_anti",
    )
    unmatched_years = lookup_join(
        unpublished,
        published.selectExpr(*STATE_YEAR_KEY).distinct(),
        STATE_YEAR_KEY,
        "left_semi",
    )
    return unmatched_names.union(
        project(
            unmatched_years,
            *STATE_YEAR_KEY,
            reason="'not_published'",
            label="county_id",
        )
    )


def suggest_spellings(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Suggest the closest crosswalk entry within an edit distance of two for each unmatched published name."""
    names = lowercase_county_names(panel).selectExpr(*COUNTY_NAME_KEY).distinct()
    spellings = materialize(
        aggregate(
            crosswalk.groupBy(*COUNTY_NAME_KEY),
            n_ids="count(*)",
            county_id="min(county_id)",
        )
    )
    queries = materialize(
        project(
            names.join(spellings, list(COUNTY_NAME_KEY), "left_anti"),
            "state_id",
            query="county",
        )
    )
    known_names = spellings.withColumnRenamed("county", "known")

    candidates = lookup_join(
        fuzzy_match_names(queries, known_names, ["state_id"]),
        known_names,
        ["state_id", "known"],
    )
    best_matches = first_per_group(
        candidates,
        ["state_id", "query"],
        ["distance", "known"],
        ["county_id"],
        n_candidates="sum(n_ids)",
    )
    return queries.join(best_matches, ["state_id", "query"], "left").selectExpr(
        "state_id",
        "query AS county",
        "coalesce(n_candidates, 0) AS n_candidates",
        "known AS suggested_county",
        "county_id",
        "distance",
    )
