"""Internal consistency checks for the published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.conditions import first_match
from rollbook.functions.numbers import round_float_noise
from rollbook.functions.windows import adjacent_period_value
from rollbook.operators.columns import describe, project
from rollbook.operators.joins import lookup_join, with_percent_of_group
from rollbook.reports.panel import MEASURES, PANEL_KEY, REPORT_ROW_KEY, STATE_YEAR_KEY

REPORT_VARIABLE_KEY = ("report_id", "variable")

# Relative tolerance for comparing a published summary with the computed one.
SUMMARY_TOLERANCE = 1e-9

# Relative tolerance for matching a formula to a published value, allowing for rounded inputs.
FORMULA_TOLERANCE = 5e-4
FORMULAS_BY_PREFERENCE = ("total", "pupil_mean", "population_mean", "plain_mean")

# The index is published to four decimals, and is itself computed from rounded totals.
INDEX_TOLERANCE = 1.5e-4


def validate_summaries(summaries: DataFrame, panel: DataFrame) -> DataFrame:
    """Compare each published Min, Max and Statewide value with its report's computed minimum, maximum or mean."""
    stats = describe(
        panel,
        ["report_id"],
        MEASURES,
        lowest="min({0})",
        highest="max({0})",
        mean="avg({0})",
    )
    return project(
        lookup_join(summaries, stats, REPORT_VARIABLE_KEY, "left"),
        *REPORT_ROW_KEY,
        "variable",
        *STATE_YEAR_KEY,
        "label",
        published="value",
        computed="CASE label WHEN 'Min' THEN lowest WHEN 'Max' THEN highest ELSE mean END",
        gap=f"IF(abs(value - computed) <= {SUMMARY_TOLERANCE} * abs(value), 0, value - computed)",
        agrees="gap = 0",
    )


def infer_statewide_formulas(summaries: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute four aggregates of each report's counties and identify the first that matches its Statewide value."""
    weighted = project(
        panel,
        "*",
        pupils="IF(adm > 0, adm, NULL)",
        people="IF(adm > 0 AND adm_pop_ratio_pct > 0, try_divide(adm, adm_pop_ratio_pct), NULL)",
    )
    formulas = {
        "total": "sum({0})",
        "plain_mean": "avg({0})",
        "pupil_mean": "try_divide(sum({0} * pupils), sum(IF({0} IS NULL, NULL, pupils)))",
        "population_mean": "try_divide(sum({0} * people), sum(IF({0} IS NULL, NULL, people)))",
    }
    statewide = summaries.filter("label = 'Statewide' AND value IS NOT NULL")
    tolerance = f"{FORMULA_TOLERANCE} * abs(value) + {SUMMARY_TOLERANCE}"
    return project(
        lookup_join(
            statewide,
            describe(weighted, ["report_id"], MEASURES, **formulas),
            REPORT_VARIABLE_KEY,
            "left",
        ),
        *REPORT_ROW_KEY,
        "variable",
        "value AS published",
        *formulas,
        formula=first_match(
            {
                name: f"abs({name} - value) <= {tolerance}"
                for name in FORMULAS_BY_PREFERENCE
            },
            "none",
        ),
    )


def validate_capacity(panel: DataFrame) -> DataFrame:
    """Check each total against per-pupil capacity times membership, and each index against its share of the report total."""
    return project(
        with_percent_of_group(panel, ["report_id"], "tot_fc", "share"),
        *REPORT_ROW_KEY,
        "county",
        tot_fc_calculated="fc_pp * adm",
        # Allow for rounding error: both factors and the product are published as whole numbers.
        total_ok="abs(fc_pp * adm - tot_fc) <= (abs(fc_pp) + abs(adm)) / 2 + 1",
        index_calculated="share",
        index_ok=f"abs(share - fc_index) < {INDEX_TOLERANCE}",
    )


def find_restatements(counties: DataFrame) -> DataFrame:
    """Compare each report's prior-year index with the index published the year before."""
    series_key = ("state_id", "county")
    lagged = project(
        counties,
        *PANEL_KEY,
        "prior_fy_fc_index_pct",
        previous_index=adjacent_period_value("fc_index", series_key, "fy", -1),
        previous_fy=adjacent_period_value("fy", series_key, "fy", -1),
    )
    status_expr = first_match(
        {
            "no_previous_row": "previous_fy IS NULL",
            "missing_value": "gap IS NULL",
            "same": "gap = 0",
        },
        "restated",
    )
    compared = project(
        lagged,
        "*",
        gap=round_float_noise("prior_fy_fc_index_pct - previous_index"),
        status=status_expr,
    )
    return compared.drop("previous_fy")
