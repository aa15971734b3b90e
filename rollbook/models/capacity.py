"""The fiscal capacity formula: one regression of revenue per pupil for each state and fiscal year."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rollbook.functions.conditions import all_present
from rollbook.functions.distributions import p_value
from rollbook.functions.numbers import number_text
from rollbook.functions.text import comma_separated, quote
from rollbook.functions.windows import over
from rollbook.operators.columns import aggregate, pivot_periods, project
from rollbook.operators.joins import lookup_join, with_percent_of_group
from rollbook.operators.least_squares import LinearModel, prediction
from rollbook.reports.panel import REPORT_ROW_KEY, STATE_YEAR_KEY
from rollbook.session import materialize

MODEL = LinearModel(
    "rev_pp",
    ("prop_pp", "sales_pp", "pci", "res_farm_assess_ratio_pct", "adm_pop_ratio_pct"),
)
PER_PUPIL = ("rev_pp", "prop_pp", "sales_pp")

# A fit is displayed if it has more rows than terms, but is used downstream only if it is valid.
MIN_SHOWN_ROWS = len(MODEL.terms) + 1
MIN_VALID_FIT_ROWS = 10
IS_VALID_FIT = f"(n >= {MIN_VALID_FIT_ROWS} AND n_terms > size(slopes) AND rss > 0)"

ADJUSTED_R2 = "1 - try_divide(rss * (n - 1), tss * df)"
FOOTER_TERM = "adj. R square"


def yearly_fits(panel: DataFrame) -> DataFrame:
    """Fit the model for every state-year with at least one complete row."""
    return MODEL.fit(panel, STATE_YEAR_KEY)


def get_valid_fits(panel: DataFrame) -> DataFrame:
    """Return the fits with enough rows, no dropped predictors and a positive residual sum of squares."""
    return yearly_fits(panel).filter(IS_VALID_FIT)


def estimates(fits: DataFrame) -> DataFrame:
    """Return the coefficient estimate and sample size for each term."""
    return MODEL.coefficients(fits, [*STATE_YEAR_KEY, "n"]).selectExpr(
        *STATE_YEAR_KEY, "term", "n", "estimate"
    )


def coefficient_table(fits: DataFrame, model: LinearModel = MODEL) -> DataFrame:
    """Return the estimate, classical standard error, t-value and two-sided p-value for each term."""
    terms = model.coefficients(fits, [*STATE_YEAR_KEY, "df"])
    return terms.withColumn("p_value", p_value("t_value", "df")).drop("df")


def fit_statistics(fits: DataFrame) -> DataFrame:
    """Return the R-squared, adjusted R-squared and residual standard error for each fit."""
    return project(
        fits,
        *STATE_YEAR_KEY,
        "n",
        "n_terms",
        "df",
        r2="1 - try_divide(rss, tss)",
        adj_r2=ADJUSTED_R2,
        sigma="sqrt(try_divide(rss, df))",
        sound=IS_VALID_FIT,
    )


def build_comparison_table(
    coefficients: DataFrame, statistics: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Build a per-state table of 'estimate/t' cells by term and year, with an adjusted R-squared footer row."""
    displayed_fits = statistics.filter(f"n >= {MIN_SHOWN_ROWS}")
    terms = project(
        coefficients.join(displayed_fits, list(STATE_YEAR_KEY), "left_semi"),
        *STATE_YEAR_KEY,
        "term",
        "term_order",
        cell=f"concat({number_text('estimate')}, '/', {number_text('t_value')})",
    )
    footer = project(
        displayed_fits,
        *STATE_YEAR_KEY,
        term=quote(FOOTER_TERM),
        term_order=str(len(MODEL.terms)),
        cell=number_text("adj_r2"),
    )
    return pivot_periods(
        terms.unionByName(footer), ["state_id", "term", "term_order"], "cell", years
    )


def pupil_weighted_coefficients(panel: DataFrame) -> DataFrame:
    """Estimate the yearly coefficients with counties weighted by pupil count. ``panel`` is read twice."""
    valid_df = panel.filter(f"{MODEL.is_complete} AND adm > 0")
    fits = MODEL.solve(
        MODEL.weighted_moments(
            lookup_join(valid_df, get_valid_fits(valid_df), STATE_YEAR_KEY),
            STATE_YEAR_KEY,
            "adm",
        )
    )
    terms = MODEL.coefficients(fits, [*STATE_YEAR_KEY, "n"])
    return terms.selectExpr(
        *STATE_YEAR_KEY, "term", "n", "estimate", "std_error", "t_value"
    )


def recomputed_capacity(panel: DataFrame) -> DataFrame:
    """Recompute per-pupil capacity, total capacity and the index from the model. ``panel`` is read three times."""
    fits = materialize(
        get_valid_fits(panel).selectExpr(*STATE_YEAR_KEY, "intercept", "slopes")
    )
    scored_df = project(
        lookup_join(panel.filter(all_present(MODEL.predictors)), fits, STATE_YEAR_KEY),
        "*",
        fc_pp_calculated=MODEL.fitted,
        tot_fc_calculated="fc_pp_calculated * adm",
    )
    shares = with_percent_of_group(
        scored_df, ["report_id"], "tot_fc_calculated", "index_calculated"
    )
    measure_cols = (
        "fc_pp",
        "fc_pp_calculated",
        "tot_fc_calculated",
        "fc_index",
        "index_calculated",
    )
    return shares.selectExpr(*REPORT_ROW_KEY, *STATE_YEAR_KEY, "county", *measure_cols)


def index_with_recomputed_adm(comparison: DataFrame) -> DataFrame:
    """Compute each county's index with the published membership (ADM) and with the recomputed ADM used throughout.

    Includes only rows that match exactly one county, and only state-years in which both fits are valid.
    """
    id_cols = (*REPORT_ROW_KEY, *STATE_YEAR_KEY, "county_id")
    match_counts_df = project(
        comparison.filter(f"{MODEL.is_complete} AND adm >= 1"),
        "*",
        n=f"count(*) {over(REPORT_ROW_KEY)}",
    )
    valid_df = match_counts_df.filter("n = 1 AND adm_calculated >= 1")
    inputs_df = materialize(
        valid_df.selectExpr(*id_cols, *MODEL.variables, "adm", "adm_calculated")
    )

    published = {name: name for name in (*MODEL.variables, "adm")}
    restated = {
        **published,
        **{name: f"({name} * (adm / adm_calculated))" for name in PER_PUPIL},
        "adm_pop_ratio_pct": "(adm_pop_ratio_pct / (adm / adm_calculated))",
        "adm": "adm_calculated",
    }
    versions = {"index_before": published, "index_after": restated}

    def build_index_expr(version: str) -> str:
        exprs = versions[version]
        fitted = prediction(
            f"{version}.intercept",
            f"{version}.slopes",
            map(exprs.get, MODEL.predictors),
        )
        return f"try_divide(100 * {fitted} * {exprs['adm']}, {version}.capacity)"

    scored_df = lookup_join(
        inputs_df, _fit_versions(inputs_df, versions), STATE_YEAR_KEY
    )
    return project(
        scored_df,
        *id_cols,
        **{version: build_index_expr(version) for version in versions},
    )


def _fit_versions(
    inputs_df: DataFrame, versions: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return each version's coefficients and total ``capacity`` for the state-years in which all fits are valid.

    A single aggregation fits all versions. Capacity is linear in the predictors, so its total needs no second pass.
    """
    stack_args = comma_separated(
        comma_separated([quote(version), *exprs.values()])
        for version, exprs in versions.items()
    )
    stacked_df = inputs_df.selectExpr(
        *STATE_YEAR_KEY,
        f"stack({len(versions)}, {stack_args}) AS (version, {comma_separated(MODEL.variables)}, adm)",
    )
    weighted_sums = {f"total_{name}": f"sum(adm * {name})" for name in MODEL.predictors}
    fits = MODEL.solve(
        MODEL.moments(
            stacked_df, [*STATE_YEAR_KEY, "version"], pupils="sum(adm)", **weighted_sums
        )
    )
    fit_struct = f"struct(intercept, slopes, {prediction('intercept * pupils', 'slopes', weighted_sums)} AS capacity)"
    pivoted_df = aggregate(
        fits.filter(IS_VALID_FIT).groupBy(*STATE_YEAR_KEY),
        **{
            version: f"max(IF(version = {quote(version)}, {fit_struct}, NULL))"
            for version in versions
        },
    )
    return pivoted_df.filter(all_present(versions))
