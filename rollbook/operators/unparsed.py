"""Profile and quarantine the cells that parse to null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rollbook.functions.numbers import total
from rollbook.functions.text import comma_separated, quote, trim_cell
from rollbook.operators.columns import aggregate, project

PROFILE_KEY = ("source", "period", "variable")


def count_parse_outcomes(
    df: DataFrame,
    source: str,
    period: str,
    location_cols: Sequence[str],
    raw_cols: Mapping[str, str],
) -> DataFrame:
    """Count cells per ``period`` and variable, keeping each unparsed cell separate with its raw ``text``.

    ``df`` holds each variable's parsed value, and ``raw_cols`` maps each variable to its raw text. A single pass
    yields both the profile and the quarantine. Rows with no nulls are counted per row rather than per cell.
    """
    blank_flags = (
        f"{name} IS NULL AND {trim_cell(raw)} IS NULL" for name, raw in raw_cols.items()
    )
    texts = (
        f"IF({name} IS NULL AND {trim_cell(raw)} IS NOT NULL, {raw}, NULL)"
        for name, raw in raw_cols.items()
    )
    has_null = " OR ".join(f"{name} IS NULL" for name in raw_cols)
    outcomes = project(
        df,
        period=period,
        blank=f"IF({has_null}, array({comma_separated(blank_flags)}), array())",
        text=f"IF({has_null}, array({comma_separated(texts)}), array())",
        location=f"IF(array_max(text) IS NULL, NULL, to_json(struct({comma_separated(location_cols)})))",
    )
    counts = aggregate(
        outcomes.groupBy("period", "blank", "text", "location"), n="count(*)"
    )
    labelled = project(
        counts,
        "*",
        source=quote(source),
        variable=f"array({comma_separated(map(quote, raw_cols))})",
    )
    return labelled.selectExpr(
        "source", "period", "location", "n", "inline(arrays_zip(variable, blank, text))"
    )


def unparsed_cells(outcomes: DataFrame) -> DataFrame:
    """Return each non-blank cell that failed to parse as a number, with its location."""
    return outcomes.filter("text IS NOT NULL").selectExpr(
        *PROFILE_KEY, "location", "text"
    )


def profile(outcomes: DataFrame) -> DataFrame:
    """Count total, blank and unparsed cells per variable and period, and report the most frequent unparsed text."""
    text_counts = aggregate(
        outcomes.groupBy(*PROFILE_KEY, "text"),
        n="sum(n)",
        n_blank=total("n", where="blank"),
    )
    return aggregate(
        text_counts.groupBy(*PROFILE_KEY),
        n_cells="sum(n)",
        n_blank="sum(n_blank)",
        n_unparsed=total("n", where="text IS NOT NULL"),
        top_text="min(IF(text IS NULL, NULL, struct(-n, text))).text",
    )
