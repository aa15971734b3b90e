"""Pack district rows into one row per name and id.

Id overrides, backfill, crosswalk, ledger and host counties all join on name or id. Packing a district's years first
means that each join shuffles its keys once instead of once per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.enrollment.cleaning import TOTAL_ONLY
from rollbook.enrollment.identity import NAME_ID_KEY
from rollbook.functions.text import comma_separated
from rollbook.operators.columns import aggregate, project

# Maximum rows a series collects from each of an office's sheets, even if a district is heavily duplicated.
ROWS_PER_SHEET = 2048


def pack(districts: DataFrame, measures: Sequence[str] = TOTAL_ONLY) -> DataFrame:
    """Collect the school year and ``measures`` of rows with the same name and id into the array ``years``.

    A name and id may be split across several series to bound the array size.
    """
    # Spark sorts to collect lists, and a leading hash key short-circuits most comparisons.
    series_no = f"xxhash64(name, district_id, office_id, row_no div {ROWS_PER_SHEET})"
    groups = project(districts, "*", series_no=series_no).groupBy(
        "series_no", *NAME_ID_KEY
    )
    return aggregate(
        groups,
        years=f"collect_list(struct({comma_separated(['school_year', *measures])}))",
    ).drop("series_no")


def unpack(series: DataFrame) -> DataFrame:
    """Explode ``years`` into one row per element."""
    return series.selectExpr("*", "inline(years)").drop("years")
