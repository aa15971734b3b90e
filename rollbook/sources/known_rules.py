"""Predefined rule tables for Tennessee, whose state-run and charter schools are not reported by physical location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.inputs import SCHEMAS

DAVIDSON, SHELBY = "190", "792"

# (kind, lookup, target) rules for Shelby's two IDs, two extra counties, and the state-run district's host county.
KEY_RULES = (
    ("district_id", "shelby county", SHELBY),
    ("crosswalk", "shelby county", "790"),
    ("crosswalk", "state", "980"),
    ("county_id", "985", "79"),
)

# Pupils of the state-run district who attend school in Davidson rather than Shelby, by school year.
TRANSFERS = {
    2013: 103,
    2014: 177,
    2015: 273,
    2016: 359,
    2017: 332,
    2018: 327,
    2019: 302,
    2020: 337,
    2021: 326,
    2022: 229,
    2023: 229,
    2024: 249,
}

# Charter school pupils by stage, district and school year. Stage 1 schools were authorised by the state board,
# and stage 2 schools by the charter commission.
ADDITIONS = {
    (1, DAVIDSON): {2019: 144, 2020: 425, 2021: 694},
    (1, SHELBY): {2018: 156, 2019: 305, 2020: 416, 2021: 565},
    (2, DAVIDSON): {2022: 1275, 2023: 1930, 2024: 2674},
    (2, SHELBY): {2022: 500, 2023: 1758, 2024: 2122},
}


def build_tennessee_rules(spark: SparkSession, state_id: int) -> dict[str, DataFrame]:
    """Build the ``key_rules``, ``pupil_transfers`` and ``pupil_adjustments`` tables for the given ``state_id``."""
    rows_by_table = {
        "key_rules": KEY_RULES,
        "pupil_transfers": [
            (year, SHELBY, DAVIDSON, float(pupils))
            for year, pupils in TRANSFERS.items()
        ],
        "pupil_adjustments": [
            (stage, 1, district_id, year, float(pupils))
            for (stage, district_id), pupils_by_year in ADDITIONS.items()
            for year, pupils in pupils_by_year.items()
        ],
    }
    return {
        name: spark.createDataFrame(
            [(row_id, state_id, *row) for row_id, row in enumerate(rows, 1)],
            SCHEMAS[name],
        )
        for name, rows in rows_by_table.items()
    }
