"""Test recovery of series from their trailing means and of transfers held out from the ledger."""

import math
import shutil

import numpy as np
import pytest

from rollbook.operators.deconvolution import fit_series, invert_rolling_mean
from tests.building import land
from tests.comparing import assert_plan_scales, assert_rows, run_definition

POINTS_SCHEMA = "name string, year int, mean double, n int"
TRANSFER_KEY = ["state_id", "school_year", "from_county_id", "to_county_id"]

# Synthetic pupil transfer that persists for eight years.
PERSISTENT_SERIES = [0, 0, 0, 0, 60, 66, 57, 63, 72, 69, 60, 66, 0]


def trailing_means(values: list, width: int) -> list:
    return [
        np.mean(values[end - width : end]) if end >= width else math.nan
        for end in range(1, len(values) + 1)
    ]


def fitted(means: list, width: int = 3) -> np.ndarray:
    return fit_series(np.array([means]), np.full((1, len(means)), width))[0]


@pytest.mark.parametrize("width", [1, 2, 3, 4])
def test_recovers_series_from_exact_means(width):
    assert (
        np.rint(fitted(trailing_means(PERSISTENT_SERIES, width), width)).tolist()
        == PERSISTENT_SERIES
    )


@pytest.mark.parametrize("error", [-400, 2670, 10**6])
@pytest.mark.parametrize("place", [2, 7, 9])
def test_error_in_single_mean_does_not_propagate(place, error):
    means = trailing_means(PERSISTENT_SERIES, 3)
    means[place] += error
    assert np.abs(fitted(means) - PERSISTENT_SERIES).max() < 15


def test_recovers_single_year_outlier_without_affecting_other_years():
    values = [*PERSISTENT_SERIES[:8], 3000, *PERSISTENT_SERIES[9:]]
    assert np.rint(fitted(trailing_means(values, 3))).tolist() == values


def test_handles_mixed_series_lengths_window_sizes_and_invalid_means(spark):
    series = {
        "long": (PERSISTENT_SERIES, 3),
        "other window": (PERSISTENT_SERIES, 2),
        "short": ([0, 0, 0, -90], 3),
        None: ([40], 1),
    }
    rows = [
        (name, 2000 + 2 * position, float(mean), width)
        for name, (values, width) in series.items()
        for position, mean in enumerate(trailing_means(values, width))
    ]
    invalid_rows = [
        (1, 5.0, 2),
        (2, None, 2),
        (3, math.inf, 2),
        (4, 7.0, None),
        (5, 7.0, 0),
    ]
    points_df = spark.createDataFrame(
        rows[::-1] + [("silent", *row) for row in invalid_rows], POINTS_SCHEMA
    )
    actual = invert_rolling_mean(points_df, ["name"], "year", "mean", "n")
    assert_plan_scales(actual)
    expected = [
        (name, 2000 + 2 * n, x)
        for name, (values, _) in series.items()
        for n, x in enumerate(values)
    ]
    assert_rows(
        actual.selectExpr("name", "year", "int(rint(value))"),
        expected + [("silent", n, 0) for n, *_ in invalid_rows],
    )
    assert (
        invert_rolling_mean(points_df.limit(0), ["name"], "year", "mean", "n").count()
        == 0
    )


def get_effective_transfers(input_dir: str):
    """Sum the ledger's applied inter-county pupil transfers into a ``moved`` column, grouped by ``TRANSFER_KEY``."""
    entries = run_definition("ledger_audit", input_dir).query("status == 'applied'")
    entries = entries.assign(county_id=entries.district_id.str[:-1])
    outbound = entries.query("kind == 'transfer_out'").rename(
        columns={"county_id": "from_county_id"}
    )
    inbound = entries.query("kind == 'transfer_in'").rename(
        columns={"county_id": "to_county_id", "effect": "moved"}
    )
    transfers = inbound.merge(outbound[["entry_id", "from_county_id"]]).query(
        "from_county_id != to_county_id"
    )
    return transfers.groupby(TRANSFER_KEY, as_index=False).moved.sum()
