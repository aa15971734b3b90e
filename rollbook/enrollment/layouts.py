"""Recover sheets with extra columns by inferring which grade columns sum to the total.

A *block* is the set of rows in one sheet that share the same oversized width. A *layout* maps the expected columns to
cell positions, preserving order. Candidate layouts are generated from a bounded sample of each block and then validated
in Spark against all rows, so validity never depends on the sample. Sums cannot distinguish an id from another code, or
a name from a note, so valid layouts are ranked by how many of their names and ids appear in the state's other sheets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.enrollment.cleaning import (
    GRADES,
    IS_DATA_ROW,
    IS_DISTRICT,
    MEASURES,
    SHEET_KEY,
    SHEET_ROW_KEY,
    WIDTH_WITH_ID,
    parse_sheets,
    apply_id_overrides,
)
from rollbook.enrollment.identity import NAME_KEY, NAME_ID_KEY
from rollbook.functions.numbers import sum_expressions, finite, to_number
from rollbook.functions.text import trim_cell
from rollbook.functions.windows import over
from rollbook.operators.columns import aggregate, assign, project
from rollbook.operators.expansion import expand_rows
from rollbook.operators.joins import lookup_join, prefilter_by_keys
from rollbook.operators.screening import ValidationResult
from rollbook.session import materialize

BLOCK_KEY = (*SHEET_KEY, "width")

# Reported grade values are rounded, so their sum may differ from the total by this much.
SUM_TOLERANCE = 0.501

HAS_LETTER = "name RLIKE '[a-z]'"
GRADE_SUM = sum_expressions(f"coalesce({grade}, 0)" for grade in GRADES)
FITS_LAYOUT = f"coalesce({HAS_LETTER} AND adm_tot > 0 AND abs(adm_tot - {GRADE_SUM}) <= {SUM_TOLERANCE}, false)"

# A candidate layout must fit this fraction of the sample. The threshold is below 0.5 to allow for sampling error.
SAMPLE_ROWS = 256
MIN_FIT_RATIO = 0.35
SUBSETS_PER_TOTAL = 3

# Number of grade column subsets kept by the beam search. The search is exhaustive for up to four extra columns.
BEAM_WIDTH = 4096

LAYOUT_SCHEMA = pa.schema({"choice": pa.int32(), "positions": pa.list_(pa.int32())})


def recover_wide_rows(sheets: DataFrame, key_rules: DataFrame) -> ValidationResult:
    """Return cleaned district rows for blocks with a valid layout, and quarantine the rows of all other blocks.

    A row ``fits`` if its name contains a letter and its grades sum to a positive total. A layout is valid if more than
    half of its block's rows fit. ``positions`` are 1-based; a layout that starts with the name has no id column.
    """
    wide_rows = sheets.filter(f"{IS_DATA_ROW} AND size(cells) > {WIDTH_WITH_ID}")
    wide_rows = materialize(
        project(wide_rows, "state_id", *SHEET_ROW_KEY, "cells", width="size(cells)")
    )
    remapped = assign(
        lookup_join(wide_rows, _propose_layouts(wide_rows), BLOCK_KEY),
        cells="transform(positions, place -> cells[place - 1])",
    )
    candidates = materialize(
        project(
            parse_sheets(remapped, carry=["width", "choice", "positions"]).accepted,
            "*",
            fits=FITS_LAYOUT,
        )
    )

    known_districts = (
        prefilter_by_keys(
            parse_sheets(sheets, measures=()).accepted, candidates, NAME_KEY
        )
        .select(*NAME_ID_KEY)
        .distinct()
    )
    best_layouts = materialize(
        _select_best_valid_layout(
            candidates,
            aggregate(wide_rows.groupBy(*BLOCK_KEY), n_rows="count(*)"),
            materialize(known_districts),
        )
    )
    recovered = apply_id_overrides(
        lookup_join(candidates, best_layouts, [*BLOCK_KEY, "choice"], "left_semi"),
        key_rules,
    )
    rejected = project(
        lookup_join(wide_rows, best_layouts, BLOCK_KEY, "left_anti"),
        "*",
        reason="'no_valid_layout'",
    )
    return ValidationResult(
        recovered.unionByName(rejected, allowMissingColumns=True),
        columns=(
            *SHEET_ROW_KEY,
            "state_id",
            "positions",
            "fits",
            "district_id",
            "name",
            *MEASURES,
        ),
        evidence=(*SHEET_ROW_KEY, "state_id", "cells"),
    )


def _select_best_valid_layout(
    candidates: DataFrame, block_sizes: DataFrame, known_districts: DataFrame
) -> DataFrame:
    with_name_match = lookup_join(
        candidates,
        project(known_districts, *NAME_KEY, known_name="1").distinct(),
        NAME_KEY,
        "left",
    )
    scores = aggregate(
        lookup_join(
            with_name_match,
            project(known_districts, "*", known_id="1"),
            NAME_ID_KEY,
            "left",
        ).groupBy(*BLOCK_KEY, "choice"),
        n_fitting="count_if(fits)",
        familiarity="count(known_name) + count(known_id)",
    )
    valid_layouts = scores.join(block_sizes, list(BLOCK_KEY)).filter(
        "2 * n_fitting > n_rows"
    )
    return aggregate(
        valid_layouts.groupBy(*BLOCK_KEY),
        choice="min(struct(-familiarity, choice)).choice",
    )


def _propose_layouts(wide_rows: DataFrame) -> DataFrame:
    """Generate candidate layouts per block. Cells are passed to Python as numbers and name hashes (0 if not applicable)."""
    sampled_rows = project(
        wide_rows, "*", draw=f"row_number() {over(BLOCK_KEY, 'xxhash64(row_no)')}"
    ).filter(f"draw <= {SAMPLE_ROWS}")
    numbers = f"transform(transform(cells, cell -> {to_number('cell')}), x -> coalesce({finite('x')}, 0))"
    normalized_cells = f"transform(cells, cell -> {trim_cell('lower(cell)')})"
    name_hashes = f"transform({normalized_cells}, name -> IF({IS_DISTRICT} AND {HAS_LETTER}, xxhash64(name) | 1, 0))"
    sample_expr = f"sort_array(collect_list(struct(row_no, {numbers} AS figures, {name_hashes} AS names)))"
    samples = aggregate(
        sampled_rows.groupBy(*BLOCK_KEY), sample=sample_expr
    ).selectExpr(*BLOCK_KEY, "sample.figures", "sample.names")

    def enumerate_layouts(figures: list, names: list) -> Iterator[tuple]:
        return enumerate(infer_candidate_layouts(np.array(figures), np.array(names)))

    return expand_rows(samples, ["figures", "names"], enumerate_layouts, LAYOUT_SCHEMA)


def infer_candidate_layouts(
    values: np.ndarray, name_hashes: np.ndarray
) -> list[list[int]]:
    """Return layouts that fit at least ``MIN_FIT_RATIO`` of the rows, sorted by distinct fitting names, descending."""
    values, candidates = np.clip(values, -1e100, 1e100), []
    for name_idx in np.flatnonzero((name_hashes != 0).mean(axis=0) >= MIN_FIT_RATIO):
        for total_idx in range(name_idx + len(MEASURES), values.shape[1]):
            grade_values = values[:, name_idx + 1 : total_idx]
            totals = values[:, total_idx]
            sorted_values = np.sort(grade_values, axis=1)
            min_sums = sorted_values[:, : len(GRADES)].sum(axis=1)
            max_sums = sorted_values[:, -len(GRADES) :].sum(axis=1)
            feasible = (
                (name_hashes[:, name_idx] != 0)
                & (totals > 0)
                & (min_sums - 1 <= totals)
                & (totals <= max_sums + 1)
            )
            if feasible.mean() < MIN_FIT_RATIO:
                continue
            subsets = _search_subset_sums(grade_values[feasible], totals[feasible])
            fits = (
                np.abs(subsets @ grade_values.T - totals) <= SUM_TOLERANCE
            ) & feasible
            # Sums cannot tell a blank column from an empty grade, so break ties in favour of populated columns.
            for subset_idx in np.lexsort(
                [-(subsets @ (grade_values != 0).sum(axis=0)), -fits.sum(axis=1)]
            )[:SUBSETS_PER_TOTAL]:
                if fits[subset_idx].mean() >= MIN_FIT_RATIO:
                    positions = [
                        name_idx,
                        *(name_idx + 1 + np.flatnonzero(subsets[subset_idx])),
                        total_idx,
                    ]
                    score = (
                        len(set(name_hashes[fits[subset_idx], name_idx])),
                        fits[subset_idx].sum(),
                    )
                    candidates += [
                        (score, [*id_position, *positions])
                        for id_position in [[n] for n in range(name_idx)][::-1] or [[]]
                    ]
    return [
        [int(position) + 1 for position in positions]
        for _, positions in sorted(candidates, key=lambda entry: entry[0], reverse=True)
    ]


def _search_subset_sums(values: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return column subsets (one column per grade) whose sums approximate the totals, as one 0/1 mask per row.

    Solves an integer least squares problem by beam search. After QR decomposition, fixing a column adds an error term
    that later choices cannot change, so partial solutions can be ranked. Outlier rows are down-weighted first.
    """
    n_columns = values.shape[1]
    noise = SUM_TOLERANCE / 2
    prior_std = 0.5

    def triangularize(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        q, r = np.linalg.qr(
            np.vstack([values * weights[:, None], np.eye(n_columns) / prior_std])
        )
        return r, q.T @ np.concatenate(
            [totals * weights, np.full(n_columns, len(GRADES) / n_columns / prior_std)]
        )

    leverage = np.maximum(np.abs(values).sum(axis=1) / np.median(totals), noise)
    residuals = np.ones(len(totals))
    for _ in range(20):
        coefficients = np.linalg.lstsq(
            *triangularize((noise * residuals * leverage) ** -0.5)
        )[0]
        residuals = np.maximum(np.abs(values @ coefficients - totals), noise)
    r, targets = triangularize(1 / residuals)

    subsets = np.zeros((1, n_columns))
    squared_errors = np.zeros(1)
    for column in reversed(range(n_columns)):
        subsets = np.vstack([subsets, subsets + np.eye(1, n_columns, column)])
        squared_errors = (
            np.tile(squared_errors, 2) + (subsets @ r[column] - targets[column]) ** 2
        )
        n_missing = len(GRADES) - subsets.sum(axis=1)
        feasible_indices = np.flatnonzero((n_missing >= 0) & (n_missing <= column))
        beam_indices = feasible_indices[
            np.argsort(squared_errors[feasible_indices], kind="stable")[:BEAM_WIDTH]
        ]
        subsets = subsets[beam_indices]
        squared_errors = squared_errors[beam_indices]
    return subsets
