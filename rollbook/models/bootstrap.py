"""Wild bootstrap confidence intervals for the yearly coefficients (Wu, 1986; Liu, 1988).

Each replicate multiplies every residual by a random sign. Estimates are linear in revenue, so no refitting is needed:
a replicate's estimate is the original plus the signed sum of each row's residual times its sensitivity. These
sums can be computed block by block, and a row's signs depend only on the seed and the row key.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from rollbook.functions.text import comma_separated, quote
from rollbook.models.capacity import MODEL, get_valid_fits
from rollbook.models.diagnostics import (
    ESTIMATES,
    SENSITIVITY_COLUMNS,
    with_sensitivities,
)
from rollbook.operators.blocks import BLOCK_ROWS, map_blocks
from rollbook.operators.columns import aggregate, project
from rollbook.operators.least_squares import vector
from rollbook.reports.panel import REPORT_ROW_KEY, STATE_YEAR_KEY
from rollbook.session import materialize

REPLICATES = 500
INTERVAL = (0.025, 0.975)

# Generate signs for about this many rows at a time to limit memory usage to a few megabytes.
SIGN_CHUNK_ROWS = 1_000

# The increment and the mixing steps of the SplitMix64 generator (Steele, Lea and Flood, 2014).
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def _random_signs(row_seeds: np.ndarray, replicates: int) -> np.ndarray:
    """Generate independent random signs (Rademacher weights), one per replicate, along a new last axis."""
    counters = np.arange(1, replicates // 64 + 2, dtype=np.uint64)
    words = row_seeds.astype(np.uint64)[..., None] + counters * np.uint64(
        SPLITMIX_INCREMENT
    )
    for shift, multiplier in SPLITMIX_STEPS:
        words = (words ^ (words >> np.uint64(shift))) * np.uint64(multiplier)
    bits = np.unpackbits(words.astype("<u8").view(np.uint8), axis=-1, count=replicates)
    return (2 * bits.view(np.int8) - 1).astype(float)


def _replicate_shifts(blocks: np.ndarray, replicates: int) -> np.ndarray:
    """Compute each block's shift of each estimate per replicate. Each input row holds a seed followed by its effects."""
    chunks = np.array_split(blocks, 1 + blocks[:, :, 0].size // SIGN_CHUNK_ROWS, axis=1)
    shifts = sum(
        chunk[:, :, 1:].transpose(0, 2, 1) @ _random_signs(chunk[:, :, 0], replicates)
        for chunk in chunks
    )
    return shifts.reshape(len(blocks), -1)


def _summarize_shifts(blocks: np.ndarray, replicates: int) -> np.ndarray:
    """Compute the standard deviation and percentile interval of each term's shifts for single-block groups."""
    shifts = np.sort(_replicate_shifts(blocks, replicates).reshape(-1, replicates))
    positions = np.multiply(INTERVAL, replicates - 1)
    lower_idx = positions.astype(int)
    bounds = shifts[:, lower_idx] + (positions - lower_idx) * (
        shifts[:, lower_idx + 1] - shifts[:, lower_idx]
    )
    return np.column_stack([shifts.std(axis=1, ddof=1), bounds]).reshape(
        len(blocks), -1
    )


def _build_effect_blocks(
    panel: DataFrame, fits: DataFrame, seed: int, block_rows: int
) -> DataFrame:
    # Keep the top 53 bits of the hash, which a double can represent exactly.
    row_seed = f"shiftrightunsigned(xxhash64({int(seed)}L, {comma_separated(REPORT_ROW_KEY)}), 11)"
    effects_df = project(
        with_sensitivities(panel, fits),
        *STATE_YEAR_KEY,
        block_no=f"pmod({row_seed}, ceil(n / {int(block_rows)}))",
        effects=vector(
            [
                f"double({row_seed})",
                *(f"residual * {sensitivity}" for sensitivity in SENSITIVITY_COLUMNS),
            ]
        ),
    )
    return aggregate(
        effects_df.groupBy(*STATE_YEAR_KEY, "block_no"), block="collect_list(effects)"
    )


def _bootstrap_small_groups(blocks: DataFrame, replicates: int) -> DataFrame:
    summaries = map_blocks(blocks, partial(_summarize_shifts, replicates=replicates))
    terms = project(
        summaries,
        "*",
        term_order=f"explode(sequence(0, {len(SENSITIVITY_COLUMNS) - 1}))",
    )
    return project(
        terms,
        *STATE_YEAR_KEY,
        "term_order",
        boot_se="result[3 * term_order]",
        ends="slice(result, 3 * term_order + 2, 2)",
    )


def _bootstrap_large_groups(blocks: DataFrame, replicates: int) -> DataFrame:
    partial_sums = map_blocks(blocks, partial(_replicate_shifts, replicates=replicates))
    exploded_df = partial_sums.selectExpr(
        *STATE_YEAR_KEY, "posexplode(result) AS (cell, shift)"
    )
    shifts = aggregate(exploded_df.groupBy(*STATE_YEAR_KEY, "cell"), shift="sum(shift)")
    return aggregate(
        project(shifts, "*", term_order=f"int(cell div {replicates})").groupBy(
            *STATE_YEAR_KEY, "term_order"
        ),
        boot_se="stddev_samp(shift)",
        ends=f"percentile(shift, array({comma_separated(INTERVAL)}))",
    )


def bootstrap_intervals(
    panel: DataFrame,
    seed: int = 0,
    replicates: int = REPLICATES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute standard errors and 95% confidence intervals for every valid fit. ``panel`` is read more than once."""
    if replicates < 2:
        raise ValueError(f"a spread needs at least two replicates, not {replicates}")
    fits = materialize(get_valid_fits(panel))
    small_fits = fits.filter(f"n <= {block_rows}")
    large_fits = fits.filter(f"n > {block_rows}")
    summaries = _bootstrap_small_groups(
        _build_effect_blocks(panel, small_fits, seed, block_rows), replicates
    )
    if not large_fits.isEmpty():
        summaries = summaries.union(
            _bootstrap_large_groups(
                _build_effect_blocks(panel, large_fits, seed, block_rows), replicates
            )
        )
    return project(
        summaries.join(fits, list(STATE_YEAR_KEY)),
        *STATE_YEAR_KEY,
        term=f"{vector([quote(term) for term in MODEL.terms])}[term_order]",
        estimate=f"{vector(ESTIMATES)}[term_order]",
        boot_se="boot_se",
        ci_low="estimate + ends[0]",
        ci_high="estimate + ends[1]",
    )
