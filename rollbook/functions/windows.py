"""Window expressions for per-entity yearly series, where partition size is bounded by the number of years."""

from __future__ import annotations

from collections.abc import Sequence

from rollbook.functions.text import comma_separated

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(
    partition_by: Sequence[str], order_by: str | None = None, frame: str = ""
) -> str:
    """Build an ``OVER`` clause."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {comma_separated(partition_by)} {order_clause} {frame})"


def trailing_frame(window_rows: int) -> str:
    """Build a window frame of ``window_rows`` rows ending at the current row."""
    if window_rows < 1:
        raise ValueError(f"a window holds at least one row, not {window_rows}")
    return f"ROWS BETWEEN {window_rows - 1} PRECEDING AND CURRENT ROW"


def rolling_mean(
    value: str, partition_by: Sequence[str], order_by: str, window_rows: int
) -> str:
    """Return the mean of ``value`` over the last ``window_rows`` rows, or null if the window is incomplete or has nulls.

    The frame is row-based rather than range-based, so it can span a missing year.
    """
    window = over(partition_by, order_by, trailing_frame(window_rows))
    return f"IF(count({value}) {window} = {window_rows}, avg({value}) {window}, NULL)"


def adjacent_period_value(
    value: str, partition_by: Sequence[str], period: str, offset: int
) -> str:
    """Return ``value`` from the previous (``offset`` -1) or next (1) period, or null if that period is missing."""
    window_function = {-1: "lag", 1: "lead"}[offset]
    window = over(partition_by, period)
    return f"IF({window_function}({period}) {window} = {period} + {offset}, {window_function}({value}) {window}, NULL)"


def run_number(is_run_start: str, partition_by: Sequence[str], order_by: str) -> str:
    """Number consecutive runs from 1, starting a new run wherever ``is_run_start`` is true. Tied rows share a run."""
    return f"int(count_if({is_run_start}) {over(partition_by, order_by)})"
