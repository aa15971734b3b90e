"""Optimal piecewise linear segmentation of many short series, using dynamic programming in Spark SQL.

Running regressions give the cost of every candidate segment. These costs determine, for each segment count and start
row, the minimum cost of covering the rest of the series (Bellman, "On the Approximation of Curves by Line Segments
Using Dynamic Programming", 1961). All steps share one partitioning by series, so the length of a series must be
bounded by the number of calendar periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.numbers import INFINITY
from rollbook.functions.windows import over
from rollbook.operators.columns import aggregate, compute_once, project

# Segmentations whose costs are within this tolerance of the minimum are treated as ties.
COST_TOLERANCE = 1e-9


def fit_linear_segments(
    df: DataFrame, keys: Sequence[str], x: str, y: str, penalty: float, min_rows: int
) -> DataFrame:
    """Fit segments of at least ``min_rows`` rows, minimizing the residual sum of squares plus ``penalty`` per segment.

    Each output row has the ``segment`` number, ``n_rows``, and the endpoints ``first_x``, ``last_x``, ``first_y`` and
    ``last_y`` of that segment's least squares line. Ties are broken by fewer segments, then by the earlier breakpoint
    at the first difference. ``x`` must be unique within a series, and inputs must be non-null. A series too short for
    one segment produces no rows.
    """
    if min_rows < 2:
        raise ValueError("a line needs at least two rows")
    candidates = _candidate_lines(project(df, *keys, x=x, y=y), keys, penalty, min_rows)
    per_start = aggregate(
        candidates.groupBy(*keys, "n", "start"), own="sort_array(collect_list(line))"
    )
    series = aggregate(
        per_start.groupBy(*keys, "n"),
        lines="sort_array(collect_list(struct(start, own))).own",
    )

    # rest[m][i] is the minimum cost of covering the rows from i onward with exactly m segments.
    min_cost = f"coalesce(array_min(transform(get(lines, i), l -> l.cost + known[m - 1][l.stop])), {INFINITY})"
    cost_table = f"""aggregate(sequence(1, int(n div {min_rows})), array(array_append(array_repeat({INFINITY}, n), 0D)),
        (known, m) -> array_append(known, transform(sequence(0, n), i -> {min_cost})))"""
    solved = compute_once(series, rest=cost_table)
    bounded = compute_once(
        solved, most=f"array_min(transform(rest, costs -> costs[0])) + {COST_TOLERANCE}"
    )
    counted = compute_once(
        bounded,
        n_segments="int(array_position(transform(rest, c -> c[0] <= most), true)) - 1",
    )

    # Reconstruct the solution, ending each segment as early as the remaining cost slack allows.
    excess = "(l.cost + rest[m - 1][l.stop] - rest[m][done.stop])"
    next_state = f"struct(l.stop AS stop, done.slack - {excess} AS slack, array_append(done.chosen, l) AS chosen)"
    initial_state = "struct(0 AS stop, most - rest[n_segments][0] AS slack, slice(lines[0], 1, 0) AS chosen)"
    solution = f"""aggregate(sequence(n_segments, 1, -1), {initial_state},
        (done, m) -> transform(filter(lines[done.stop], l -> {excess} <= done.slack), l -> {next_state})[0]).chosen"""
    segments = counted.selectExpr(*keys, f"posexplode({solution}) AS (place, line)")
    return segments.selectExpr(*keys, "place + 1 AS segment", "line.*").drop(
        "stop", "cost"
    )


def _candidate_lines(
    points: DataFrame, keys: Sequence[str], penalty: float, min_rows: int
) -> DataFrame:
    """Fit a least squares ``line`` to every zero-based range [``start``, ``stop``) of at least ``min_rows`` rows."""
    numbered = project(
        points,
        "*",
        stop=f"row_number() {over(keys, 'x')}",
        n=f"int(count(*) {over(keys)})",
    )
    spans = project(numbered, "*", start="explode(sequence(0, stop - 1))")
    window = over([*keys, "start"], "stop", "ROWS UNBOUNDED PRECEDING")
    running_aggs = {"first_x": "min(x)", "mean_x": "avg(x)", "mean_y": "avg(y)"}
    running_aggs |= {"sxx": "var_pop(x)", "sxy": "covar_pop(x, y)", "syy": "var_pop(y)"}
    stats = project(
        spans, "*", **{name: f"{expr} {window}" for name, expr in running_aggs.items()}
    )
    line = f"""struct(
        stop, (stop - start) * (syy - sxy * sxy / sxx) + {float(penalty)}D AS cost, first_x, x AS last_x,
        stop - start AS n_rows, mean_y + sxy / sxx * (first_x - mean_x) AS first_y,
        mean_y + sxy / sxx * (x - mean_x) AS last_y)"""
    return project(
        stats.filter(f"stop - start >= {int(min_rows)}"), *keys, "n", "start", line=line
    )
