"""Reconstruct the table on each page from positioned text fragments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.windows import PRECEDING_ROWS_FRAME, over, run_number
from rollbook.operators.columns import aggregate, compute_once, project
from rollbook.operators.joins import broadcast_if_small, lookup_join
from rollbook.operators.ordering import with_position, with_preceding
from rollbook.operators.screening import ValidationResult
from rollbook.reports.panel import (
    HAS_REPORT_WIDTH,
    PAGE_KEY,
    REPORT_ROW_KEY,
    STATE_YEAR_KEY,
    filter_planned_pages,
)
from rollbook.session import materialize

# A vertical gap of more than this many points between consecutive fragments starts a new line.
LINE_GAP = 2.0

# Lines with fewer fragments are treated as titles, prose or footers.
MIN_LINE_FRAGMENTS = 6

# A page with more fragments than this is processed across multiple tasks.
PAGE_FRAGMENTS = 100_000

# Builds a line's cell array from ``texts``, a map of column number to text.
CELLS_EXPR = (
    "transform(sequence(1, width), n -> coalesce(try_element_at(texts, n), ''))"
)


def page_tables(
    fragments: DataFrame,
    line_gap: float = LINE_GAP,
    min_fragments: int = MIN_LINE_FRAGMENTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row of ``cells`` per table line, filling missing cells with empty strings.

    Regular pages are shuffled once; deduplication of overprinted fragments and all later steps reuse that
    partitioning. ``fragments`` is scanned once up front to find pages too large for a single task. The
    ``carry`` columns are passed through and must be constant within a page.
    """
    page_sizes = aggregate(fragments.groupBy(*PAGE_KEY), n_fragments="count(*)")
    oversized_pages = page_sizes.filter(f"n_fragments > {PAGE_FRAGMENTS}")
    non_blank = fragments.filter("trim(text) != ''").selectExpr(
        *PAGE_KEY, *carry, "x0", "x1", "y", "text"
    )

    def build_grids_by_page(page_fragments: DataFrame) -> DataFrame:
        line_fragments = _detect_table_lines(
            page_fragments.repartition(*PAGE_KEY).distinct(), line_gap, min_fragments
        )
        return _build_grid(_assign_columns(line_fragments), carry)

    if oversized_pages.isEmpty():
        return build_grids_by_page(non_blank)

    oversized_pages = broadcast_if_small(materialize(oversized_pages))
    regular, oversized = (
        non_blank.join(oversized_pages, list(PAGE_KEY), how)
        for how in ("left_anti", "left_semi")
    )
    cell_fragments = _assign_columns_distributed(
        _detect_table_lines_distributed(
            materialize(oversized.distinct()), line_gap, min_fragments
        )
    )
    return build_grids_by_page(regular).union(
        _build_grid_distributed(cell_fragments, carry)
    )


def _build_grid(cell_fragments: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Collect and sort each line's fragments, then split them into cells at column boundaries."""
    line_key = [*REPORT_ROW_KEY, *carry]
    sorted_fragments_expr = "sort_array(collect_list(struct(column_no, x0, x1, text)))"
    lines = aggregate(
        cell_fragments.groupBy(*line_key, "width"), pieces=sorted_fragments_expr
    )
    is_boundary = (
        "get(pieces, n - 1).column_no IS DISTINCT FROM get(pieces, n).column_no"
    )
    with_boundaries = compute_once(
        lines, cuts=f"filter(sequence(0, size(pieces)), n -> {is_boundary})"
    )
    concat_expr = "array_join(transform(sequence(start, cuts[i + 1] - 1), n -> pieces[n].text), ' ')"
    cell_expr = f"struct(pieces[start].column_no, IF(cuts[i + 1] = start + 1, pieces[start].text, {concat_expr}))"
    texts_expr = f"map_from_entries(transform(slice(cuts, 1, size(cuts) - 1), (start, i) -> {cell_expr}))"
    return project(
        compute_once(with_boundaries, texts=texts_expr), *line_key, cells=CELLS_EXPR
    )


def _build_grid_distributed(
    cell_fragments: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Like ``_build_grid``, but aggregate by cell first to avoid collecting a line's fragments in one group."""
    line_key = [*REPORT_ROW_KEY, *carry]
    cells = aggregate(
        cell_fragments.groupBy(*line_key, "width", "column_no"),
        text="array_join(sort_array(collect_list(struct(x0, x1, text))).text, ' ')",
    )
    lines = aggregate(
        cells.groupBy(*line_key, "width"),
        texts="map_from_entries(collect_list(struct(column_no, text)))",
    )
    return project(lines, *line_key, cells=CELLS_EXPR)


def extract_report_tables(fragments: DataFrame, plan: DataFrame) -> ValidationResult:
    """Extract table lines from the planned pages, with their state and fiscal year.

    Lines from pages with the wrong number of columns are quarantined.
    """
    lines = page_tables(filter_planned_pages(fragments, plan), carry=STATE_YEAR_KEY)
    return ValidationResult(
        project(lines, "*", reason=f"IF({HAS_REPORT_WIDTH}, NULL, 'wrong_width')"),
        lines.columns,
        lines.columns,
    )


def planned_tables(fragments: DataFrame, plan: DataFrame) -> ValidationResult:
    """Extract table lines of any width from the planned pages.

    A delivered report's planned pages are quarantined if they contain no table lines.
    """
    lines = page_tables(filter_planned_pages(fragments, plan))
    delivered_reports = plan.join(
        fragments.select("report_id").distinct(), "report_id"
    ).filter("first_page <= last_page")
    planned_pages = project(
        delivered_reports, "report_id", page="explode(sequence(first_page, last_page))"
    )
    materialized_lines = materialize(lines)
    pages_without_table = planned_pages.join(
        materialized_lines.select(*PAGE_KEY).distinct(), list(PAGE_KEY), "left_anti"
    )
    rows = materialized_lines.unionByName(
        project(pages_without_table, "*", reason="'no_table'"), allowMissingColumns=True
    )
    return ValidationResult(rows, lines.columns, PAGE_KEY)


def _detect_table_lines(
    pieces: DataFrame, line_gap: float, min_fragments: int
) -> DataFrame:
    """Keep fragments on lines with at least ``min_fragments``, and number those lines from the top as ``row_no``."""
    with_line_breaks = project(
        pieces, "*", steps_down=f"y - lag(y) {over(PAGE_KEY, 'y')} > {float(line_gap)}D"
    )
    with_lines = project(
        with_line_breaks, "*", line=run_number("steps_down", PAGE_KEY, "y")
    )
    line_window = over(PAGE_KEY, "line", "RANGE BETWEEN CURRENT ROW AND CURRENT ROW")
    table_fragments = project(
        with_lines, "*", n_pieces=f"count(*) {line_window}"
    ).filter(f"n_pieces >= {int(min_fragments)}")
    return project(
        table_fragments,
        *pieces.columns,
        row_no=f"dense_rank() {over(PAGE_KEY, 'line')}",
    )


def _assign_columns(pieces: DataFrame) -> DataFrame:
    """Merge overlapping or touching x intervals into columns, adding ``column_no`` and the page's ``width``."""
    preceding_max_x1 = f"max(x1) {over(PAGE_KEY, 'x0', PRECEDING_ROWS_FRAME)}"
    with_column_starts = project(
        pieces, "*", opens_column=f"coalesce(x0 > {preceding_max_x1}, true)"
    )
    page_window = over(
        PAGE_KEY, "x0", "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return project(
        with_column_starts,
        "*",
        column_no=run_number("opens_column", PAGE_KEY, "x0"),
        width=f"int(count_if(opens_column) {page_window})",
    )


def _detect_table_lines_distributed(
    pieces: DataFrame, line_gap: float, min_fragments: int
) -> DataFrame:
    """Like ``_detect_table_lines``, but across tasks: number a page's distinct ``y`` values and join them back."""
    y_positions = with_preceding(
        aggregate(pieces.groupBy(*PAGE_KEY, "y"), n_pieces="count(*)"),
        PAGE_KEY,
        "y",
        "max",
        "y",
    )
    with_line_breaks = project(
        y_positions,
        *PAGE_KEY,
        "y",
        "n_pieces",
        starts=f"coalesce(y - preceding > {float(line_gap)}D, true)",
    )
    with_lines = materialize(_with_run_numbers(with_line_breaks, "y", "line"))
    line_sizes = aggregate(
        with_lines.groupBy(*PAGE_KEY, "line"), n_pieces="sum(n_pieces)"
    )
    table_lines = with_position(
        line_sizes.filter(f"n_pieces >= {int(min_fragments)}"), ["line"], PAGE_KEY
    )
    row_lookup = project(
        lookup_join(with_lines, table_lines, [*PAGE_KEY, "line"]),
        *PAGE_KEY,
        "y",
        row_no="int(position)",
    )
    return materialize(lookup_join(pieces, row_lookup, [*PAGE_KEY, "y"]))


def _assign_columns_distributed(pieces: DataFrame) -> DataFrame:
    """Like ``_assign_columns``, but across tasks: number a page's distinct left edges and join them back."""
    left_edges = with_preceding(
        aggregate(pieces.groupBy(*PAGE_KEY, "x0"), x1="max(x1)"),
        PAGE_KEY,
        "x0",
        "max",
        "x1",
    )
    with_column_starts = project(
        left_edges, *PAGE_KEY, "x0", starts="coalesce(x0 > preceding, true)"
    )
    columns = materialize(_with_run_numbers(with_column_starts, "x0", "column_no"))
    column_lookup = lookup_join(
        columns, aggregate(columns.groupBy(*PAGE_KEY), width="max(column_no)"), PAGE_KEY
    )
    return lookup_join(pieces, column_lookup, [*PAGE_KEY, "x0"])


def _with_run_numbers(rows: DataFrame, order: str, name: str) -> DataFrame:
    with_prefix_sum = with_preceding(rows, PAGE_KEY, order, "sum", "int(starts)")
    return project(
        with_prefix_sum, "*", **{name: "int(coalesce(preceding, 0) + int(starts))"}
    ).drop("starts", "preceding")
