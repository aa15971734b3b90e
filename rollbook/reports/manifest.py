"""Match report files to the manually maintained plan, and audit that plan against the delivered pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.conditions import first_match
from rollbook.functions.numbers import total
from rollbook.functions.paths import depth
from rollbook.functions.text import quote
from rollbook.operators.columns import aggregate, project
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import with_position
from rollbook.reports.panel import HAS_REPORT_WIDTH, IN_PAGE_RANGE, PAGE_KEY

STORE_FOLDER = "reports"


def report_manifest(listing: DataFrame, plan: DataFrame) -> DataFrame:
    """Match each office's files to its planned reports by position.

    If an office's file and report counts differ, it gets a single ``count_mismatch`` row instead.
    """
    is_report = f"startswith(path, {quote(STORE_FOLDER + '/')}) AND {depth('path')} = 2"
    files = with_position(
        listing.filter(is_report).selectExpr("office_id", "path").distinct(),
        ["path"],
        ["office_id"],
    )
    planned_reports = with_position(plan, ["fy", "report_id"], ["office_id"])

    matched = project(
        files.join(planned_reports, ["office_id", "position", "group_size"]),
        "office_id",
        "int(position) AS position",
        "path",
        "report_id",
        "fy",
        "first_page",
        "last_page",
        n_files="group_size",
        n_planned="group_size",
        status="'ok'",
    )
    file_counts = project(
        files.filter("position = 1"), "office_id", n_files="group_size"
    )
    office_counts = file_counts.join(
        planned_reports.filter("position = 1"), "office_id", "left"
    )
    count_mismatches = project(
        office_counts.filter("NOT n_files <=> group_size"),
        "office_id",
        "n_files",
        position="0",
        n_planned="coalesce(group_size, 0)",
        status="'count_mismatch'",
    )
    return matched.unionByName(count_mismatches, allowMissingColumns=True)


def build_page_range_audit(report_rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Count missing pages, malformed rows and table rows outside the page range for each planned report."""
    page_counts = aggregate(
        report_rows.groupBy(*PAGE_KEY),
        n_rows="count(*)",
        n_table_rows=f"count_if({HAS_REPORT_WIDTH})",
    )
    # Append each plan row with a null page so that reports with no rows still appear in the aggregation.
    pages_with_plan = lookup_join(page_counts, plan, ["report_id"]).unionByName(
        plan, allowMissingColumns=True
    )
    report_stats = aggregate(
        pages_with_plan.groupBy("report_id", "state_id", "fy"),
        pages_planned="max(greatest(bigint(last_page) - first_page + 1, 0))",
        pages_found=f"count_if({IN_PAGE_RANGE})",
        rows_inside=total("n_rows", where=IN_PAGE_RANGE),
        rows_wrong_width=total("n_rows - n_table_rows", where=IN_PAGE_RANGE),
        table_rows_outside=total("n_table_rows", where=f"NOT {IN_PAGE_RANGE}"),
        n_pages="count(page)",
    )
    passes_audit = "pages_found = pages_planned AND rows_wrong_width = 0 AND table_rows_outside = 0"
    return project(
        report_stats,
        "report_id",
        "state_id",
        "fy",
        "pages_planned",
        "pages_planned - pages_found AS pages_missing",
        "rows_inside",
        "rows_wrong_width",
        "table_rows_outside",
        status=first_match(
            {"no_rows": "n_pages = 0", "ok": passes_audit}, default="check"
        ),
    )
