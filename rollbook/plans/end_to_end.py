"""End-to-end pipelines from raw inputs to final results, persisting each intermediate stage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrollment import discovery, identity
from rollbook.enrollment.cleaning import clean_sheets
from rollbook.enrollment.membership import Membership
from rollbook.enrollment.reissues import SHEET_COLUMNS
from rollbook.functions.text import quote
from rollbook.models import capacity
from rollbook.operators.columns import project
from rollbook.operators.screening import ValidationResult
from rollbook.plans.study import StudyDataset
from rollbook.reconciliation.comparison import (
    COMPARISON_COLUMNS,
    IS_DISCREPANCY,
    compare_membership,
)
from rollbook.reports import pages, panel
from rollbook.reports.profiles import DEFAULT_YEARS
from rollbook.session import run_in_parallel, materialize
from rollbook.sources.archives import get_latest_files
from rollbook.sources.tables import OutputTables, ResumableStages

RULE_TABLES = ("key_rules", "pupil_transfers", "pupil_adjustments")
REPORT_TABLES = ("report_plan", "report_rows", "report_fragments")


def archives_to_county_adm(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each county's three-year average membership from zipped workbooks.

    Writes ``archive_files``, ``archive_sheets`` and ``districts``, quarantining corrupt archives, years without
    exactly one readable workbook and rows with an unrecognized column count, then writes ``crosswalk`` and
    ``county_adm``. An interrupted run resumes from the last completed table.
    """
    study = StudyDataset(spark, input_dir)
    stages = _create_stages(study, output_dir, "zip_archives", *RULE_TABLES)
    return _build_county_tables(
        study, stages, _load_archived_sheets(study, stages), ["archive_sheets"]
    )[1]


def reports_to_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the typed panel of published values from positioned text fragments.

    Overwrites ``page_tables``, ``summaries`` and ``panel``. Pages with the wrong column count go to the
    ``page_tables`` quarantine.
    """
    study = StudyDataset(spark, input_dir)
    outputs = OutputTables(spark, output_dir)
    rows = outputs.publish("page_tables", _extract_page_tables(study))
    outputs.table("summaries").replace(
        panel.unpivot_summaries(panel.parse_report_rows(rows, plan=None).accepted)
    )
    return outputs.publish(
        "panel", panel.clean_panel(rows, plan=None).accepted, partition_by=["fy"]
    )


def model_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Fit the yearly regressions on all reports and compare each state's results across the given years.

    Overwrites ``page_tables``, the pooled ``panel``, and ``coefficients`` and ``fit_statistics`` for all years.
    """
    study = StudyDataset(spark, input_dir)
    outputs = OutputTables(spark, output_dir)
    pooled = outputs.publish(
        "panel",
        _build_pooled_panel(
            study, outputs.publish("page_tables", _extract_page_tables(study))
        ),
    )
    fits = materialize(capacity.yearly_fits(pooled))
    coefficients = outputs.publish("coefficients", capacity.coefficient_table(fits))
    statistics = outputs.publish("fit_statistics", capacity.fit_statistics(fits))
    return capacity.build_comparison_table(coefficients, statistics, years)


def verify_published_adm(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute membership from all sources and return the discrepancies with the published values.

    Validates every input schema first. Writes the same tables as ``archives_to_county_adm``, plus ``page_tables``,
    ``panel``, ``comparison`` and ``discrepancies``. An interrupted run resumes from the last completed table.
    """
    study = StudyDataset(spark, input_dir)
    stages = _create_stages(
        study, output_dir, "zip_archives", "sheet_rows", *RULE_TABLES, *REPORT_TABLES
    )

    def recompute_membership() -> list[DataFrame]:
        sheets = (
            study.read("sheet_rows")
            .selectExpr(*SHEET_COLUMNS)
            .union(_load_archived_sheets(study, stages))
        )
        return _build_county_tables(
            study, stages, sheets, ["archive_sheets", "sheet_rows"]
        )

    def build_published_panel() -> DataFrame:
        extracted_rows = stages.run(
            "page_tables",
            ["report_fragments", "report_plan"],
            lambda: _extract_page_tables(study),
        )
        return stages.run(
            "panel",
            ["page_tables", "report_rows"],
            lambda: _build_pooled_panel(study, extracted_rows),
            ["fy"],
        )

    def build_comparison() -> DataFrame:
        return compare_membership(published, crosswalk, averages).selectExpr(
            "source", *COMPARISON_COLUMNS
        )

    (crosswalk, averages), published = run_in_parallel(
        spark, recompute_membership, build_published_panel
    )
    comparison = stages.run("comparison", ["panel", "county_adm"], build_comparison)
    return stages.run(
        "discrepancies", ["comparison"], lambda: comparison.filter(IS_DISCREPANCY)
    )


def _create_stages(
    study: StudyDataset, output_dir: str | None, *inputs: str
) -> ResumableStages:
    study.check(*inputs)
    return ResumableStages(
        OutputTables(study.spark, output_dir), study.fingerprints(*inputs)
    )


def _load_archived_sheets(study: StudyDataset, stages: ResumableStages) -> DataFrame:
    archives = study.read("zip_archives")
    files = stages.run(
        "archive_files", ["zip_archives"], lambda: get_latest_files(archives)
    )
    sheets = stages.run(
        "archive_sheets",
        ["archive_files"],
        lambda: discovery.read_archived_sheets(archives, files),
    )
    return sheets.selectExpr(*SHEET_COLUMNS)


def _build_county_tables(
    study: StudyDataset, stages: ResumableStages, sheets: DataFrame, sources: list[str]
) -> list[DataFrame]:
    """Write the districts parsed from ``sheets`` and return the persisted crosswalk and county averages."""
    rules = study.key_rules
    districts = stages.run(
        "districts",
        [*sources, "key_rules"],
        lambda: clean_sheets(sheets, rules),
        ["school_year"],
    )

    def compute_averages() -> DataFrame:
        return Membership(districts, rules, study.ledger, ids_are_ruled=True).averages()

    return run_in_parallel(
        study.spark,
        lambda: stages.run(
            "crosswalk", ["districts"], lambda: identity.crosswalk(districts, rules)
        ),
        lambda: stages.run(
            "county_adm", ["districts", *RULE_TABLES], compute_averages, ["fy"]
        ),
    )


def _extract_page_tables(study: StudyDataset) -> ValidationResult:
    return pages.extract_report_tables(
        study.read("report_fragments"), study.read("report_plan")
    )


def _build_pooled_panel(
    study: StudyDataset, extracted_rows: DataFrame
) -> ValidationResult:
    """Clean ``report_rows`` and the ``extracted_rows`` from page text, and union them into one panel."""

    def clean_source(
        rows: DataFrame, plan: DataFrame | None, source: str
    ) -> ValidationResult:
        return panel.clean_panel(
            project(rows, "*", source=quote(source)), plan, carry=["source"]
        )

    report_result = clean_source(
        study.read("report_rows"), study.read("report_plan"), "rows"
    )
    return replace(
        report_result,
        rows=report_result.rows.unionByName(
            clean_source(extracted_rows, None, "fragments").rows
        ),
    )
