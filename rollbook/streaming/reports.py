"""Streaming jobs that process finance report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.numbers import total
from rollbook.models.capacity import MODEL, estimates
from rollbook.operators.columns import aggregate
from rollbook.plans.study import StudyDataset
from rollbook.reconciliation.comparison import (
    COMPARISON_COLUMNS,
    COUNTY_NAME_KEY,
    IS_DISCREPANCY,
    compare_with_histories,
    build_county_histories,
)
from rollbook.reports.panel import STATE_YEAR_KEY, clean_panel, lowercase_county_names
from rollbook.session import materialize
from rollbook.sources.tables import OutputTables
from rollbook.streaming.running import process_available_batches

REPORT_KEY = ("report_id", *STATE_YEAR_KEY)


def stream_reconcile_adm(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Reconcile incoming published rows against the recomputed averages, and return a summary per report.

    Maintains the ``alerts`` and ``report_tallies`` tables. The first run creates the ``crosswalk`` and
    ``county_adm`` reference tables, unless other jobs already maintain them in the same folder.
    """
    study = StudyDataset(spark, input_dir)
    outputs = OutputTables(spark, output_dir)
    crosswalk = outputs.table("crosswalk")
    averages = outputs.table("county_adm")
    if not crosswalk.exists:
        crosswalk.replace(study.membership.crosswalk)
    if not averages.exists:
        averages.replace(study.membership.averages())
    histories = outputs.table("county_histories", bucket_by=COUNTY_NAME_KEY)
    if histories.label != (
        source_versions := f"versions {crosswalk.version} and {averages.version}"
    ):
        histories.replace(
            build_county_histories(crosswalk.read(), averages.read()), source_versions
        )
    alerts = outputs.table("alerts")
    summaries = outputs.table(
        "report_tallies", key=["report_id"], bucket_by=["report_id"]
    )

    def reconcile(report_rows: DataFrame) -> DataFrame:
        panel = clean_panel(
            report_rows, study.read("report_plan"), ["adm"], carry=["landed_at"]
        ).accepted
        normalized = materialize(lowercase_county_names(panel))
        return compare_with_histories(
            normalized, histories.read_for(normalized)
        ).selectExpr(*COMPARISON_COLUMNS, "landed_at")

    def process_batch(batch: DataFrame, label: str) -> None:
        matched = materialize(reconcile(batch))
        if alerts.label != label:
            alerts.append(matched.filter(IS_DISCREPANCY), label)
        if summaries.label != label:
            counts = _aggregate_report_counts(matched)
            summaries.upsert(
                (
                    _merge_counts(summaries.read_for(matched), counts)
                    if summaries.exists
                    else counts
                ),
                label=label,
            )

    process_available_batches(
        study.stream("report_rows", files_per_batch),
        outputs,
        "reconciliation",
        process_batch,
    )
    return (
        summaries.read()
        if summaries.exists
        else _aggregate_report_counts(reconcile(study.empty("report_rows")))
    )


def _aggregate_report_counts(matched: DataFrame) -> DataFrame:
    return aggregate(
        matched.groupBy(*REPORT_KEY),
        n_matched="count(*)",
        n_alerts=f"count_if({IS_DISCREPANCY})",
        net_diff=total("diff", where=IS_DISCREPANCY),
        first_alert_at=f"min(IF({IS_DISCREPANCY}, landed_at, NULL))",
    )


def _merge_counts(existing_counts: DataFrame, counts: DataFrame) -> DataFrame:
    return aggregate(
        existing_counts.unionByName(counts).groupBy(*REPORT_KEY),
        n_matched="sum(n_matched)",
        n_alerts="sum(n_alerts)",
        net_diff="sum(net_diff)",
        first_alert_at="min(first_alert_at)",
    )


def stream_yearly_regression(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each state's yearly regression as report pages arrive.

    Maintains the tables ``live_coefficients`` and ``regression_moments``. The latter has one fixed-size row per
    state and year. Only the groups affected by a batch are read and refitted.
    """
    study = StudyDataset(spark, input_dir)
    outputs = OutputTables(spark, output_dir)
    moments = outputs.table(
        "regression_moments", key=STATE_YEAR_KEY, bucket_by=STATE_YEAR_KEY
    )
    coefficients = outputs.table("live_coefficients", key=(*STATE_YEAR_KEY, "term"))

    def compute_moments(report_rows: DataFrame) -> DataFrame:
        panel = clean_panel(
            report_rows, study.read("report_plan"), MODEL.variables
        ).accepted
        return MODEL.mergeable_moments(panel, STATE_YEAR_KEY)

    def process_batch(batch: DataFrame, label: str) -> None:
        if moments.label == label:
            return
        updates = materialize(compute_moments(batch))
        if moments.exists:
            updates = materialize(
                MODEL.merge_moments(updates, moments.read_for(updates), STATE_YEAR_KEY)
            )
        coefficients.upsert(estimates(MODEL.solve(updates)))
        moments.upsert(updates, label=label)

    process_available_batches(
        study.stream("report_rows", files_per_batch),
        outputs,
        "regression",
        process_batch,
    )
    return (
        coefficients.read()
        if coefficients.exists
        else estimates(MODEL.solve(compute_moments(study.empty("report_rows"))))
    )
