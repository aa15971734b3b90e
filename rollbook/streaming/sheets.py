"""Structured Streaming jobs for the enrollment sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrollment import counties, identity
from rollbook.enrollment.cleaning import (
    SHEET_KEY,
    SHEET_ROW_KEY,
    TOTAL_ONLY,
    clean_sheets,
)
from rollbook.enrollment.counties import COUNTY_KEY, COUNTY_YEAR_KEY
from rollbook.enrollment.identity import NAME_KEY, NAME_ID_KEY
from rollbook.enrollment.ledger import apply_ledger
from rollbook.enrollment.reissues import EditionTable
from rollbook.functions.numbers import total
from rollbook.operators.columns import aggregate
from rollbook.operators.screening import ValidationResult
from rollbook.plans.study import StudyDataset
from rollbook.session import materialize
from rollbook.sources.tables import OutputTables, Table
from rollbook.streaming.running import process_available_batches


def stream_enrollment_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean incoming enrollment rows and append each exactly once.

    Maintains the ``landed_districts`` table. Rows with an unrecognized number of cells are quarantined.
    """
    study = StudyDataset(spark, input_dir)
    outputs = OutputTables(spark, output_dir)
    districts = outputs.table("landed_districts", partition_by=["school_year"])

    def clean_batch(sheets: DataFrame) -> ValidationResult:
        return clean_sheets(sheets, study.key_rules, carry=["landed_at"])

    def append_batch(batch: DataFrame, label: str) -> None:
        if districts.label != label:
            districts.append(clean_batch(batch), label)

    process_available_batches(
        study.stream("sheet_rows", files_per_batch), outputs, "enrollment", append_batch
    )
    return (
        districts.read()
        if districts.exists
        else clean_batch(study.empty("sheet_rows")).accepted
    )


def stream_county_rolling_adm(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update county totals and three-year rolling averages as district rows arrive.

    Maintains ``live_county_adm`` for all counties and returns the rows of those known so far. A name's id may first
    appear years later, so ``landed_pairings`` and ``rows_without_id`` are stored as state: each new name-id pair
    backfills that name's earlier rows into its county. Updates to the totals are therefore purely additive.
    """
    study = StudyDataset(spark, input_dir)
    outputs = OutputTables(spark, output_dir)
    averages = outputs.table(
        "live_county_adm", key=COUNTY_YEAR_KEY, bucket_by=COUNTY_KEY
    )
    id_lookup, pending = (
        outputs.table(name, bucket_by=NAME_KEY)
        for name in ("landed_pairings", "rows_without_id")
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        cleaned = materialize(clean_sheets(batch, study.key_rules, TOTAL_ONLY).accepted)
        batch_pairs = identity.get_name_id_pairs(cleaned)
        known_pairs = (
            materialize(id_lookup.read_for(cleaned))
            if id_lookup.exists
            else batch_pairs.limit(0)
        )
        new_pairs = materialize(
            batch_pairs.join(known_pairs, list(NAME_ID_KEY), "left_anti")
        )

        # Commit each table before the tables it is derived from, so a replayed batch reads the same state.
        if averages.label != label:
            filled = identity.backfill_ids(cleaned, known_pairs.unionByName(new_pairs))
            if pending.exists:
                filled = filled.unionByName(
                    identity.fill_ids(pending.read_for(new_pairs), new_pairs)
                )
            adjusted = apply_ledger(
                counties.with_county(filled.filter(identity.HAS_ID), study.key_rules),
                study.ledger,
            )
            sums = aggregate(
                adjusted.groupBy(*COUNTY_YEAR_KEY), adm=total("adm_adjusted")
            )
            averages.upsert(
                counties.compute_rolling_averages(_merge_sums(averages, sums)),
                label=label,
            )
        for table, new_rows in (
            (pending, cleaned.filter(identity.LACKS_ID)),
            (id_lookup, new_pairs),
        ):
            if table.label != label:
                table.append(new_rows, label)

    process_available_batches(
        study.stream("sheet_rows", files_per_batch),
        outputs,
        "county_adm",
        process_batch,
    )
    if not id_lookup.exists:
        process_batch(study.empty("sheet_rows"), "no batch")
    return counties.filter_known_counties(
        averages.read(), identity.get_known_counties(id_lookup.read(), study.key_rules)
    )


def _merge_sums(target: Table, sums: DataFrame) -> DataFrame:
    """Add ``sums`` to the totals stored in ``target`` and return all years of the affected counties."""
    if not target.exists:
        return sums
    sums = materialize(sums)
    return aggregate(
        target.read_for(sums)
        .select(*sums.columns)
        .union(sums)
        .groupBy(*COUNTY_YEAR_KEY),
        adm="sum(adm)",
    )


def stream_reissue_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the highest edition of each reissued sheet and return summary counts per sheet.

    Maintains the tables ``reissued_districts`` and ``reissue_receipts``. The latter records every row ever received.
    """
    study = StudyDataset(spark, input_dir)
    outputs = OutputTables(spark, output_dir)
    editions = EditionTable(outputs, "reissued_districts", study.key_rules)
    receipt_key = (*SHEET_ROW_KEY, "edition")
    receipts = outputs.table("reissue_receipts", key=receipt_key)

    def upsert_batch(batch: DataFrame, label: str | None = None) -> None:
        editions.merge(batch)
        receipts.upsert(batch.selectExpr(*receipt_key).distinct(), label=label)

    process_available_batches(
        study.stream("sheet_reissues", files_per_batch),
        outputs,
        "reissues",
        upsert_batch,
    )
    if not receipts.exists:
        upsert_batch(study.empty("sheet_reissues"))
    return _aggregate_sheet_counts(receipts.read(), editions.districts())


def _aggregate_sheet_counts(receipts: DataFrame, districts: DataFrame) -> DataFrame:
    per_edition = aggregate(receipts.groupBy(*SHEET_KEY, "edition"), n_rows="count(*)")
    receipt_stats = aggregate(
        per_edition.groupBy(*SHEET_KEY),
        edition="max(edition)",
        n_editions="count(*)",
        n_rows="max_by(n_rows, edition)",
    )
    district_stats = aggregate(
        districts.groupBy(*SHEET_KEY), n_districts="count(*)", adm_sum=total("adm_tot")
    )
    return receipt_stats.join(district_stats, list(SHEET_KEY), "left").fillna(
        0, ["n_districts", "adm_sum"]
    )
