"""Jobs that update stored tables incrementally. Rerun them with the same ``output_dir`` as new data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrollment import history, reissues
from rollbook.enrollment.cleaning import (
    MEASURES,
    SHEET_ROW_KEY,
    TOTAL_ONLY,
    parse_sheets,
)
from rollbook.enrollment.counties import COUNTY_YEAR_KEY
from rollbook.enrollment.membership import Membership
from rollbook.operators.columns import aggregate, project
from rollbook.operators.joins import broadcast_if_small, lookup_join
from rollbook.plans.study import StudyDataset
from rollbook.session import materialize
from rollbook.sources.tables import OutputTables


def merge_reissued_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge reissued sheets into the district table, replacing each sheet in full with its highest edition.

    Maintains the ``current_districts`` table. The initial run loads the first editions. Later runs also
    merge newly arrived first editions, unless a higher edition is already stored.
    """
    study = StudyDataset(spark, input_dir)
    editions = reissues.EditionTable(
        OutputTables(spark, output_dir), "current_districts", study.key_rules
    )
    editions.add_first_editions(study.read("sheet_rows"))
    editions.merge(study.read("sheet_reissues"))
    return editions.districts().selectExpr(
        *SHEET_ROW_KEY, "edition", "state_id", "district_id", "name", *MEASURES
    )


def refresh_county_adm(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored county averages after reissues and return the changed rows.

    Maintains the ``county_adm`` table, initially loaded from the first editions, and its change log
    ``county_adm_changes``. Only states with a reissue are recomputed.
    """
    study = StudyDataset(spark, input_dir)
    outputs = OutputTables(spark, output_dir)
    adm_table = outputs.table("county_adm", key=COUNTY_YEAR_KEY)
    change_log = outputs.table("county_adm_changes")
    if not adm_table.exists:
        adm_table.replace(study.membership.averages())

    sheets = study.read("sheet_rows")
    reissued_sheets = study.read("sheet_reissues")
    states = broadcast_if_small(
        materialize(reissues.find_affected_states(sheets, reissued_sheets))
    )
    current_sheets = reissues.get_current_sheets(
        lookup_join(sheets, states, ["state_id"], "left_semi"), reissued_sheets
    )
    new_averages = Membership(
        parse_sheets(current_sheets, TOTAL_ONLY).accepted, study.key_rules, study.ledger
    ).averages()
    changes = materialize(
        reissues.diff_county_averages(
            lookup_join(adm_table.read(), states, ["state_id"], "left_semi"),
            new_averages,
        )
    )
    if changes.isEmpty():
        return changes

    # Write the change log first, labeled with the table version it applies to, so that a retry after a failure
    # between the two writes creates no duplicates.
    version_label = f"version {adm_table.version}"
    if change_log.label != version_label:
        change_log.append(
            project(changes, "*", applied_to_version=str(adm_table.version)),
            version_label,
        )
    upserts = project(
        changes.filter("change != 'delete'"), "*", adm_calculated="new_adm"
    )
    adm_table.upsert(upserts, deletes=changes.filter("change = 'delete'"))
    return changes


def district_name_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a slowly changing dimension (SCD Type 2) of district names with their validity periods.

    Updates the ``district_names`` and ``district_yearly_names`` tables. The initial run loads all years except the
    latest, then merges that year. Later runs merge any new data, so a late-arriving year can split an existing version.
    """
    names = materialize(
        history.get_yearly_names(StudyDataset(spark, input_dir).districts(measures=()))
    )
    dimension = history.NameHistory(OutputTables(spark, output_dir))
    if not dimension.names.exists:
        latest_year = (
            aggregate(names, latest="coalesce(max(school_year), 0)").first().latest
        )
        dimension.merge(names.filter(f"school_year < {latest_year}"))
        names = names.filter(f"school_year = {latest_year}")
    dimension.merge(names)
    return dimension.versions.read()
