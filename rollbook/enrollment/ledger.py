"""Apply and audit the manually maintained ledger of pupil transfers and adjustments.

Transfers form one stage, and adjustments form any number of additional stages. For each district and year,
only the first entry of each stage applies, and deltas are summed across stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.identity import DISTRICT_KEY
from rollbook.enrollment.series import unpack
from rollbook.functions.conditions import first_match
from rollbook.functions.numbers import round_float_noise, total
from rollbook.operators.columns import aggregate, assign, project
from rollbook.operators.joins import lookup_join

DISTRICT_YEAR_KEY = (*DISTRICT_KEY, "school_year")
STAGE_KEY = (*DISTRICT_YEAR_KEY, "is_transfer", "stage")

# 'transfer_in' sorts before 'transfer_out', so a self-transfer counts as incoming.
PRECEDENCE = "struct(priority, entry_id, kind)"


def build_transfer_entries(transfers: DataFrame) -> DataFrame:
    """Return two signed ledger entries per transfer."""
    return project(
        transfers,
        "state_id",
        "school_year",
        "stack(2, 'transfer_in', to_id, amount, 'transfer_out', from_id, 0 - amount) AS (kind, district_id, delta)",
        entry_id="transfer_id",
        is_transfer="true",
        stage="0",
        priority="0",
    )


def build_adjustment_entries(adjustments: DataFrame) -> DataFrame:
    """Return one ledger entry per adjustment."""
    return project(
        adjustments,
        *DISTRICT_YEAR_KEY,
        "stage",
        "priority",
        "delta",
        kind="'adjustment'",
        entry_id="adjustment_id",
        is_transfer="false",
    )


def build_ledger_entries(transfers: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Union transfers and adjustments into one table of ledger entries."""
    return build_transfer_entries(transfers).unionByName(
        build_adjustment_entries(adjustments)
    )


def compute_yearly_deltas(entries: DataFrame) -> DataFrame:
    """Compute ``transfer_delta`` and ``adjustment_delta`` for each district and year in the ledger."""
    stage_deltas = aggregate(
        entries.groupBy(*STAGE_KEY), delta=f"min_by(delta, {PRECEDENCE})"
    )
    return aggregate(
        stage_deltas.groupBy(*DISTRICT_YEAR_KEY),
        transfer_delta=total("delta", where="is_transfer"),
        adjustment_delta=total("delta", where="NOT is_transfer"),
    )


def apply_ledger(districts: DataFrame, entries: DataFrame) -> DataFrame:
    """Add both deltas and ``adm_adjusted`` to district rows. Unmatched entries are ignored."""
    return _with_adjusted_adm(
        lookup_join(
            districts, compute_yearly_deltas(entries), DISTRICT_YEAR_KEY, "left"
        )
    )


def apply_ledger_to_series(
    series: DataFrame, entries: DataFrame, host_rules: DataFrame
) -> DataFrame:
    """Apply the ledger to district rows packed into ``years``, unpacking them after the join.

    The same join adds each district's ``host_county_id`` from the first matching rule in ``host_rules``.
    """
    map_entry = "IF(school_year IS NULL, NULL, struct(school_year, struct(transfer_delta, adjustment_delta)))"
    district_lookup = aggregate(
        compute_yearly_deltas(entries)
        .unionByName(host_rules, allowMissingColumns=True)
        .groupBy(*DISTRICT_KEY),
        deltas=f"map_from_entries(collect_list({map_entry}))",
        host_county_id="min_by(host_county_id, rule_id)",
    )
    rows = project(
        unpack(lookup_join(series, district_lookup, DISTRICT_KEY, "left")),
        "*",
        due="try_element_at(deltas, school_year)",
    )
    return _with_adjusted_adm(rows.selectExpr("*", "due.*").drop("deltas", "due"))


def _with_adjusted_adm(rows: DataFrame) -> DataFrame:
    """Default null deltas to 0 and add ``adm_adjusted``, which is null when ``adm_tot`` is null."""
    filled = assign(
        rows,
        transfer_delta="coalesce(transfer_delta, 0)",
        adjustment_delta="coalesce(adjustment_delta, 0)",
    )
    return project(
        filled, "*", adm_adjusted="adm_tot + transfer_delta + adjustment_delta"
    )


def audit_entries(entries: DataFrame, districts: DataFrame) -> DataFrame:
    """Return each entry's ``status`` against the backfilled ``districts`` and its ``effect`` in pupils."""
    first_entries = aggregate(entries.groupBy(*STAGE_KEY), winner=f"min({PRECEDENCE})")
    row_counts = aggregate(
        districts.groupBy(*DISTRICT_YEAR_KEY),
        found="count(*)",
        n_valued="count(adm_tot)",
    )
    joined = lookup_join(
        lookup_join(entries, first_entries, STAGE_KEY),
        row_counts,
        DISTRICT_YEAR_KEY,
        "left",
    )
    status = first_match(
        {
            "shadowed": f"winner != {PRECEDENCE}",
            "no_row": "found IS NULL",
            "no_value": "n_valued = 0",
        },
        default="applied",
    )
    return project(
        joined,
        "kind",
        "entry_id",
        *DISTRICT_YEAR_KEY,
        "delta",
        n_rows="coalesce(found, 0)",
        status=status,
        effect="IF(status = 'applied', delta * n_valued, 0)",
    )


def check_ledger_balance(audit: DataFrame) -> DataFrame:
    """Report whether transfers net to zero and how many pupils adjustments added, per state and year."""
    per_entry = aggregate(
        project(audit, "*", is_transfer="kind != 'adjustment'").groupBy(
            "state_id", "school_year", "is_transfer", "entry_id"
        ),
        gained=total("effect", where="kind != 'transfer_out'"),
        lost=total("effect", where="kind = 'transfer_out'"),
    )
    per_year = aggregate(
        per_entry.groupBy("state_id", "school_year"),
        n_transfers="count_if(is_transfer)",
        n_unbalanced="count_if(is_transfer AND gained + lost != 0)",
        moved_in=total("gained", where="is_transfer"),
        moved_out=total("lost"),
        net_transfer=round_float_noise(total("gained + lost", where="is_transfer")),
        added=total("gained", where="NOT is_transfer"),
    )
    return project(per_year, "*", conserved="net_transfer = 0")
