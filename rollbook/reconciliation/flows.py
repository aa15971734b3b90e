"""Explain discrepancies across any number of counties with the fewest pupil transfers along the most likely routes.

In each school year, some counties have a surplus of pupils relative to the published value and others a deficit. A
flow from surplus to deficit counties moves each pupil once, so no smaller set of transfers resolves as much. Senders
are assigned to receivers by solving a minimum-cost flow problem in which each unexplained pupil costs 1.

Known routes have zero cost and are allocated first. Any other route costs the Jaccard distance between the two
counties' *spells* (runs of consecutive years with same-sign discrepancies), since both sides of a transfer start and
end together. Because that cost depends only on the spells, counties with identical spells are pooled and the flow is
solved between pools. The limited range of years keeps the number of pools small. Each pool's flows are then
distributed among its counties in order of size, which avoids enumerating county pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.counties import COUNTY_KEY, COUNTY_YEAR_KEY, with_county
from rollbook.functions.windows import over
from rollbook.operators.auction import allocate
from rollbook.operators.columns import aggregate, assign, project
from rollbook.operators.intervals import join_overlapping, pair_overlapping_intervals
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import with_preceding
from rollbook.reconciliation.findings import MIN_OFFSET, MIN_STREAK_YEARS
from rollbook.session import materialize

STATE_SCHOOL_YEAR_KEY = ("state_id", "school_year")
POOL_KEY = (*STATE_SCHOOL_YEAR_KEY, "gives", "spell")

# Larger discrepancies are not plausible pupil counts, and summing them would overflow.
MAX_PUPILS = 10**9


def get_ledger_routes(transfers: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Return the (``from_county_id``, ``county_id``) pairs that have a ledger transfer in any year."""
    senders = with_county(
        project(transfers, "state_id", "to_id", district_id="from_id").distinct(),
        key_rules,
    )
    routes = with_county(
        project(senders, "state_id", from_county_id="county_id", district_id="to_id"),
        key_rules,
    )
    return routes.select("state_id", "from_county_id", "county_id")


def infer_pupil_flows(
    deltas: DataFrame, known_routes: DataFrame, min_years: int = MIN_STREAK_YEARS
) -> DataFrame:
    """Infer the ``amount`` to move from ``from_county_id`` to ``to_county_id`` each school year, and the ``cost`` per pupil.

    ``deltas`` holds each county-year's pupil deficit, negative for a surplus. Routes in ``known_routes`` are
    bidirectional. Any other route requires two spells that overlap by at least ``min_years`` years, since single years
    coincide by chance. No county sends or receives more than its delta, and unallocated pupils remain unexplained.
    """
    discrepancies = materialize(_find_same_sign_runs(deltas))
    known_flows = materialize(_allocate_known_routes(discrepancies, known_routes))
    endpoints = known_flows.selectExpr(
        *STATE_SCHOOL_YEAR_KEY,
        "explode(array(from_county_id, to_county_id)) AS county_id",
        "amount",
    )
    allocated = aggregate(endpoints.groupBy(*COUNTY_YEAR_KEY), served="sum(amount)")
    remaining = assign(
        discrepancies.join(allocated, list(COUNTY_YEAR_KEY), "left"),
        pupils="pupils - coalesce(served, 0)",
    )
    eligible = remaining.filter(
        f"pupils >= {MIN_OFFSET} AND last_year - first_year >= {int(min_years) - 1}"
    )
    return known_flows.unionByName(_allocate_between_pools(eligible, min_years))


def _find_same_sign_runs(deltas: DataFrame) -> DataFrame:
    """Round in-range deltas to whole ``pupils`` and label each with its county's run of consecutive same-sign years."""
    in_range = deltas.filter(f"abs(delta) BETWEEN {MIN_OFFSET} AND {MAX_PUPILS}")
    signed = project(
        in_range, *COUNTY_YEAR_KEY, gives="delta < 0", pupils="bigint(rint(abs(delta)))"
    )
    runs = project(
        signed,
        "*",
        run=f"bigint(school_year) - row_number() {over([*COUNTY_KEY, 'gives'], 'school_year')}",
    )
    run_window = over([*COUNTY_KEY, "gives", "run"])
    with_bounds = project(
        runs,
        "*",
        first_year=f"min(school_year) {run_window}",
        last_year=f"max(school_year) {run_window}",
    )
    return project(
        with_bounds.drop("run"), "*", spell="first_year || ' to ' || last_year"
    )


def _allocate_known_routes(discrepancies: DataFrame, routes: DataFrame) -> DataFrame:
    bidirectional_expr = "stack(2, from_county_id, county_id, county_id, from_county_id) AS (bidder, lot)"
    senders = project(
        discrepancies.filter("gives"),
        *STATE_SCHOOL_YEAR_KEY,
        bidder="county_id",
        supply="pupils",
    )
    receivers = project(
        discrepancies.filter("NOT gives"),
        *STATE_SCHOOL_YEAR_KEY,
        lot="county_id",
        capacity="pupils",
    )
    edges = lookup_join(
        senders,
        routes.selectExpr("state_id", bidirectional_expr).distinct(),
        ["state_id", "bidder"],
    )
    flows = allocate(
        project(
            lookup_join(edges, receivers, [*STATE_SCHOOL_YEAR_KEY, "lot"]),
            "*",
            value="1",
        ),
        STATE_SCHOOL_YEAR_KEY,
    )
    return project(
        flows,
        *STATE_SCHOOL_YEAR_KEY,
        from_county_id="bidder",
        to_county_id="lot",
        amount="amount",
        cost="0D",
        known="true",
    )


def _allocate_between_pools(discrepancies: DataFrame, min_years: int) -> DataFrame:
    """Allocate flows between pools, then distribute them among each pool's counties.

    Counties and flows are mapped to cumulative pupil intervals, and each overlap is a county's share of a flow.
    """
    cumulative = with_preceding(
        project(discrepancies, "*", turn="struct(-pupils, county_id)"),
        POOL_KEY,
        "turn",
        "sum",
        "pupils",
    )
    counties = materialize(
        project(cumulative, "*", since="coalesce(preceding, 0)", until="since + pupils")
    )
    flows = materialize(
        allocate(_build_pool_offers(counties, min_years), STATE_SCHOOL_YEAR_KEY)
    )

    flow_key = [*STATE_SCHOOL_YEAR_KEY, "bidder", "lot", "value"]
    endpoints = flows.selectExpr(
        *flow_key, "amount", "stack(2, true, bidder, false, lot) AS (gives, spell)"
    )
    running_total = f"sum(amount) {over(POOL_KEY, 'amount DESC, bidder, lot')}"
    flow_intervals = project(
        endpoints,
        *flow_key,
        "gives",
        "spell",
        since=f"{running_total} - amount",
        until=running_total,
    )
    county_intervals = counties.select(*POOL_KEY, "county_id", "since", "until")
    shares = join_overlapping(
        county_intervals, project(flow_intervals, "*", start="since"), POOL_KEY
    )
    return project(
        pair_overlapping_intervals(
            assign(shares, since="since - start", until="until - start"),
            flow_key,
            "gives",
            "county_id",
        ),
        *STATE_SCHOOL_YEAR_KEY,
        from_county_id="left_name",
        to_county_id="right_name",
        amount="length",
        cost="1 - value",
        known="false",
    )


def _build_pool_offers(counties: DataFrame, min_years: int) -> DataFrame:
    pools = aggregate(
        counties.groupBy(*POOL_KEY),
        pupils="sum(pupils)",
        years="max(struct(first_year, last_year))",
    )
    senders = project(
        pools.filter("gives"),
        *STATE_SCHOOL_YEAR_KEY,
        bidder="spell",
        supply="pupils",
        a="years",
    )
    receivers = project(
        pools.filter("NOT gives"),
        *STATE_SCHOOL_YEAR_KEY,
        lot="spell",
        capacity="pupils",
        b="years",
    )
    overlap_years = (
        "(least(a.last_year, b.last_year) - greatest(a.first_year, b.first_year) + 1)"
    )
    union_years = (
        "(greatest(a.last_year, b.last_year) - least(a.first_year, b.first_year) + 1)"
    )
    routes = senders.join(receivers, list(STATE_SCHOOL_YEAR_KEY)).filter(
        f"{overlap_years} >= {int(min_years)}"
    )
    return project(routes, "*", value=f"{overlap_years} / {union_years}")
