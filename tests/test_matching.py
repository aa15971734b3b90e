"""Tests for the auction algorithm (against an exact solver), pupil flows and pairing. All test data is synthetic."""

import math
import random
from collections import Counter

import pytest

from rollbook.operators import auction, tiles
from rollbook.reconciliation.flows import infer_pupil_flows
from rollbook.reconciliation.pairing import score_candidate_pairs
from tests.building import county, land
from tests.comparing import assert_plan_scales, assert_rows, collect_rows

OFFERS_SCHEMA = (
    "problem int, bidder string, lot int, value double, supply long, capacity long"
)
DELTAS_SCHEMA = "state_id long, county_id string, school_year int, delta double"
ROUTES_SCHEMA = "state_id long, from_county_id string, county_id string"


def compute_optimal_total(offers: list[tuple]) -> float:
    """Return the maximum total value of (bidder, lot, value, supply, capacity) offers via successive longest paths."""
    residual, gain = {}, {}
    for bidder, lot, value, supply, capacity in offers:
        path = ["source", ("bidder", bidder), ("lot", lot), "sink"]
        for a, b, limit, unit_gain in zip(
            path, path[1:], (supply, math.inf, capacity), (0, value, 0)
        ):
            residual[a, b], residual[b, a], gain[a, b], gain[b, a] = (
                limit,
                0,
                unit_gain,
                -unit_gain,
            )
    total = 0.0
    while True:
        best, improved = {"source": (0.0, [])}, True
        while improved:
            improved = False
            for (a, b), remaining in residual.items():
                if (
                    remaining
                    and a in best
                    and (b not in best or best[a][0] + gain[a, b] > best[b][0] + 1e-12)
                ):
                    best[b], improved = (
                        best[a][0] + gain[a, b],
                        [*best[a][1], (a, b)],
                    ), True
        unit_gain, path = best.get("sink", (0, []))
        if unit_gain <= 1e-12:
            return total
        flow = min(map(residual.get, path))
        total += flow * unit_gain
        for a, b in path:
            residual[a, b], residual[b, a] = (
                residual[a, b] - flow,
                residual[b, a] + flow,
            )


def make_random_problem(seed: int, size: int, density: float = 0.5) -> list[tuple]:
    """Generate an assignment or transportation problem with distinct or tied values, depending on the seed."""
    rng = random.Random(seed)
    max_units = (1, 4, 300)[seed % 3]
    supplies, capacities = (
        [rng.randint(1, max_units) for _ in range(rng.randint(size // 2, size))]
        for _ in range(2)
    )
    return [
        (
            f"b{i}",
            j,
            rng.random() if seed % 2 else float(rng.randint(0, 3)),
            supply,
            capacity,
        )
        for i, supply in enumerate(supplies)
        for j, capacity in enumerate(capacities)
        if rng.random() < density
    ]


def assert_allocations_optimal(
    spark, problems: dict[int, list[tuple]], tolerance: float
) -> None:
    offers_df = spark.createDataFrame(
        [(key, *offer) for key, offers in problems.items() for offer in offers],
        OFFERS_SCHEMA,
    )
    allocated, totals = Counter(), Counter()
    for row in auction.allocate(offers_df, ["problem"], tolerance).collect():
        allocated.update(
            {(row.problem, row.bidder): row.amount, (row.problem, row.lot): row.amount}
        )
        assert (
            allocated[row.problem, row.bidder] <= row.supply
            and allocated[row.problem, row.lot] <= row.capacity
        )
        totals[row.problem] += row.amount * row.value
    for key, offers in problems.items():
        assert (1 - tolerance) * compute_optimal_total(offers) - 1e-9 <= totals[key]


def test_small_auctions_are_optimal_within_tolerance(spark):
    assert_allocations_optimal(
        spark, {seed: make_random_problem(seed, 9) for seed in range(200)}, 1e-3
    )


def test_large_partitioned_auctions_are_optimal_within_tolerance(spark, monkeypatch):
    monkeypatch.setattr(auction, "MARKET_OFFERS", 30)
    problems = {
        seed: make_random_problem(seed, size, 0.1)
        for seed, size in [(3, 30), (15, 30), (9, 8)]
    }
    assert sum(len(offers) > 30 for offers in problems.values()) == 2
    assert_allocations_optimal(spark, problems, 0.01)


def test_flows_prefer_known_routes_then_best_matching_year_ranges(spark):
    spans = {
        "a": (1, 4, -50),
        "b": (1, 4, 30),
        "c": (1, 4, 20),
        "d": (3, 4, -40),
        "e": (3, 4, 40),
    }
    spans |= {
        "f": (4, 4, -70),
        "g": (4, 4, 60),
        "lone": (2, 2, 500),
        "tiny": (1, 4, 4),
        "absurd": (1, 4, 1e30),
    }
    deltas = [
        (1, name, year, float(n))
        for name, (first, last, n) in spans.items()
        for year in range(first, last + 1)
    ]
    # Simulate skew: one state has most of the rows, all with the same year range.
    skewed_deltas = {
        f"c{n}": random.Random(n).randint(5, 90) * (-1) ** n for n in range(3000)
    }
    deltas += [
        (2, name, year, float(n))
        for name, n in skewed_deltas.items()
        for year in (1, 2)
    ]

    actual = infer_pupil_flows(
        spark.createDataFrame(deltas, DELTAS_SCHEMA),
        spark.createDataFrame([(1, "g", "f")], ROUTES_SCHEMA),
    )
    assert_plan_scales(actual)
    actual = collect_rows(actual)
    expected = [
        (1, year, "a", target, n, 0.0, False)
        for year in (1, 2, 3, 4)
        for target, n in (("b", 30), ("c", 20))
    ]
    expected += [
        (1, 3, "d", "e", 40, 0.0, False),
        (1, 4, "d", "e", 40, 0.0, False),
        (1, 4, "f", "g", 60, 0.0, True),
    ]
    assert_rows([row for row in actual if row[0] == 1], expected)

    net_flow = Counter()
    flows = [row for row in actual if row[:2] == (2, 1)]
    for _, _, source, target, amount, *_ in flows:
        net_flow.update({source: -amount, target: amount})
    assert len(flows) < len(skewed_deltas) and all(
        0 <= net_flow[name] / n <= 1 for name, n in skewed_deltas.items()
    )
    assert sum(row[4] for row in flows) == min(
        sum(max(sign * n, 0) for n in skewed_deltas.values()) for sign in (1, -1)
    )


def reference_match_score(
    name: str, candidate: str, adm: float | None, adm_calculated: float | None
) -> float:
    distances = list(range(len(candidate) + 1))
    for i, char in enumerate(name, 1):
        previous, distances = distances, [i]
        for j, candidate_char in enumerate(candidate):
            distances.append(
                min(
                    distances[j] + 1,
                    previous[j + 1] + 1,
                    previous[j] + (char != candidate_char),
                )
            )
    name_similarity = 1 - distances[-1] / max(len(name), len(candidate))
    if (adm or 0) > 0.501 and (adm_calculated or 0) > 0.501:
        return (
            name_similarity + min(adm, adm_calculated) / max(adm, adm_calculated)
        ) / 2
    return name_similarity


@pytest.mark.parametrize("min_score", [0.6, 0.85])
def test_tiled_join_finds_all_pairs_meeting_min_score(spark, monkeypatch, min_score):
    monkeypatch.setattr(tiles, "TILE_ROWS", 7)
    rng = random.Random(0)

    def make_adm_by_name() -> dict:
        names = ("".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(80))
        return {
            name: rng.choice([None, 0.0, *(round(1.3 ** rng.randint(0, 30), 1),) * 9])
            for name in names
        }

    left = make_adm_by_name()
    right = make_adm_by_name()
    actual_df = score_candidate_pairs(
        spark.createDataFrame(left.items(), "county string, adm double").selectExpr(
            "1 state_id", "2 fy", "*"
        ),
        spark.createDataFrame(
            right.items(), "spelling string, adm_calculated double"
        ).selectExpr("1 state_id", "2 fy", "spelling county_id", "*"),
        min_score,
    )
    scores = [
        (a, b, reference_match_score(a, b, left[a], right[b]))
        for a in left
        for b in right
    ]
    assert_rows(
        actual_df.select("county", "county_id", "score"),
        [row for row in scores if round(row[2], 6) >= min_score],
    )
