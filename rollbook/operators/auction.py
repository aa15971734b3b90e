"""Auction solver for weighted matching and transportation problems of any number and size.

Each *bidder* has a supply of units to allocate, and each *lot* has a capacity. A bidder bids its unallocated units on
the lot with the highest net value at current prices, raising that price until its second-best choice is slightly
better. A lot over capacity evicts its lowest-priced units (Bertsekas and Castañón, "The Auction Algorithm for the
Transportation Problem", 1989). When no bids remain, the prices certify that the allocation is near-optimal.

Prices only increase, so bidding on stale prices is safe. The lots of a large problem are therefore partitioned into
*markets*, each of which runs a round independently in one task. Between rounds, Spark synchronises prices, routes each
bidder's unallocated units to its best market, and repartitions the lots to co-locate contested ones.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.functions.text import comma_separated
from rollbook.functions.windows import over
from rollbook.operators.columns import aggregate, project
from rollbook.operators.joins import broadcast_if_small, lookup_join
from rollbook.operators.ordering import with_preceding
from rollbook.session import materialize, materialize_to_parquet

# Target number of offers per market. A market exceeds it only by the offers of one lot or a few small problems.
MARKET_OFFERS = 200_000

IS_ACTIVE_OFFER = "(unplaced > 0 AND net > 0)"


def allocate(
    offers: DataFrame, scope: Sequence[str], tolerance: float = 1e-3
) -> DataFrame:
    """Return the accepted ``offers``, each with its allocated ``amount``.

    Each offer has a ``bidder`` and its total ``supply``, a ``lot`` and its total ``capacity``, and a per-unit
    ``value``. Bidder-lot pairs must be unique and no column may be null. The ``scope`` columns identify independent
    problems. In each problem, the sum of amount times value is within the relative ``tolerance`` of the maximum.
    """
    if not 0 < tolerance < 1:
        raise ValueError("the tolerance must lie between 0 and 1")
    casts = {
        "value": "double(value)",
        "supply": "bigint(supply)",
        "capacity": "bigint(capacity)",
    }
    eligible_offers = offers.where("value > 0 AND supply > 0 AND capacity > 0")
    state = materialize(
        project(
            eligible_offers, *scope, "bidder", "lot", **casts, amount="0L", price="0D"
        )
    )
    keyed_df = project(state, "*", _problem=f"xxhash64({comma_separated(scope)})")
    problem_sizes = aggregate(keyed_df.groupBy("_problem"), n="count(*)")
    n_offers, max_problem_size = aggregate(
        problem_sizes, n_offers="coalesce(sum(n), 0)", largest="coalesce(max(n), 0)"
    ).first()

    def solve_in_one_round(problems: DataFrame) -> DataFrame:
        market_expr = f"pmod(_problem, {n_offers // MARKET_OFFERS + 1})"
        return _run_local_auctions(
            project(
                problems,
                *state.columns,
                market=market_expr,
                brought="supply",
                fallback="0D",
            ),
            scope,
            tolerance,
        )

    if max_problem_size <= MARKET_OFFERS:
        allocations = solve_in_one_round(keyed_df)
    else:
        large_problems = broadcast_if_small(
            materialize(problem_sizes.where(f"n > {MARKET_OFFERS}"))
        )
        large_allocations = _run_auction_rounds(
            keyed_df.join(large_problems, "_problem", "left_semi").drop("_problem"),
            scope,
            tolerance,
        )
        allocations = solve_in_one_round(
            keyed_df.join(large_problems, "_problem", "left_anti")
        ).unionByName(large_allocations)
    return allocations.where("amount > 0").drop("price")


def _run_auction_rounds(
    state: DataFrame, scope: Sequence[str], tolerance: float
) -> DataFrame:
    bidder_key = [*scope, "bidder"]
    lot_key = [*scope, "lot"]
    ask_expr = "IF(sum(amount) < max(capacity), 0, min(IF(amount > 0, price, NULL)))"
    for round_number in count():
        ask_prices = aggregate(state.groupBy(*lot_key), ask=ask_expr)
        remaining_supply = aggregate(
            state.groupBy(*bidder_key), unplaced="max(supply) - sum(amount)"
        )
        priced_offers = lookup_join(
            lookup_join(state, ask_prices, lot_key), remaining_supply, bidder_key
        )
        priced_offers = materialize(
            project(priced_offers, "*", net="greatest(value - ask, 0)")
        )
        if priced_offers.where(IS_ACTIVE_OFFER).isEmpty():
            return state

        market_offers = lookup_join(
            priced_offers, _assign_markets(priced_offers, scope, round_number), lot_key
        )
        bidder_window = over(bidder_key, "net DESC, market")
        routing_df = project(
            aggregate(
                market_offers.groupBy(*bidder_key, "market"),
                net="max(net)",
                unplaced="max(unplaced)",
            ),
            *bidder_key,
            "market",
            brought=f"IF(row_number() {bidder_window} = 1, unplaced, 0)",
            fallback=f"IF(row_number() {bidder_window} = 1, lead(net, 1, 0D) {bidder_window}, first(net) {bidder_window})",
        )
        routed_offers = lookup_join(
            market_offers.select(*state.columns, "market"),
            routing_df,
            [*bidder_key, "market"],
        )
        state = materialize_to_parquet(
            _run_local_auctions(routed_offers, scope, tolerance)
        )


def _assign_markets(
    priced_offers: DataFrame, scope: Sequence[str], seed: int
) -> DataFrame:
    """Assign each lot a ``market``, sorting by the min-hash of its active bidders and bucketing by offer count."""
    min_bidder_hash = f"min(IF({IS_ACTIVE_OFFER}, xxhash64(bidder, {seed}), NULL))"
    lots = aggregate(
        priced_offers.groupBy(*scope, "lot"),
        n="count(*)",
        turn=f"struct({min_bidder_hash} AS suitor, lot)",
    )
    market_expr = f"xxhash64({comma_separated(scope)}, coalesce(preceding, 0) div {MARKET_OFFERS})"
    return project(
        with_preceding(lots, scope, "turn", "sum", "n"),
        *scope,
        "lot",
        market=market_expr,
    )


def _run_local_auctions(
    offers: DataFrame, scope: Sequence[str], tolerance: float
) -> DataFrame:
    """Run an independent auction in each ``market`` for the units routed to it (``brought``).

    A bidder stops bidding when its ``fallback``, the best net value in another market, is higher.
    """
    schema = offers.drop("market", "brought", "fallback").schema.toNullable()

    def run_auction(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in (*scope, "bidder", "lot")]
        )
        keys_pdf = table.select([*scope, "bidder", "lot"]).to_pandas()
        bidders, lots = (
            keys_pdf.groupby([*scope, side], sort=False).ngroup().to_numpy()
            for side in ("bidder", "lot")
        )
        market = Market(
            lots, *(table[name].to_numpy() for name in ("capacity", "amount", "price"))
        )
        market.take_bids(
            bidders,
            *(table[name].to_numpy() for name in ("value", "brought", "fallback")),
            tolerance,
        )
        updated_cols = {"amount": market.amounts, "price": market.prices}
        return pa.table(
            {name: updated_cols.get(name, table[name]) for name in schema.names}
        )

    return offers.groupBy("market").applyInArrow(run_auction, schema)


class Market:
    """In-memory auction state for a subset of lots and all their offers. Each array argument is indexed by offer."""

    def __init__(
        self,
        lots: np.ndarray,
        capacities: np.ndarray,
        amounts: np.ndarray,
        prices: np.ndarray,
    ):
        self.lots = lots
        self.amounts = amounts.copy()
        self.prices = prices.copy()
        self.room = np.zeros(lots.max() + 1, np.int64)
        self.asks = np.zeros(lots.max() + 1)
        self.room[lots] = capacities
        self.holders = [[] for _ in self.room]
        for offer in np.flatnonzero(amounts):
            self._enter(offer, amounts[offer])

    def take_bids(
        self,
        bidders: np.ndarray,
        values: np.ndarray,
        brought: np.ndarray,
        fallbacks: np.ndarray,
        tolerance: float,
    ) -> None:
        """Process bids until none remain. Offers must be sorted by ``bidders``, which holds zero-based indices."""
        offsets = np.searchsorted(bidders, np.arange(bidders[-1] + 2))
        remaining_supply = brought[offsets[:-1]]
        bidder_queue = deque(np.flatnonzero(remaining_supply))
        while bidder_queue:
            bidder = bidder_queue.popleft()
            offer_slice = slice(offsets[bidder], offsets[bidder + 1])
            fallback = fallbacks[offsets[bidder]]
            net_values = values[offer_slice] - self.asks[self.lots[offer_slice]]
            best_index = net_values.argmax()
            if net_values[best_index] <= 0 or net_values[best_index] < fallback:
                continue
            offer, net_values[best_index] = offer_slice.start + best_index, fallback
            self.prices[offer] = max(
                self.prices[offer], values[offer] * (1 + tolerance) - net_values.max()
            )
            units, remaining_supply[bidder] = remaining_supply[bidder], 0
            self.amounts[offer] += units
            for outbid_offer, evicted_units in self._enter(offer, units):
                if not remaining_supply[bidders[outbid_offer]]:
                    bidder_queue.append(bidders[outbid_offer])
                remaining_supply[bidders[outbid_offer]] += evicted_units

    def _enter(self, offer: int, units: int) -> list[tuple[int, int]]:
        """Add ``units`` of an offer to its lot at the offer's price, and return the evicted (offer, units) pairs."""
        lot, evictions = self.lots[offer], []
        bid_heap = self.holders[lot]
        heapq.heappush(bid_heap, (self.prices[offer], offer))
        self.room[lot] -= units
        while True:
            price, lowest_offer = bid_heap[0]
            if price != self.prices[lowest_offer] or not self.amounts[lowest_offer]:
                heapq.heappop(bid_heap)
            elif self.room[lot] < 0:
                evicted_units = min(self.amounts[lowest_offer], -self.room[lot])
                self.amounts[lowest_offer] -= evicted_units
                self.room[lot] += evicted_units
                evictions.append((lowest_offer, evicted_units))
            else:
                self.asks[lot] = 0 if self.room[lot] else price
                return evictions
