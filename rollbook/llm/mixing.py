"""Resample a corpus to target domain weights, given each document's domain probabilities.

Sampling document i at rate r_i gives domain d an expected total of sum_i r_i t_i p_id tokens, where t are the
token counts and p the posteriors. The rates minimise the squared errors between these totals and their targets,
each divided by the domain's size. That scaling makes 1 a safe step size for projected gradient descent, which is
accelerated following Beck and Teboulle (2009). Each step runs one projection and one aggregation, and collects
only one sum per domain to the driver. Only DataFrame operations are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
    zip_with,
)

from rollbook.llm.corpus import MAX_BROADCAST_VERDICTS
from rollbook.llm.domains import text_hash
from rollbook.operators.joins import broadcast_if_small
from rollbook.session import materialize

STEPS_PER_CHECKPOINT = 6


class ConvergenceError(RuntimeError):
    """Raised when the sampling rates do not converge within the allowed number of steps."""


class Mixture(NamedTuple):
    """Memberships with a sampling ``rate``, plus per-domain target (``wanted``) and ``expected`` token counts."""

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]


def fit_rates(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int | None = None,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` to the ``memberships`` returned by ``predict_domains``.

    ``weights`` are normalised to sum to 1 over the domains that have tokens; missing weights default to 0. If no
    domain with a positive weight has tokens, every rate is 1. ``total_tokens`` defaults to the size at which the
    highest-weighted domain is sampled exactly once. Infeasible targets are approximated as closely as possible.

    Iteration stops once a step changes no domain total by more than ``tolerance * total_tokens``. Raises
    ``ConvergenceError`` if that takes more than ``max_steps``, when set; unconverged rates are never returned.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    rates = materialize(memberships.withColumn("rate", lit(1.0)))
    sizes = _expected_tokens(rates, len(domains))
    domain_weights = [
        weights.get(domain, 0.0) if size else 0.0
        for domain, size in zip(domains, sizes)
    ]
    if not any(domain_weights):
        return Mixture(rates, dict(zip(domains, sizes)), dict(zip(domains, sizes)))
    if total_tokens is None:
        total_tokens = (
            sizes[domain_weights.index(max(domain_weights))]
            * sum(domain_weights)
            / max(domain_weights)
        )
    targets = [total_tokens * weight / sum(domain_weights) for weight in domain_weights]

    initial_rate = min(total_tokens / sum(sizes), max_rate)
    rates = rates.withColumns(
        {"rate": lit(float(initial_rate)), "previous": lit(float(initial_rate))}
    )
    totals = prev_totals = [size * initial_rate for size in sizes]
    loss, steps_since_restart = math.inf, 0
    for step in count(1):
        # Totals are linear in the rates, so the momentum lookahead totals need no extra pass over the data.
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = [
            curr + momentum * (curr - prev) for curr, prev in zip(totals, prev_totals)
        ]
        residuals = lit(
            [
                (total - target) / size if size else 0.0
                for total, target, size in zip(lookahead, targets, sizes)
            ]
        )
        gradient = aggregate(
            zip_with("posteriors", residuals, lambda p, residual: p * residual),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        updated_rate = (
            col("rate") + momentum * (col("rate") - col("previous")) - gradient
        )
        projected_rate = least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))
        rates = rates.withColumns({"rate": projected_rate, "previous": col("rate")})
        if step % STEPS_PER_CHECKPOINT == 0:
            rates = materialize(rates)

        prev_totals, totals = totals, _expected_tokens(rates, len(domains))
        deltas = [
            abs(curr - prev)
            for baseline in (prev_totals, lookahead)
            for curr, prev in zip(totals, baseline)
        ]
        if max(deltas) <= tolerance * total_tokens:
            return Mixture(
                rates.drop("previous"),
                dict(zip(domains, targets)),
                dict(zip(domains, totals)),
            )
        if max_steps is not None and step >= max_steps:
            raise ConvergenceError(
                f"a total still moved by {max(deltas):.6g} tokens in step {step}"
            )
        prev_loss = loss
        loss = sum(
            (total - target) ** 2 / size
            for total, target, size in zip(totals, targets, sizes)
            if size
        )
        steps_since_restart = steps_since_restart + 1 if loss < prev_loss else 0


def with_copy_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``n_copies`` by unbiased stochastic rounding of the rate, using a seeded hash of the document."""
    uniform_noise = (
        shiftrightunsigned(xxhash64("doc_id", "text_hash", lit(seed)), 24) / 2**40
    )
    return rates.withColumn("n_copies", floor(col("rate") + uniform_noise).cast("int"))


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its sampled copy count. Duplicate rows get the same count."""
    copies = explode(array_repeat("text_hash", "n_copies")).alias("text_hash")
    sampled_keys = materialize(
        with_copy_counts(mixture.rates, seed).select("doc_id", copies)
    )
    join_condition = col("docs.doc_id").eqNullSafe(col("drawn.doc_id")) & (
        text_hash() == col("drawn.text_hash")
    )
    lookup = broadcast_if_small(sampled_keys, MAX_BROADCAST_VERDICTS).alias("drawn")
    return docs.alias("docs").join(lookup, join_condition).select("docs.*")


def _expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    sampled_tokens = col("rate") * col("n_tokens") * col("n_rows")
    totals = rates.agg(
        *(F.sum(sampled_tokens * col("posteriors")[i]) for i in range(n_domains))
    ).first()
    return [total or 0.0 for total in totals]
