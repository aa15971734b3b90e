"""Exact integer matrix multiplication in single precision, using a residue number system.

Both matrices are reduced modulo a few small primes. The residues are small enough to multiply in float32 without
rounding error, and the signed integers are reconstructed using Garner's mixed-radix form of the Chinese
remainder theorem (1959). Each column uses as few primes as the Cauchy-Schwarz bound on its entries allows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from rollbook.llm.vectors import OVERFLOW, l2_norms

# Odd primes below 256 in descending order, and the log2 of their cumulative product.
PRIMES = [
    n
    for n in range(255, 2, -2)
    if all(n % divisor for divisor in range(3, math.isqrt(n) + 1))
]
RANGE_BITS = np.cumsum(np.log2(PRIMES))

# One sign bit, plus one bit of headroom for the digits and the bound.
SPARE_BITS = 2

# A sum of this many residue products stays below 2**24, the limit for exact integers in float32.
TERMS_PER_SUM = 1024


class ResidueMatrix:
    """A matrix of integers of any magnitude, stored as doubles, with residues cached per prime."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.bits = np.log2(np.maximum(l2_norms(matrix), 1))
        self._by_prime = {}

    def modulo(self, prime: int) -> np.ndarray:
        if prime not in self._by_prime:
            self._by_prime[prime] = _symmetric_residue(
                np.fmod(self.matrix, prime).astype(np.float32), prime
            )
        return self._by_prime[prime]


def exact_products(
    left: ResidueMatrix, rows: np.ndarray, right: ResidueMatrix, columns: np.ndarray
) -> np.ndarray:
    """Compute exact inner products between the selected vectors of ``left`` and ``right``.

    Results outside the int64 range saturate at +/-``OVERFLOW``.
    """
    n_primes = 1 + np.searchsorted(
        RANGE_BITS, left.bits[rows].max() + right.bits[columns] + SPARE_BITS
    )
    if n_primes.max() > len(PRIMES):
        raise OverflowError("these vectors are longer than any in single precision")

    def compute_products(
        selected_columns: np.ndarray, primes: Sequence[int]
    ) -> np.ndarray:
        residues = [
            _modular_product(
                left.modulo(prime)[rows], right.modulo(prime)[selected_columns], prime
            )
            for prime in primes
        ]
        return _reconstruct_from_residues(residues, primes)

    prime_counts = np.unique(n_primes)
    scores = compute_products(columns, PRIMES[: prime_counts[0]])
    for count in prime_counts[1:]:
        scores[:, n_primes == count] = compute_products(
            columns[n_primes == count], PRIMES[:count]
        )
    return scores


def _symmetric_residue(values: np.ndarray, prime: int) -> np.ndarray:
    return values - prime * np.rint(values / prime)


def _modular_product(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = np.float32(0)
    for start in range(0, left.shape[1], TERMS_PER_SUM):
        terms = slice(start, start + TERMS_PER_SUM)
        total = _symmetric_residue(total + left[:, terms] @ right[:, terms].T, prime)
    return total


def _reconstruct_from_residues(
    residues: Sequence[np.ndarray], primes: Sequence[int]
) -> np.ndarray:
    """Reconstruct signed integers from their residues using Garner's algorithm.

    Balanced digits need no separate sign handling. int64 wraparound is detected by comparing with a float64 estimate.
    """
    digits = []
    for residue, prime in zip(residues, primes):
        for digit, prev_prime in zip(digits, primes):
            residue = _symmetric_residue(
                (residue - digit) * pow(prev_prime, -1, prime), prime
            )
        digits.append(residue)

    def combine_digits(dtype: type) -> np.ndarray:
        total = digits[-1].astype(dtype)
        for digit, prime in reversed(list(zip(digits[:-1], primes))):
            total = total * prime + digit.astype(dtype)
        return total

    if math.prod(primes) < OVERFLOW:
        return combine_digits(np.int64)
    exact = combine_digits(np.int64)
    estimate = combine_digits(np.float64)
    in_range = np.abs(estimate - exact) < OVERFLOW
    return np.where(
        in_range,
        np.maximum(exact, -OVERFLOW),
        np.where(estimate > 0, OVERFLOW, -OVERFLOW),
    )
