"""Expressions for parsing, comparing and formatting numbers."""

from __future__ import annotations

from collections.abc import Iterable

from rollbook.functions.text import quote

# Formatting characters found in reported numbers: thousands separators, units and ASCII whitespace.
NUMBER_FORMATTING_CHARS = ",$% \t\n\x0b\x0c\r"

# Matches the characters of decimal and scientific notation, with optional cell padding. The cast validates
# their order, but on its own it would also accept '1d', '0x1p3' and 'NaN'.
NUMERIC_CHARS_PATTERN = r"\A[ \t]*+[-+.0-9eE]++[ \t]*+\z"

# Floating-point sums vary slightly with summation order; decimal places beyond this are noise.
SIGNIFICANT_DECIMALS = 6

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

MISSING_TEXT = "NA"
INFINITY = "double('Infinity')"


def strip_number_format(text: str) -> str:
    """Remove commas, dollar signs, percent signs and ASCII whitespace from ``text``."""
    return f"translate({text}, {quote(NUMBER_FORMATTING_CHARS)}, '')"


def to_number(text: str) -> str:
    """Parse ``text`` in decimal or scientific notation as a double; return null for anything else."""
    return f"try_cast(IF({text} RLIKE {quote(NUMERIC_CHARS_PATTERN)}, {text}, NULL) AS double)"


def finite(number: str) -> str:
    """Return ``number``, or null if it is infinite or NaN."""
    return f"IF(abs({number}) < {INFINITY}, {number}, NULL)"


def percent_to_fraction(number: str) -> str:
    """Convert a percentage to a fraction."""
    return f"({number} / 100)"


def round_float_noise(number: str) -> str:
    """Round ``number`` to remove floating-point noise caused by summation order."""
    # Spark's built-in rounding uses decimal arithmetic, which is many times slower.
    scale = f"1e{SIGNIFICANT_DECIMALS}"
    return f"IF(abs({number}) * {scale} < {2**52}, rint(({number}) * {scale}) / {scale} + 0, {number})"


def to_whole(number: str) -> str:
    """Round half to even to a whole number, removing floating-point noise first so that ties are stable."""
    return f"rint({round_float_noise(number)})"


def number_text(number: str, decimals: int = 4) -> str:
    """Format ``number`` to at most ``decimals`` places, without exponent or trailing zeros; null becomes 'NA'."""
    pattern = quote("0." + "#" * decimals if decimals else "0")
    return f"coalesce(format_number(bround({number}, {decimals}), {pattern}), {quote(MISSING_TEXT)})"


def percent_of(part: str, whole: str) -> str:
    """Return ``part`` as a percentage of ``whole``.

    A nonzero value divided by zero gives signed infinity so that it stays visible; 0 / 0 gives null.
    """
    return f"""CASE WHEN {whole} != 0 THEN 100 * ({part}) / ({whole})
                    WHEN {whole} = 0 AND {part} != 0 THEN sign({part}) * {INFINITY} END"""


def total(number: str, where: str | None = None) -> str:
    """Sum ``number`` across rows, returning 0 instead of null when there are no values."""
    summand = f"IF({where}, {number}, NULL)" if where else number
    return f"coalesce(sum({summand}), 0)"


def sum_expressions(terms: Iterable[str]) -> str:
    """Return the row-wise sum of several expressions."""
    return f"({' + '.join(terms)})"
