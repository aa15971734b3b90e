"""String expressions for names, labels and hierarchical ids."""

from __future__ import annotations

from collections.abc import Iterable

CELL_PADDING = " \t"


def quote(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping it against SQL injection and variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def comma_separated(expressions: Iterable[object]) -> str:
    """Join ``expressions`` with commas, for function arguments and ``ORDER BY`` clauses."""
    return ", ".join(map(str, expressions))


def trim_cell(text: str) -> str:
    """Trim leading and trailing spaces and tabs from ``text``; return null if the result is empty."""
    return f"nullif(btrim({text}, {quote(CELL_PADDING)}), '')"


def pad_key(key: str, width: int) -> str:
    """Left-pad ``key`` with zeros to ``width``. Unlike plain ``lpad``, this never truncates a longer key."""
    return f"IF(length({key}) < {width}, lpad({key}, {width}, '0'), {key})"


def parent_key(key: str) -> str:
    """Return the parent id by dropping the last character of ``key``."""
    return f"substring({key}, 1, length({key}) - 1)"


def replace_first(text: str, old: str, new: str = "") -> str:
    """Replace the first occurrence of the substring ``old`` in ``text`` with ``new``."""
    start = f"instr({text}, {quote(old)})"
    return (
        f"IF({start} > 0, overlay({text}, {quote(new)}, {start}, {len(old)}), {text})"
    )


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check whether ``text`` contains any of the literal ``substrings``."""
    conditions = [f"contains({text}, {quote(substring)})" for substring in substrings]
    return f"({' OR '.join(conditions) or 'false'})"


def is_one_of(text: str, labels: Iterable[str]) -> str:
    """Check whether ``text`` is in ``labels``. Never returns null, so a negated filter keeps null values."""
    return f"coalesce({text} IN ({comma_separated(map(quote, labels))}), false)"
