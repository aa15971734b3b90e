"""Conditional expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from rollbook.functions.text import quote


def first_match(rules: Mapping[str, str], default: str | None = None) -> str:
    """Return the first label in ``rules`` whose condition is true, or ``default`` if none is."""
    branches = " ".join(
        f"WHEN {condition} THEN {quote(label)}" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE {'NULL' if default is None else quote(default)} END"


def all_present(columns: Iterable[str]) -> str:
    """Check whether all ``columns`` are non-null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in columns)})"
