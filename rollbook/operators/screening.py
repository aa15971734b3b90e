"""Result type for operators that quarantine some of their input rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rollbook.session import materialize


@dataclass(frozen=True)
class ValidationResult:
    """Accepted and quarantined rows in one DataFrame, so that both can be persisted in a single pass.

    ``rows`` has a ``reason`` column that is null for accepted rows. ``columns`` is the select list for
    accepted rows, and ``evidence`` is the select list for quarantined rows.
    """

    rows: DataFrame
    columns: Sequence[str]
    evidence: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("reason IS NULL").selectExpr(*self.columns)

    @property
    def quarantined(self) -> DataFrame:
        return self.rows.filter("reason IS NOT NULL").selectExpr(
            *self.evidence, "reason"
        )

    def accepting(self, condition: str) -> ValidationResult:
        """Filter the accepted rows by ``condition``, keeping all quarantined rows."""
        return replace(
            self, rows=self.rows.filter(f"reason IS NOT NULL OR ({condition})")
        )

    def materialized(self) -> ValidationResult:
        """Materialize the rows so that reading ``accepted`` and ``quarantined`` separately does not recompute them."""
        return replace(self, rows=materialize(self.rows))
