"""Brute-force reference implementations for job results that cannot be expressed in SQL."""

from __future__ import annotations

import io
import zipfile
from dataclasses import dataclass

import numpy as np
import pandas as pd

PREDICTORS = [
    "prop_pp",
    "sales_pp",
    "pci",
    "res_farm_assess_ratio_pct",
    "adm_pop_ratio_pct",
]
TERMS = ["(Intercept)", *PREDICTORS]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def unpack_archive(content: bytes | None) -> list[tuple[str, bytes]] | None:
    """Return the files of a ZIP archive in order, or None if it is missing, corrupt or has unsafe paths.

    An archive counts as complete only if it ends with its end-of-central-directory record.
    """
    if content is None or not content[-22:].startswith(b"PK\x05\x06"):
        return None
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        files = [
            (entry.filename, archive.read(entry))
            for entry in archive.infolist()
            if not entry.is_dir()
        ]
    except zipfile.BadZipFile:
        return None
    return (
        None
        if any(
            name.startswith("/") or "/../" in f"/{name}/" for name in archive.namelist()
        )
        else files
    )


def get_latest_editions(reissues: list[tuple]) -> tuple[dict, list[tuple]]:
    """Return the highest edition per office and year, and its deduplicated rows without the edition column."""
    editions = {row[1:3]: row[3] for row in sorted(reissues, key=lambda row: row[3])}
    rows = {
        row[1:5]: (*row[:3], *row[4:])
        for row in reissues
        if row[3] == editions[row[1:3]]
    }
    return editions, list(rows.values())


def solve(design: np.ndarray, response: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(design, axis=0)
    return np.linalg.lstsq(design / norms, response, rcond=1e-12)[0] / norms


def is_linearly_independent(
    column: np.ndarray, basis: np.ndarray, tolerance: float
) -> bool:
    residuals = column - basis @ solve(basis, column)
    return np.ptp(
        column
    ) > 0 and residuals @ residuals >= tolerance * column.var() * len(column)


def build_design_matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[PREDICTORS]])


def drop_incomplete_rows(panel: pd.DataFrame) -> pd.DataFrame:
    return panel.dropna(subset=["rev_pp", *PREDICTORS])


@dataclass
class LeastSquaresFit:
    """A least squares fit computed by singular value decomposition of the full design matrix."""

    rows: pd.DataFrame
    weights: np.ndarray | float = 1.0

    def __post_init__(self):
        self.design, self.response, self.n = (
            build_design_matrix(self.rows),
            self.rows.rev_pp.to_numpy(),
            len(self.rows),
        )
        self.kept = [0]
        for j in range(1, len(TERMS)):
            if is_linearly_independent(
                self.design[:, j], self.design[:, self.kept], 1e-10
            ):
                self.kept.append(j)
        sqrt_weights = np.sqrt(self.weights * np.ones(self.n))
        weighted_design = self.design[:, self.kept] * sqrt_weights[:, None]
        norms = np.linalg.norm(weighted_design, axis=0)
        self.pulls = np.linalg.pinv(weighted_design / norms) / norms[:, None]
        self.coefficients = np.zeros(len(TERMS))
        self.coefficients[self.kept] = self.pulls @ (self.response * sqrt_weights)
        self.residuals = self.response - self.design @ self.coefficients
        self.df = self.n - len(self.kept)
        self.tss = self.response.var() * self.n if np.ptp(self.response) else 0.0
        rss = float(np.sum(self.weights * self.residuals**2))
        self.rss = rss if self.tss and rss >= 1e-10 * self.tss else 0.0
        self.sound = self.n >= 10 and len(self.kept) == len(TERMS) and self.rss > 0

    def term(self, j: int) -> tuple:
        """Return the estimate, standard error and t-statistic of term ``j``."""
        if j not in self.kept:
            return None, None, None
        if not self.rss:
            return self.coefficients[j], None, None
        std_error = np.sqrt(self.rss / self.df) * np.linalg.norm(
            self.pulls[self.kept.index(j)]
        )
        return self.coefficients[j], std_error, self.coefficients[j] / std_error

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return build_design_matrix(rows) @ self.coefficients


def fit_by_state_year(panel: pd.DataFrame) -> dict[tuple[int, int], LeastSquaresFit]:
    return {
        key: LeastSquaresFit(rows)
        for key, rows in drop_incomplete_rows(panel).groupby(["state_id", "fy"])
    }


def huber_loss(residuals: np.ndarray, delta: float) -> float:
    abs_residuals = np.abs(residuals)
    return float(
        np.where(
            abs_residuals <= delta,
            abs_residuals**2 / 2,
            delta * (abs_residuals - delta / 2),
        ).sum()
    )


def minimize_huber_loss(fit: LeastSquaresFit, delta: float) -> float:
    """Return the minimum Huber loss by iteratively refitting clipped residuals. The job uses a different algorithm."""
    residuals = fit.residuals.copy()
    for _ in range(5000):
        residuals -= fit.design @ (fit.pulls @ np.clip(residuals, -delta, delta))
    return huber_loss(residuals, delta)
