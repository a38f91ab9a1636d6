"""Maximum-likelihood logistic regression on counts per covariate pattern."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

MAX_STEPS = 80
CERTAIN = 1e-9
Z_95 = 1.959964


@dataclass
class Ratio:
    """An odds ratio with its 95% interval; all None where it isn't finite, positive and unique."""

    value: float | None = None
    lower: float | None = None
    upper: float | None = None


def without_decided(cells: pd.DataFrame, categories: list[str]) -> pd.DataFrame:
    """``cells`` without the levels in which nobody or everybody has the outcome, until none is left.

    Their coefficients are infinite; the persons say nothing about the others.
    """
    while len(cells):
        decided = np.zeros(len(cells), dtype=bool)
        for category in categories:
            sums = cells.groupby(category, dropna=False)[["persons", "events"]].transform("sum")
            decided |= ((sums.events == 0) | (sums.events == sums.persons)).to_numpy()
        if not decided.any():
            break
        cells = cells[~decided]
    return cells


def design(cells: pd.DataFrame, categories: list[str]) -> np.ndarray:
    """Columns: constant, ``exposed``, and all but one level of each category (null is a level)."""
    columns = [np.ones(len(cells)), cells["exposed"].to_numpy(dtype=float)]
    for category in categories:
        level = pd.factorize(cells[category], use_na_sentinel=False)[0]
        columns += [(level == k).astype(float) for k in range(1, level.max() + 1)]
    return np.column_stack(columns)


def _information(x: np.ndarray, persons: np.ndarray, chance: np.ndarray) -> np.ndarray:
    return x.T @ (x * (persons * chance * (1 - chance))[:, None])


def _fitted(x: np.ndarray, persons: np.ndarray, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and fitted chances by Newton steps, halved while they lower the likelihood."""

    def likelihood(b: np.ndarray) -> float:
        z = x @ b
        return float(events @ z - persons @ np.logaddexp(0, z))

    beta = np.zeros(x.shape[1])
    for _ in range(MAX_STEPS):
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -700, 700)))
        step = np.linalg.pinv(_information(x, persons, chance), hermitian=True) @ (x.T @ (events - persons * chance))
        now = likelihood(beta)
        while likelihood(beta + step) < now - 1e-9 * abs(now) and np.abs(step).max() > 1e-12:
            step /= 2
        beta = beta + step
        if np.abs(step).max() < 1e-11:
            break
    return beta, 1 / (1 + np.exp(-np.clip(x @ beta, -700, 700)))


def adjusted_odds_ratio(cells: pd.DataFrame, categories: list[str]) -> Ratio:
    """Odds ratio of ``exposed`` (0/1), adjusted for the ``categories``, which don't interact.

    ``cells`` has a row for each combination, with ``persons`` and ``events``.
    """
    cells = without_decided(cells, categories)
    while len(cells):
        x, persons, events = design(cells, categories), cells["persons"].to_numpy(float), cells["events"].to_numpy(float)
        rank = np.linalg.matrix_rank
        if rank(x) == rank(np.delete(x, 1, axis=1)):
            return Ratio()  # the categories tell who is exposed, or all are
        beta, chance = _fitted(x, persons, events)
        # Several categories together can decide an outcome too; their coefficients then grow without end.
        certain = ((chance < CERTAIN) & (events == 0)) | ((chance > 1 - CERTAIN) & (events == persons))
        if not certain.any():
            error = np.sqrt(np.linalg.pinv(_information(x, persons, chance), hermitian=True)[1, 1])
            return Ratio(*(float(np.exp(v)) for v in (beta[1], beta[1] - Z_95 * error, beta[1] + Z_95 * error)))
        cells = cells[~certain]
    return Ratio()
