"""Maximum-likelihood Poisson regression of events on categories, with time observed as exposure."""

from __future__ import annotations

import numpy as np
import pandas as pd

from .logistic import Z_95, Ratio

MAX_STEPS = 100
NEVER = 1e-9


def _levels(values: pd.Series, first: object = None) -> tuple[np.ndarray, list]:
    """A 0/1 column for each level but the first one."""
    levels = sorted(values.unique(), key=lambda v: (v != first, str(v)))
    return (values.to_numpy()[:, None] == np.array(levels[1:], dtype=object)).astype(float), levels[1:]


def _fitted(x: np.ndarray, time: np.ndarray, events: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients, their covariance and the expected events, by Newton steps halved where they overshoot."""
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(events.sum() / time.sum())
    likelihood = lambda b: float(events @ (x @ b) - time @ np.exp(np.minimum(x @ b, 700)))
    for _ in range(MAX_STEPS):
        expected = time * np.exp(x @ beta)
        inverse = np.linalg.pinv(x.T @ (x * expected[:, None]), hermitian=True)
        step = inverse @ (x.T @ (events - expected))
        now = likelihood(beta)
        while likelihood(beta + step) < now - 1e-9 * abs(now) and np.abs(step).max() > 1e-12:
            step /= 2
        beta = beta + step
        if np.abs(step).max() < 1e-11:
            break
    return beta, inverse, time * np.exp(x @ beta)


def rate_ratios(cells: pd.DataFrame, group: str, reference: str, categories: list[str]) -> dict[str, Ratio]:
    """Event rate of each level of ``group`` relative to ``reference``, adjusted for the ``categories``.

    ``cells`` has ``events`` and ``time`` for each combination. Levels of the categories
    without events say nothing about the ratios and leave with their time. A ratio that
    isn't finite, positive and unique is left out of the result.
    """
    cells = cells[cells["time"] > 0]
    while len(cells) and cells["events"].sum():
        idle = np.zeros(len(cells), dtype=bool)
        for column in [*categories, group]:
            idle |= (cells.groupby(column)["events"].transform("sum") == 0).to_numpy()
        if idle.any():
            cells = cells[~idle]
            continue
        if reference not in set(cells[group]):
            return {}
        own, names = _levels(cells[group], reference)
        x = np.column_stack([np.ones(len(cells)), own, *[_levels(cells[c])[0] for c in categories]])
        beta, covariance, expected = _fitted(x, cells["time"].to_numpy(float), cells["events"].to_numpy(float))
        never = (expected < NEVER) & (cells["events"] == 0).to_numpy()
        if never.any():
            cells = cells[~never]
            continue
        rank = np.linalg.matrix_rank(x)
        unique = [k for k in range(1, len(names) + 1) if np.linalg.matrix_rank(np.delete(x, k, axis=1)) < rank]
        return {
            names[k - 1]: Ratio(*(float(np.exp(beta[k] + z * np.sqrt(covariance[k, k]))) for z in (0, -Z_95, Z_95))) for k in unique
        }
    return {}
