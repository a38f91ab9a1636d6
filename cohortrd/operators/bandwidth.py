"""MSE-optimal bandwidths and robust bias correction for local-linear discontinuity fits on cells.

Every quantity needed is a coefficient of a local polynomial on one side of the cut-off,
and such a coefficient is a weighted sum of the cells' outcomes. So one function,
:meth:`Side.weights`, gives the weights of the cells, and the rest follows from them:

- variance: squared weights times squared nearest-neighbour residuals;
- leading bias: the weights applied to the first power that the polynomial leaves out,
  times that power's coefficient;
- bias correction: the weights of the estimate less those of its estimated bias.

The bandwidth that minimises the mean squared error of a coefficient balances variance
and squared bias (Calonico, Cattaneo and Titiunik 2014). The bias has to be estimated with a
bandwidth of its own, chosen in the same way one order higher, and that one's in turn
from all cells; a term for the noise of the estimated bias keeps bandwidths from growing
where the bias seems to vanish (Calonico, Cattaneo and Farrell 2020). Both sides share one
bandwidth; the kernel is uniform. In a fuzzy design the outcome is replaced by the ratio
to the uptake, linearised. Where uptake doesn't vary on a side, the sharp design's
bandwidth is used.

A fit has one cell for each value of the running variable (a month, say), whatever the
number of persons, so Spark groups the cells by fit and each group is one small task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The first bandwidth is this times the spread of the running variable, by the rule for a uniform kernel.
RULE_OF_THUMB = 1.843
NN_MATCHES = 3
Z_95 = 1.959964


class TooFewCells(ValueError):
    """A polynomial can't be fitted to the cells within a bandwidth."""


def neighbour_residuals(x: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Gap between each cell's values and the mean of its nearest cells, scaled to the cell's own noise.

    At least three cells count as nearest, and all that are as near as the third.
    """
    apart = np.abs(x[:, None] - x[None, :])
    np.fill_diagonal(apart, np.inf)
    matches = min(NN_MATCHES, len(x) - 1)
    if matches < 1:
        return np.full(values.shape, np.nan)
    near = apart <= np.sort(apart, axis=1)[:, matches - 1 : matches]
    count = near.sum(axis=1)
    means = (near @ values) / (count if values.ndim == 1 else count[:, None])
    scale = np.sqrt(count / (count + 1))
    return (values - means) * (scale if values.ndim == 1 else scale[:, None])


@dataclass(frozen=True)
class Side:
    """Cells on one side: distance ``u`` from the cut-off, weight ``w``, and ``values``, a column
    for the outcome and, in a fuzzy design, one for the uptake."""

    u: np.ndarray
    w: np.ndarray
    values: np.ndarray

    def weights(self, order: int, power: int, reach: float) -> np.ndarray:
        """Weights whose sum over the outcomes is the coefficient of ``power`` in the local polynomial."""
        near = np.abs(self.u) <= reach
        if near.sum() <= order:
            raise TooFewCells
        root = np.sqrt(self.w[near])
        # Distances in units of the farthest cell keep high powers well scaled.
        unit = np.abs(self.u[near]).max()
        powers = (self.u[near, None] / unit) ** np.arange(order + 1)
        out = np.zeros(len(self.u))
        out[near] = np.linalg.pinv(powers * root[:, None])[power] * root / unit**power
        return out

    def noise(self, reach: float) -> np.ndarray:
        """Residuals of the values; neighbours are sought among the cells within ``reach``."""
        near = np.abs(self.u) <= reach
        out = np.zeros(self.values.shape)
        out[near] = neighbour_residuals(self.u[near], self.values[near])
        return out


def ratio_slopes(levels: np.ndarray) -> np.ndarray:
    """How outcome and uptake enter the ratio of their ``levels``, to first order; an outcome alone enters as it is."""
    if len(levels) == 1:
        return np.ones(1)
    outcome, uptake = levels
    return np.array([1 / uptake, -outcome / uptake**2])


def best_bandwidth(sides: Sequence[Side], power: int, order: int, pilot: float, bias_reach: float, steady: bool = True) -> float:
    """Bandwidth with the least mean squared error for the jump in a coefficient.

    The coefficient is that of ``power`` in polynomials of ``order``. Variance and bias
    are measured at the ``pilot`` bandwidth and carried to others by the powers of the
    bandwidth with which they change. The bias comes from polynomials one order higher
    within ``bias_reach``; ``steady`` adds the noise of that estimate to it.
    """
    variance = bias = doubt = 0.0
    for sign, side in zip((-1, 1), sides):
        cells, above = side.weights(order, power, pilot), side.weights(order + 1, order + 1, bias_reach)
        slopes = ratio_slopes(cells @ side.values)
        missed = cells @ side.u ** (order + 1)
        variance += cells**2 @ (side.noise(pilot) @ slopes) ** 2
        bias += sign * missed * (above @ side.values @ slopes)
        if steady:
            doubt += 3 * missed**2 * (above**2 @ (side.noise(bias_reach) @ slopes) ** 2)
    balance = (2 * power + 1) * variance / (2 * (order + 1 - power) * (bias**2 + doubt))
    return pilot * balance ** (1 / (2 * order + 3))


def split_sides(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float, t: np.ndarray | None) -> tuple[Side, Side]:
    values = np.column_stack([y] if t is None else [y, t])
    return tuple(Side(x[m] - c, w[m], values[m]) for m in (x < c, x >= c))


def select_bandwidth(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float, t: np.ndarray | None = None) -> tuple[float, float]:
    """Bandwidth ``h`` of the local-linear fit and ``b`` of its bias at cut-off ``c``; NaN where undefined."""
    sides = split_sides(x, y, w, c, t)
    if min(len(s.u) for s in sides) < 5:
        return math.nan, math.nan
    if t is not None and any(np.ptp(s.values[:, 1]) == 0 for s in sides):
        sides = split_sides(x, y, w, c, None)
    farthest = np.abs(x - c).max()
    spread = np.std(x, ddof=1)
    quartiles = np.quantile(x, [0.25, 0.75], method="averaged_inverted_cdf")
    if np.ptp(quartiles) > 0:
        spread = min(spread, np.ptp(quartiles) / 1.349)
    pilot = min(RULE_OF_THUMB * spread * len(x) ** -0.2, farthest)
    try:
        with np.errstate(all="ignore"):
            cubic = best_bandwidth(sides, power=3, order=3, pilot=pilot, bias_reach=math.inf, steady=False)
            b = best_bandwidth(sides, power=2, order=2, pilot=pilot, bias_reach=cubic)
            h = best_bandwidth(sides, power=0, order=1, pilot=pilot, bias_reach=b)
    except (TooFewCells, np.linalg.LinAlgError):
        return math.nan, math.nan
    if not (math.isfinite(h) and math.isfinite(b)):
        return math.nan, math.nan
    return float(min(h, farthest)), float(min(b, farthest))


def robust_bias_corrected(
    x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float, h: float, b: float, t: np.ndarray | None = None
) -> dict[str, float]:
    """Conventional and bias-corrected local-linear estimates, with the error of each.

    The bias is estimated by a local-quadratic fit within ``b``; the robust error covers
    the noise that this adds. Empty where a side has too few cells or uptake doesn't jump.
    """
    sides = split_sides(x, y, w, c, t)
    try:
        plain = [s.weights(1, 0, h) for s in sides]
        corrected = [p - (p @ s.u**2) * s.weights(2, 2, b) for p, s in zip(plain, sides)]
    except TooFewCells:
        return {}
    jump, jump_corrected = (cells[1] @ sides[1].values - cells[0] @ sides[0].values for cells in (plain, corrected))
    if t is not None and 0 in (jump[1], jump_corrected[1]):
        return {}
    noise = [s.noise(max(h, b)) @ ratio_slopes(jump) for s in sides]
    error, robust_error = (math.sqrt(sum(cells[k] ** 2 @ noise[k] ** 2 for k in (0, 1))) for cells in (plain, corrected))
    estimate, without_bias = (float(j[0] if t is None else j[0] / j[1]) for j in (jump, jump_corrected))
    return {
        "estimate": estimate, "se": error, "bias_corrected": without_bias, "se_robust": robust_error,
        "ci_lower_robust": without_bias - Z_95 * robust_error, "ci_upper_robust": without_bias + Z_95 * robust_error,
        "p_value_robust": math.erfc(abs(without_bias / robust_error) / math.sqrt(2)) if robust_error else math.nan,
    }


def _per_fit(
    cells: DataFrame, keys: Sequence[str], columns: dict[str, str], t: str | None, cutoff: str, names: Sequence[str],
    fit: Callable[..., dict[str, float]],
) -> DataFrame:
    """One row for each fit: its ``keys`` and the ``names`` that ``fit`` gives for its cells (null where it gives none)."""
    keys = list(dict.fromkeys([*keys, cutoff]))
    columns = columns | ({"_t": t} if t else {})
    rows = cells.select(*keys, *[F.col(c).cast("double").alias(name) for name, c in columns.items()]).dropna(subset=list(columns))
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cells.select(*keys).schema.fields)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        arrays = {name: group[name].to_numpy(float) for name in columns}
        found = fit(arrays["_x"], arrays["_y"], arrays["_w"], float(group[cutoff].iloc[0]), arrays.get("_t"))
        values = {name: found.get(name, math.nan) for name in names}
        return pd.DataFrame([{k: group[k].iloc[0] for k in keys} | {k: v if math.isfinite(v) else None for k, v in values.items()}])

    return rows.groupBy(*keys).applyInPandas(run, ", ".join([key_schema, *[f"{name} double" for name in names]]))


def mse_bandwidths(
    cells: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y", w: str = "w", t: str | None = None, cutoff: str = "cutoff"
) -> DataFrame:
    """One row per fit: ``keys`` (with ``cutoff``), ``h`` and ``b``, null where undefined.

    A fit's cells have different values of the running variable ``x``.
    """
    return _per_fit(
        cells, keys, {"_x": x, "_y": y, "_w": w}, t, cutoff, ["h", "b"], lambda *data: dict(zip("hb", select_bandwidth(*data)))
    )


RBC_COLUMNS = ["h", "b", "estimate", "se", "bias_corrected", "se_robust", "ci_lower_robust", "ci_upper_robust", "p_value_robust"]


def robust_fits(
    cells: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y", w: str = "w", t: str | None = None, cutoff: str = "cutoff"
) -> DataFrame:
    """One row per fit: MSE-optimal bandwidths with the conventional and bias-corrected estimates."""

    def fit(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float, t: np.ndarray | None) -> dict[str, float]:
        h, b = select_bandwidth(x, y, w, c, t)
        return {"h": h, "b": b} | robust_bias_corrected(x, y, w, c, h, b, t) if math.isfinite(h) else {}

    return _per_fit(cells, keys, {"_x": x, "_y": y, "_w": w}, t, cutoff, RBC_COLUMNS, fit)
