"""Distribution functions for test statistics.

Spark SQL has no normal or Student-t distribution functions. These are applied
only to fitted-estimate rows (a handful per fit), never to data rows, through
Arrow-batched pandas UDFs around small scalar routines: the normal tail from
``math.erfc`` and the Student-t tail from the regularised incomplete beta
function, evaluated by its continued fraction.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# 97.5% quantile of the standard normal, used for 95% intervals.
Z_975 = 1.959964


def normal_two_sided_p(z: float) -> float:
    if z is None or not math.isfinite(z):
        return float("nan") if z is None or math.isnan(z) else 0.0
    return math.erfc(abs(z) / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    # Continued fraction of the incomplete beta function (modified Lentz).
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 1000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|) for Student t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if not math.isfinite(t):
        return 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student t: the q with P(T <= q) = p, for 0 < p < 1."""
    if df is None or math.isnan(df) or df <= 0 or not 0.0 < p < 1.0:
        return float("nan")
    if p == 0.5:
        return 0.0
    upper = p > 0.5
    tail = 2.0 * (1.0 - p if upper else p)  # two-sided tail mass at |q|
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > tail:
        hi *= 2.0
        if hi > 1e12:
            break
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > tail:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    q = 0.5 * (lo + hi)
    return q if upper else -q


def _vectorised(fn, *series: pd.Series) -> pd.Series:
    out = [
        float("nan") if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals)
        else fn(*[float(v) for v in vals])
        for vals in zip(*series)
    ]
    return pd.Series(np.array(out, dtype="float64"))


@pandas_udf(T.DoubleType())
def _normal_p_udf(z: pd.Series) -> pd.Series:
    return _vectorised(normal_two_sided_p, z)


@pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorised(t_two_sided_p, t, df)


@pandas_udf(T.DoubleType())
def _t_q_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorised(t_quantile, p, df)


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def normal_p_value(z: Column) -> Column:
    """Two-sided normal p-value of a z statistic column (null stays null)."""
    return F.when(z.isNotNull() & ~F.isnan(z), _nan_to_null(_normal_p_udf(z)))


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided Student-t p-value."""
    ok = t.isNotNull() & ~F.isnan(t) & df.isNotNull() & (df > 0)
    return F.when(ok, _nan_to_null(_t_p_udf(t, df.cast("double"))))


def t_critical(df: Column, level: float = 0.95) -> Column:
    """Two-sided critical value of Student t at confidence ``level``."""
    p = F.lit(0.5 + level / 2.0)
    return F.when(df.isNotNull() & (df > 0), _nan_to_null(_t_q_udf(p, df.cast("double"))))
