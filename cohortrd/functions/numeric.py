"""Numeric expressions: rates, log-odds, effectiveness, half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import RATE_SCALE


def rate_per(events: Column, population: Column, per: float = RATE_SCALE) -> Column:
    """``events / population * per`` as a double; null when the population is 0."""
    return F.try_divide(events.cast("double"), population.cast("double")) * F.lit(per)


def log_odds_of_rate(rate: Column, per: float = RATE_SCALE) -> Column:
    """``log(p / (1 - p))`` with ``p = rate / per``; null when p is 0 or 1 (or outside)."""
    p = rate / F.lit(per)
    return F.when((p > 0) & (p < 1), F.log(p / (F.lit(1.0) - p)))


def effectiveness(x: Column) -> Column:
    """Vaccine effectiveness from a log-odds effect: ``1 - exp(x)``."""
    return F.lit(1.0) - F.exp(x)


def round_half_even(df: DataFrame, digits: int = 2, columns: list[str] | None = None) -> DataFrame:
    """Round floating columns (all, or the named ones) half to even, as R's ``round``."""
    targets = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    return df.withColumns({c: F.bround(F.col(c), digits) for c in targets})
