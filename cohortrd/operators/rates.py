"""Event rates per group.

``rates_by`` is one grouped aggregation (partial aggregation map-side, one
shuffle on the group keys) of the population and event sums, followed by
per-group rate columns. Null group keys form groups of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import OUTCOMES, RATE_SCALE
from ..functions.numeric import rate_per, round_half_even


def rates_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    outcomes: Sequence[tuple[str, str, str]] = OUTCOMES,
    per: float = RATE_SCALE,
    digits: int | None = None,
    population: str = "total_population",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Population (row count), event totals and rates per ``per`` for each group.

    ``outcomes`` lists ``(flag column, total column, rate column)``. ``digits``
    rounds the rates half to even when given. ``also`` lists further aggregates of each group.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(population),
        *[F.coalesce(F.sum(flag), F.lit(0)).cast("long").alias(total) for flag, total, _ in outcomes],
        *also,
    )
    out = agg.withColumns({rate: rate_per(F.col(total), F.col(population), per) for _, total, rate in outcomes})
    if digits is not None:
        out = round_half_even(out, digits, [rate for _, _, rate in outcomes])
    return out


def rate_columns(outcomes: Sequence[tuple[str, str, str]] = OUTCOMES) -> list[str]:
    return [r for _, _, r in outcomes]

