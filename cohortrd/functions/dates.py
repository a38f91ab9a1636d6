"""Date expressions: reading birth-date text, ages, month indices, financial years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import Band

DAYS_PER_YEAR = 365.25

# Accepted layouts of a date held as text: a bare date, or a date followed by a
# time with a space or 'T' separator.
DATE_TEXT_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss.SSS")


def parse_date_text(col: Column | str) -> Column:
    """Date part of a date/timestamp held as text; null when unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in DATE_TEXT_FORMATS])


def age_in_years(end: Column | str, start: Column | str) -> Column:
    """Whole-day difference divided by 365.25, as a double (null if either is null)."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(e, s).cast("double") / F.lit(DAYS_PER_YEAR)


def month_index(year: Column | str, month: Column | str, base_year: int) -> Column:
    """Months since September of ``base_year`` (September = 0); null parts give null."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return (m + (y - F.lit(base_year)) * 12 - 9).cast("int")


def floor_div(col: Column, k: int) -> Column:
    """Floor of ``col / k`` as int, rounding negatives down."""
    return F.floor(col / F.lit(k)).cast("int")


def financial_year(d: Column) -> Column:
    """Financial year starting in April: calendar year from April, else the year before."""
    return F.when(F.month(d) >= 4, F.year(d)).otherwise(F.year(d) - 1)


def band_label(d: Column, bands: tuple[Band, ...]) -> Column:
    """Label of the inclusive date band holding ``d``; null when none does."""
    expr = None
    for band in bands:
        cond = (d >= F.lit(band.start)) & (d <= F.lit(band.end))
        expr = F.when(cond, F.lit(band.label)) if expr is None else expr.when(cond, F.lit(band.label))
    return expr if expr is not None else F.lit(None).cast("string")
