"""Expressions over diagnosis and cause-of-death codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid code: a letter, two digits, and optionally a fourth digit or 'X'.
VALID_CODE_PATTERN = r"^[A-Z][0-9]{2}[0-9X]?$"


WHITE_SPACE = " \t\n\r\f\v"


def trimmed(col: Column | str) -> Column:
    """Text without surrounding white space of any kind."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def normalise(col: Column | str) -> Column:
    """Trim surrounding white space and upper-case a code."""
    return F.upper(trimmed(col))


def stem3(col: Column | str) -> Column:
    """First three characters of the normalised code (null stays null)."""
    return F.substring(normalise(col), 1, 3)


def code_array(cols: list[str], prefix_len: int = 4) -> Column:
    """Array of the normalised leading characters of several code columns."""
    return F.array(*[F.substring(normalise(c), 1, prefix_len) for c in cols])


def any_in(codes: Column, allowed: list[str]) -> Column:
    """True when some element of ``codes`` is in ``allowed`` (nulls never match)."""
    if not allowed:
        return F.lit(False)
    lit_codes = F.array(*[F.lit(c) for c in sorted(set(allowed))])
    return F.coalesce(F.arrays_overlap(codes, lit_codes), F.lit(False))


def count_prefix(cols: list[str], prefix: str) -> Column:
    """Number of columns whose normalised value starts with ``prefix``."""
    hits = [F.coalesce(normalise(c).startswith(prefix), F.lit(False)).cast("int") for c in cols]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def diag_columns(columns: list[str], prefix: str = "diag_4_") -> list[str]:
    """Diagnosis code columns of a table, in position order."""
    return sorted(c for c in columns if c.startswith(prefix))
