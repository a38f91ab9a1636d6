"""Flag episodes against a code list.

A row is flagged for a condition when any of its diagnosis codes (first four
characters, trimmed, upper-cased) equals a code listed under that condition.

The validated code list is a small lookup. It is read once and becomes literal arrays,
so flagging is a narrow projection inside generated code, without join or shuffle, and
works alike on tables and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FLAG_COLUMNS
from ..functions.codes import any_in


def flag_column_name(name: str) -> str:
    return FLAG_COLUMNS.get(name, name.lower() + "_flag")


def flag_episodes(
    episodes: DataFrame,
    codes: DataFrame,
    diag_col: str = "diags",
    names: list[str] | None = None,
) -> DataFrame:
    """Add one 0/1 flag column per condition of the validated ``codes`` (name, code).

    ``names`` fixes the conditions (and so the output columns); by default the
    standard four conditions plus any other name present in the list.
    """
    by_name: dict[str, list[str]] = {}
    for r in codes.select("name", "code").distinct().collect():
        by_name.setdefault(r["name"], []).append(r["code"])
    wanted = list(names) if names is not None else [*FLAG_COLUMNS, *sorted(n for n in by_name if n not in FLAG_COLUMNS)]
    return episodes.withColumns(
        {flag_column_name(n): any_in(F.col(diag_col), by_name.get(n, [])).cast("int") for n in wanted}
    )
