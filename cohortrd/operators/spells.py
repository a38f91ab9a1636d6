"""Merging overlapping date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_ranges(ranges: DataFrame, key: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """For each ``key`` and start day: the first day of the merged range it belongs to.

    Ranges include both days and merge when they share a day, directly or through
    others. Of the ranges that start on one day only the longest matters, so a key
    with very many rows is ordered as one row for each day. Returns ``key``, ``start``
    and ``merged_start``.
    """
    days = ranges.groupBy(key, start).agg(F.max(end).alias("_end"))
    by_day = Window.partitionBy(key).orderBy(start)
    latest = F.max("_end").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(latest.isNull() | (F.col(start) > latest), F.col(start))
    return days.withColumn("_opens", opens).select(
        key, start, F.last("_opens", ignorenulls=True).over(by_day).alias("merged_start")
    )
