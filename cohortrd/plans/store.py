"""A standing store of the current state of every hospital episode.

Each financial year's delivery brings new episodes and corrected copies of earlier ones.
The store keeps one row per episode, and taking in a delivery needs only the store and
that delivery. Rows lie by patient, so that linking them to persons again and again
needs no exchange of episodes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXTRACT_YEARS, PLACEHOLDER_ID
from ..session import output_path
from ..sinks import datasets
from . import common

KEY = ["setting", "episode_identifier"]
STATE = ["newnhsno", "start_date", "end_date", *common.FLAGS]


def current_state(rows: DataFrame) -> DataFrame:
    """One row per episode from rows that may be deliveries, stored states, or both.

    The latest ``fyear`` wins, then the latest ``end_date``; of rows that agree in both,
    each column takes its highest value. ``revised`` is 1 once two rows of an episode have differed.
    As the result can be merged again, neither the order of deliveries nor repeats matter.
    """
    state = F.struct(*STATE)
    latest = lambda c: F.max(F.struct("fyear", "end_date", F.col(c).alias("value")))["value"].alias(c)
    differs = (~F.min(state).eqNullSafe(F.max(state))).cast("int")
    return rows.groupBy(*KEY).agg(
        *[latest(c) for c in STATE if c != "end_date"],
        F.max(F.struct("fyear", "end_date"))["end_date"].alias("end_date"),
        F.max("fyear").alias("fyear"),
        F.greatest(F.max("revised"), differs).alias("revised"),
    ).select(*KEY, "newnhsno", "start_date", "end_date", "fyear", *common.FLAGS, "revised")


def deliveries(spark: SparkSession, data_dir: str, years: Iterable[int]) -> DataFrame:
    return common.flagged_episodes(spark, data_dir, years=years, extra=["fyear"]).withColumn("revised", F.lit(0))


def _save(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    return datasets.replace_by_key(rows, output_path(spark, name), "newnhsno", hot=F.col("newnhsno") == PLACEHOLDER_ID)


def current_episode_store(spark: SparkSession, data_dir: str, name: str = "current_episodes", years: Iterable[int] = EXTRACT_YEARS) -> DataFrame:
    """Build the store from the deliveries of ``years`` and save it under ``name``."""
    return _save(spark, current_state(deliveries(spark, data_dir, years)), name)


def take_in_delivery(spark: SparkSession, data_dir: str, year: int, name: str = "current_episodes") -> DataFrame:
    """Bring the store ``name`` up to date with the delivery of one more year, without reading earlier deliveries."""
    stored = datasets.current_dataset(spark, output_path(spark, name))
    return _save(spark, current_state(stored.unionByName(deliveries(spark, data_dir, [year]))), name)
