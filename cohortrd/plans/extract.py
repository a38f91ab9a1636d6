"""Episode extract jobs: the flagged two-setting extract, its year-by-year
restartable form, the three-setting union and the id quarantine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXTRACT_YEARS
from ..session import output_path
from ..sinks import datasets
from ..sources.episodes import blank_id, raw_with_setting
from ..sources.tables import APC, CODE_LIST, OP, input_state
from . import common

EXTRACT_COLUMNS = [*common.EPISODE_COLUMNS, *common.FLAGS]


def episode_extract_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient and outpatient episodes of 2009-2023 with code-list flags (lazy)."""
    return common.flagged_episodes(spark, data_dir).select(*EXTRACT_COLUMNS)


def episode_extract(
    spark: SparkSession,
    data_dir: str,
    name: str = "hes_episodes",
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """Build the flagged episode extract and save it as ``{name}_{YYYYMMDD}``, replacing
    any earlier table of that name whole."""
    path = output_path(spark, datasets.suffixed(name, run_date))
    return datasets.replace_dataset(episode_extract_frame(spark, data_dir), path)


def _completed_years(spark: SparkSession, manifest: str) -> set[int]:
    try:
        rows = spark.read.parquet(manifest).select("fyear").distinct().collect()
    except AnalysisException:
        return set()
    return {r["fyear"] for r in rows}


def episode_extract_restartable(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    years: Iterable[int] = EXTRACT_YEARS,
) -> DataFrame:
    """The episode extract written one financial year at a time.

    Each year is its own partition folder ``fyear=YYYY`` written in one job
    (files appear only when the job commits), and a year is recorded in a
    manifest only after its write has committed. A rerun skips recorded
    years and rewrites any other year whole, so a stop at any point loses
    nothing and duplicates nothing; rerunning a finished job changes nothing.
    Finished years count only for the episodes and code list they were built from.
    """
    state = input_state(spark, data_dir, (APC, OP, CODE_LIST))
    base = output_path(spark, name or "hes_episodes_by_year", state)
    manifest = base + "_manifest"
    years = list(years)
    done = _completed_years(spark, manifest)
    for year in years:
        if year in done:
            continue
        part = common.flagged_episodes(spark, data_dir, years=[year]).select(*EXTRACT_COLUMNS)
        part.write.mode("overwrite").parquet(f"{base}/fyear={year}")
        datasets.append_dataset(
            spark.createDataFrame([(year, dt.datetime.now(dt.timezone.utc).isoformat())], "fyear int, committed_at string"),
            manifest,
        )
    paths = [f"{base}/fyear={y}" for y in years]
    table = spark.read.option("basePath", base).parquet(*paths)
    return table.select(
        *common.EPISODE_COLUMNS, F.col("fyear").cast("int").alias("fyear"), *common.FLAGS
    )


def three_setting_episode_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient, outpatient and emergency episodes on common columns, stacked."""
    return common.flagged_episodes(spark, data_dir, settings=("APC", "OP", "AE")).select(*EXTRACT_COLUMNS)


def episode_id_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows of all settings whose patient id is null or blank, with the reason."""
    raw = raw_with_setting(spark, data_dir)
    reason = F.when(F.col("newnhsno").isNull(), F.lit("null_id")).when(blank_id(F.col("newnhsno")), F.lit("blank_id"))
    return (
        raw.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("setting", "episode_identifier", "fyear", "reason")
    )
