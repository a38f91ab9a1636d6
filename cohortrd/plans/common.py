"""Shared lazy builders used by the study's jobs.

Each returns a lazy DataFrame over the input tables in ``data_dir``; nothing
is computed until a job acts on it. Jobs that reuse one of these several
times in a single plan rely on Spark's exchange reuse, and the full study run
materialises them as written tables instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COMPARISONS, EXTRACT_YEARS, FLAG_COLUMNS, Comparison, comparison
from ..operators.cohort import select_study_population, with_cohort_and_running_variables
from ..operators.flags import flag_episodes
from ..operators.linkage import person_dataset as link_person_dataset
from ..sources.episodes import load_settings
from ..sources.lookups import validated_code_list
from ..sources.tables import CANCER_CODES, CENSUS, CODE_LIST, read_table

EPISODE_COLUMNS = ["newnhsno", "start_date", "end_date", "episode_identifier", "setting"]
FLAGS = list(FLAG_COLUMNS.values())


def code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_code_list(read_table(spark, data_dir, CODE_LIST))


def flagged_episodes(
    spark: SparkSession,
    data_dir: str,
    settings: Iterable[str] = ("APC", "OP"),
    years: Iterable[int] | None = EXTRACT_YEARS,
    extra: Iterable[str] = (),
) -> DataFrame:
    """Harmonised, id-filtered episodes of the settings with the four code-list flags."""
    episodes = load_settings(spark, data_dir, settings, years)
    flagged = flag_episodes(episodes, code_list(spark, data_dir), names=list(FLAG_COLUMNS))
    return flagged.select(*EPISODE_COLUMNS, *extra, *FLAGS)


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CENSUS)


def _comparisons(comps) -> list[Comparison]:
    if comps is None:
        return list(COMPARISONS.values())
    return [comparison(c) for c in (comps if isinstance(comps, (list, tuple)) else [comps])]


def study_population(spark: SparkSession, data_dir: str, comps=None) -> DataFrame:
    """Study population of one or more comparisons (all when ``comps`` is None)."""
    return select_study_population(census(spark, data_dir), _comparisons(comps))


PERSON_EXTRA = ["comparison", "fu_lo", "fu_hi"]


def persons(
    spark: SparkSession, data_dir: str, comps=None, match: str = "exact3", episodes: DataFrame | None = None
) -> DataFrame:
    """The person table of one or more comparisons (lazy), with ``comparison``.

    ``episodes`` may be an already written flagged episode extract."""
    return link_person_dataset(
        study_population(spark, data_dir, comps),
        episodes if episodes is not None else flagged_episodes(spark, data_dir),
        read_table(spark, data_dir, CANCER_CODES),
        match,
        keep=PERSON_EXTRA,
    )


def analysis_persons(spark: SparkSession, data_dir: str, comps=None, episodes: DataFrame | None = None) -> DataFrame:
    """Person table with ``cohort``, running variables and the printed ``analysis`` label."""
    cs = _comparisons(comps)
    return with_cohort_and_running_variables(persons(spark, data_dir, cs, episodes=episodes), cs).withColumn(
        "analysis", analysis_label(cs)
    )


def select_persons(spark: SparkSession, data_dir: str, comps=None, persons: DataFrame | None = None) -> DataFrame:
    """Analysis persons of the comparisons: built from the tables, or taken from an
    already built (both-comparison) frame so that a run builds persons once."""
    if persons is None:
        return analysis_persons(spark, data_dir, comps)
    return persons.where(F.col("comparison").isin([c.name for c in _comparisons(comps)]))


def analysis_label(comps) -> "F.Column":
    """Printed analysis label of the row's ``comparison``."""
    label = None
    for c in _comparisons(comps):
        cond = F.col("comparison") == c.name
        label = F.when(cond, F.lit(c.label)) if label is None else label.when(cond, F.lit(c.label))
    return label


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` treating nulls as equal (null cohorts are real groups)."""
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_r_" + k))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*["_r_" + k for k in keys])
