"""Person tables as they stood at yearly data cuts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COMPARISONS
from ..operators.cohort import select_study_population
from ..operators.linkage import MENTION_COLUMNS, person_dataset
from ..session import materialise, output_path
from ..sinks import datasets
from ..sources.tables import CANCER_CODES, read_table
from . import common
from .persons import PERSON_TABLE_COLUMNS

DATA_CUTS = tuple(dt.date(year, 3, 31) for year in range(2020, 2025))
SUMS = ["cerv_dysp", "cerv_can", "death", "any_other_noncanc_death"]


def census_at(census: DataFrame, cut: dt.date) -> DataFrame:
    """The census as known at ``cut``: persons whose death was registered later, or never, are alive."""
    registered = F.col("dor_deaths") <= F.lit(cut)
    return census.withColumns({c: F.when(registered, F.col(c)) for c in ["dod_deaths", "ageinyrs_deaths", *MENTION_COLUMNS, "dor_deaths"]})


def results_by_data_cut(
    spark: SparkSession, data_dir: str, data_cuts: Iterable[dt.date] = DATA_CUTS, name: str = "persons_at_cut"
) -> DataFrame:
    """Build and save both comparisons' person tables from what had arrived by each date.

    A death counts once it is registered, an episode once its financial year has ended.
    Each table is saved as ``<name>_<comparison>_<YYYYMMDD>`` and readable by that name;
    saving it again leaves no earlier copy of this process. Only episodes with a diagnosis
    that the tables report are needed, so these are picked out once for all dates. Returns persons and
    events per comparison and date, zeros where there is nobody.
    """
    episodes = materialise(
        common.flagged_episodes(spark, data_dir, extra=["fyear"]).where("cervical_cancer_flag = 1 or cervical_dysplasia_flag = 1")
        .withColumn("complete_from", F.make_date(F.col("fyear") + 1, F.lit(3), F.lit(31)))
    )
    counted = None
    for cut in sorted(set(data_cuts)):
        population = select_study_population(census_at(common.census(spark, data_dir), cut), list(COMPARISONS))
        arrived = episodes.where(F.col("complete_from") <= F.lit(cut))
        persons = person_dataset(population, arrived, read_table(spark, data_dir, CANCER_CODES), keep=["comparison"]).persist()
        for comparison in COMPARISONS:
            own = persons.where(F.col("comparison") == comparison).select(*PERSON_TABLE_COLUMNS)
            saved = datasets.replace_dataset(own, output_path(spark, datasets.suffixed(f"{name}_{comparison}", cut)), keep=0)
            sums = saved.agg(F.count("*").alias("persons"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS])
            row = sums.select(F.lit(comparison).alias("comparison"), F.lit(cut).alias("data_cut"), "*")
            counted = row if counted is None else counted.unionByName(row)
        persons.unpersist()
    if counted is None:
        raise ValueError("no data cut was asked for")
    return counted
