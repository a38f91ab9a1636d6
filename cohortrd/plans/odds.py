"""Adjusted odds ratios of the diagnosis outcomes between vaccination groups."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import NON_COHORT_VS_CATCH_UP
from ..operators.cohort import ethnicity_group, vax_group
from ..operators.logistic import adjusted_odds_ratio
from . import common

OUTCOMES = ["cerv_dysp", "cerv_can"]
CATEGORIES = ["wimd_imd_quintile", "ethnicity", "region_code_census"]


def pattern_counts(persons: DataFrame) -> DataFrame:
    """Persons and events per analysis, outcome, exposure and combination of categories.

    The exposed group is the more vaccinated one of the two that an analysis compares.
    """
    exposed = F.when(F.col("comparison") == NON_COHORT_VS_CATCH_UP.name, F.lit("Catch-up vaccination")).otherwise("Routine vaccination")
    counts = (
        persons.withColumns({"vax_group": vax_group(F.col("cohort")), "ethnicity": ethnicity_group(F.col("ethpuk11_census"))})
        .where("vax_group is not null")
        .groupBy("analysis", (F.col("vax_group") == exposed).cast("int").alias("exposed"), *CATEGORIES)
        .agg(F.count("*").alias("persons"), *[F.sum(o).alias(o) for o in OUTCOMES])
    )
    return counts.unpivot(["analysis", "exposed", *CATEGORIES, "persons"], OUTCOMES, "outcome", "events")


def fit_ratios(cells: pd.DataFrame) -> pd.DataFrame:
    """Crude and adjusted odds ratio of one analysis and outcome from its pattern counts."""
    ratio = adjusted_odds_ratio(cells, CATEGORIES)
    by = cells.groupby("exposed")[["persons", "events"]].sum().reindex([0, 1], fill_value=0)
    (n0, a0), (n1, a1) = by.loc[0], by.loc[1]
    against, agreeing = float(a0) * float(n1 - a1), float(a1) * float(n0 - a0)
    return pd.DataFrame([{
        "analysis": cells["analysis"].iloc[0], "outcome": cells["outcome"].iloc[0],
        "persons": int(cells["persons"].sum()), "events": int(cells["events"].sum()),
        "crude_or": agreeing / against if against and agreeing else None,
        "adjusted_or": ratio.value, "ci_lower": ratio.lower, "ci_upper": ratio.upper,
    }])


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of each diagnosis outcome for the more vaccinated group of both comparisons.

    Adjusted for deprivation quintile, ethnicity group and region by logistic regression. Persons
    are counted per combination of these first, so a fit works on a few thousand rows
    whatever their number. A ratio that isn't finite, positive and unique is null.
    """
    schema = "analysis string, outcome string, persons long, events long, crude_or double, adjusted_or double, ci_lower double, ci_upper double"
    return pattern_counts(common.analysis_persons(spark, data_dir)).groupBy("analysis", "outcome").applyInPandas(fit_ratios, schema)
