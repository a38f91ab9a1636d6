"""Diagnoses prevented by vaccination, from incidence by age, calendar year and vaccination group."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COMPARISONS, VAX_GROUP
from ..functions.dates import DAYS_PER_YEAR, band_label, parse_date_text
from ..operators.cohort import vax_group
from ..operators.linkage import FOLLOW_UP_FLAGS
from ..operators.poisson import rate_ratios
from . import common

FIRST_DAY, LAST_DAY = dt.date(2009, 4, 1), dt.date(2024, 3, 31)
AGES = (19, 30)
REFERENCE = "Non-vaccinated"


def first_day_of_age(age: int) -> int:
    """Days after birth from which on a person has completed ``age`` years."""
    return math.ceil(age * DAYS_PER_YEAR)


def observed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days observed and first diagnoses per outcome, vaccination group, completed age and calendar year.

    Persons are counted by birth date and last day of observation before their time is
    divided, so that step works on a number of rows that the calendar bounds.
    """
    bands = tuple(b for c in COMPARISONS.values() for b in c.bands if b.start < c.birth_end)
    people = (
        common.census(spark, data_dir)
        .where("uresindpuk11_census = '1' and cen_pr_flag = '1' and region_code_census like 'E%' and sex_census = '2'")
        .select(F.col("final_nhs_number").alias("newnhsno"), parse_date_text("dob_census").alias("born"), "dod_deaths")
        .withColumn("vax_group", vax_group(band_label(F.col("born"), bands))).where("vax_group is not null")
        .withColumn("from", F.greatest(F.lit(FIRST_DAY), F.date_add("born", first_day_of_age(AGES[0]))))
        .withColumn("to", F.least(F.lit(LAST_DAY), F.date_add("born", first_day_of_age(AGES[1]) - 1), F.col("dod_deaths")))
    )
    flagged = common.flagged_episodes(spark, data_dir)
    diagnosed = flagged.where(" or ".join(f"{flag} = 1" for flag in FOLLOW_UP_FLAGS.values())).groupBy("newnhsno", "start_date").agg(
        *[F.max(flag).alias(outcome) for outcome, flag in FOLLOW_UP_FLAGS.items()]
    )
    firsts = (
        diagnosed.join(people.select("newnhsno", "from", "to"), "newnhsno").where("start_date between from and to")
        .groupBy("newnhsno").agg(*[F.min(F.when(F.col(o) == 1, F.col("start_date"))).alias(o) for o in FOLLOW_UP_FLAGS])
    )
    each = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("diagnosed")) for o in FOLLOW_UP_FLAGS])
    spans = (
        people.join(firsts, "newnhsno", "left").select("vax_group", "born", "from", "to", F.explode(each).alias("o"))
        .select("vax_group", "born", "from", F.coalesce("o.diagnosed", "to").alias("to"), "o.outcome", F.col("o.diagnosed").isNotNull().alias("event"))
        .where("from <= to").groupBy("outcome", "vax_group", "born", "from", "to", "event").agg(F.count("*").alias("persons"))
    )
    years = F.sequence(F.year("from"), F.year("to"))
    ages = F.array(*[F.struct(F.lit(a).alias("age"), F.lit(first_day_of_age(a)).alias("first"), F.lit(first_day_of_age(a + 1)).alias("next")) for a in range(*AGES)])
    begin = F.greatest("from", F.make_date("year", F.lit(1), F.lit(1)), F.date_add("born", F.col("a.first")))
    end = F.least("to", F.make_date("year", F.lit(12), F.lit(31)), F.date_add("born", F.col("a.next") - 1))
    return (
        spans.withColumn("year", F.explode(years)).withColumn("a", F.explode(ages))
        .withColumns({"begin": begin, "end": end}).where("begin <= end")
        .groupBy("outcome", "vax_group", F.col("a.age").alias("age"), "year")
        .agg(
            F.sum((F.datediff("end", "begin") + 1) * F.col("persons")).alias("time"),
            F.sum(F.when(F.col("event") & (F.col("end") == F.col("to")), F.col("persons")).otherwise(0)).alias("events"),
        )
    )


def fit_outcome(cells: pd.DataFrame) -> pd.DataFrame:
    """One row per vaccination group from the cells of one outcome."""
    ratios = rate_ratios(cells, "vax_group", REFERENCE, ["age", "year"])
    rows = []
    for group in sorted(set(VAX_GROUP.values())):
        own, ratio = cells[cells["vax_group"] == group], ratios.get(group)
        events = int(own["events"].sum())
        row = {"outcome": cells["outcome"].iloc[0], "vax_group": group, "person_years": own["time"].sum() / DAYS_PER_YEAR, "events": events}
        if group == REFERENCE:
            row |= {"rate_ratio": 1.0, "averted": 0.0}
        elif ratio:
            row |= {"rate_ratio": ratio.value, "ci_lower": ratio.lower, "ci_upper": ratio.upper, "averted": events * (1 / ratio.value - 1)}
        rows.append(row)
    return pd.DataFrame(rows, columns=["outcome", "vax_group", "person_years", "events", "rate_ratio", "ci_lower", "ci_upper", "averted"])


def vaccination_cases_averted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dysplasia and cancer diagnoses that each vaccination group was spared.

    Women born from September 1987 to August 1997 are observed at ages 19 to 29 from April 2009 to
    March 2024, until a first diagnosis or death. Poisson regression compares the groups'
    rates at equal age and in the same calendar year; ``averted`` is what a group would
    have had more at the rate of the unvaccinated. Ratios that aren't finite, positive
    and unique are null.
    """
    schema = "outcome string, vax_group string, person_years double, events long, rate_ratio double, ci_lower double, ci_upper double, averted double"
    return observed_cells(spark, data_dir).groupBy("outcome").applyInPandas(fit_outcome, schema)
