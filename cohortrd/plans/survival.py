"""Survival without a diagnosis, by age and birth cohort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import COMPARISONS
from ..functions.dates import age_in_years
from ..operators.cohort import with_cohort_and_running_variables
from ..operators.linkage import episodes_of_persons
from . import common

DATA_END = dt.date(2024, 3, 31)


def observed_persons(spark: SparkSession, data_dir: str, data_end: dt.date) -> DataFrame:
    """Study persons of both comparisons with the age at which their observation ends
    (``end_age``) and whether it ends with a dysplasia diagnosis (``event``)."""
    comparisons = list(COMPARISONS.values())
    persons = with_cohort_and_running_variables(common.study_population(spark, data_dir), comparisons).select(
        "final_nhs_number", "dob_census", "fu_lo", "fu_hi", "dod_deaths", "cohort", common.analysis_label(comparisons).alias("analysis"),
        F.least("dod_deaths", F.lit(data_end)).alias("last_day"),
    )
    diagnosed = common.flagged_episodes(spark, data_dir).where("cervical_dysplasia_flag = 1").select("newnhsno", "start_date").distinct()
    first = (
        episodes_of_persons(diagnosed, persons, ["start_date"], ["last_day"])
        .where("age >= fu_lo and age < fu_hi and start_date <= last_day")
        .groupBy(F.col("newnhsno").alias("final_nhs_number")).agg(F.min("age").alias("event_age"))
    )
    end_age = F.coalesce("event_age", F.least(age_in_years("last_day", "dob_census"), F.col("fu_hi")))
    return (
        persons.join(first, "final_nhs_number", "left")
        .select("analysis", "cohort", "fu_lo", "fu_hi", end_age.alias("end_age"), F.col("event_age").isNotNull().alias("event"))
        .where("end_age >= fu_lo")
    )


def dysplasia_free_survival(spark: SparkSession, data_dir: str, data_end: dt.date = DATA_END) -> DataFrame:
    """Share of each birth cohort without a dysplasia diagnosis by each year of age in follow-up.

    Kaplan-Meier estimates by day of age: persons leave the risk set when they are
    diagnosed, die, reach the end of follow-up or the data end, and whoever leaves on a day
    still counts on it. Persons are first counted by the day on which their observation
    ends, so the curves are computed from at most one row for each cohort and day of age.
    """
    group = ["analysis", "cohort"]
    days = observed_persons(spark, data_dir, data_end).groupBy(*group, "fu_lo", "fu_hi", "end_age").agg(
        F.count("*").alias("persons"), F.count_if("event").alias("events")
    )
    still_there = F.sum("persons").over(Window.partitionBy(*group).orderBy(F.desc("end_age")))
    ages = F.sequence(F.col("fu_lo").cast("int"), F.col("fu_hi").cast("int") - 1)
    by_age = days.withColumn("remaining", 1 - F.col("events") / still_there).withColumn("age", F.explode(ages))
    within = F.least(F.greatest(F.col("end_age") - F.col("age"), F.lit(0.0)), F.lit(1.0))
    return (
        by_age.groupBy(*group, "age")
        .agg(
            F.coalesce(F.sum(F.when(F.col("end_age") >= F.col("age"), F.col("persons"))), F.lit(0)).alias("at_risk"),
            F.coalesce(F.sum(F.when(F.floor("end_age") == F.col("age"), F.col("events"))), F.lit(0)).alias("events"),
            F.sum(within * F.col("persons")).alias("person_years"),
            F.product(F.when(F.col("end_age") < F.col("age") + 1, F.col("remaining")).otherwise(1.0)).alias("survival"),
        )
        .withColumn("survival", F.when(F.col("at_risk") > 0, F.col("survival")))
    )
