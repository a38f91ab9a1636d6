"""Participant flow: how many persons each selection rule leaves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import COMPARISONS, EXTRACT_YEARS, Comparison
from ..functions.dates import parse_date_text
from ..sources.episodes import raw_with_setting
from . import common


def selection_rules(c: Comparison) -> dict[str, Column]:
    """The rules of one comparison by name, in the order in which they are applied."""
    return {
        "usual_resident_enumerated": (F.col("uresindpuk11_census") == "1") & (F.col("cen_pr_flag") == "1"),
        "england": F.col("region_code_census").startswith("E"),
        "female": F.col("sex_census") == "2",
        "birth_window": F.col("birth_date").between(F.lit(c.birth_start), F.lit(c.birth_end)),
        "alive_at_start": F.col("dod_deaths").isNull() | (F.col("ageinyrs_deaths") >= c.start_age),
    }


def study_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons of both comparisons that pass each selection rule and all before it.

    The last step asks for an inpatient or outpatient record in the extract's years. Every person
    is placed at the first rule that they fail, and those counts are added up from the
    last step backwards. A missing value fails its rule; steps that nobody reaches keep
    their rows.
    """
    census = common.census(spark, data_dir).withColumn("birth_date", parse_date_text("dob_census"))
    names = ["census", *selection_rules(next(iter(COMPARISONS.values()))), "has_episode"]
    last = len(names) - 1
    reached = F.array(*[
        F.struct(
            F.lit(c.name).alias("comparison"),
            F.coalesce(*[F.when(~F.coalesce(rule, F.lit(False)), k) for k, rule in enumerate(selection_rules(c).values())], F.lit(last - 1)).alias("step"),
        )
        for c in COMPARISONS.values()
    ])
    placed = census.select("final_nhs_number", F.explode(reached).alias("r")).select("final_nhs_number", "r.*")
    seen = raw_with_setting(spark, data_dir, ("APC", "OP")).where(F.col("fyear").isin(list(EXTRACT_YEARS))).select(F.col("newnhsno").alias("final_nhs_number")).distinct()
    selected = placed.where(F.col("step") == last - 1).join(seen.withColumn("seen", F.lit(1)), "final_nhs_number", "left")
    counts = (
        placed.where(F.col("step") < last - 1).select("comparison", "step")
        .unionByName(selected.select("comparison", (F.col("step") + F.coalesce("seen", F.lit(0))).alias("step")))
        .groupBy("comparison", "step").agg(F.count("*").alias("n"))
    )
    steps = spark.createDataFrame([(c, k, name) for c in COMPARISONS for k, name in enumerate(names)], "comparison string, step int, rule string")
    by_step = Window.partitionBy("comparison").orderBy("step")
    persons = F.coalesce(F.sum("n").over(by_step.rowsBetween(0, Window.unboundedFollowing)), F.lit(0))
    return (
        steps.join(F.broadcast(counts), ["comparison", "step"], "left").withColumn("persons", persons)
        .withColumn("removed", F.coalesce(F.lag("persons").over(by_step) - F.col("persons"), F.lit(0)))
        .select("comparison", "step", "rule", "persons", "removed")
    )
