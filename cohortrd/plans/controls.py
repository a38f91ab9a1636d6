"""Discontinuities in every diagnosis category, as controls of the study's effect.

Vaccination can't change most diseases. If their rates jump at the cut-off as well,
the jump in dysplasia may come from something else that changes with the birth date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CUTOFF, EXTRACT_YEARS, RATE_SCALE
from ..operators.bandwidth import mse_bandwidths
from ..operators.cohort import with_cohort_and_running_variables
from ..operators.discontinuity import local_linear_rd
from ..operators.linkage import episodes_of_persons, in_follow_up
from ..session import materialise
from ..sources.episodes import load_settings
from . import common
from .discontinuity import MONTH, cells, long_cells
from .persons import DEFAULT_COMPARISON

CATEGORY = "^[A-Z][0-9]{2}$"


def persons_by_category(spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON) -> DataFrame:
    """Persons per diagnosis ``category`` and birth month.

    A category is the first three characters of a code. A person has it if an inpatient
    or outpatient episode that started in the person's follow-up carries it.
    """
    found = F.filter(F.array_distinct(F.transform("diags", lambda code: F.substring(code, 1, 3))), lambda stem: stem.rlike(CATEGORY))
    episodes = load_settings(spark, data_dir, ("APC", "OP"), EXTRACT_YEARS).withColumn("categories", found).where(F.size("categories") > 0)
    people = with_cohort_and_running_variables(
        common.study_population(spark, data_dir, comparison), [comparison]
    )
    linked = episodes_of_persons(episodes, people, ["start_date", "categories"], [MONTH]).where(in_follow_up(F.col("age")) == 1)
    # Only episodes in follow-up are spread over their categories.
    had = linked.select("newnhsno", MONTH, F.explode("categories").alias("category")).distinct()
    return had.groupBy("category", MONTH).agg(F.count("*").alias("persons"))


def with_false_discovery_rate(df: DataFrame, p: str = "p_value") -> DataFrame:
    """``df`` with ``q_value``, the least share of false findings at which a row counts as one (Benjamini and Hochberg).

    Rows without a p-value get none and don't count as tests. One task orders all rows, so
    ``df`` should be a table of results.
    """
    ordered = Window.orderBy(F.col(p).asc_nulls_first())
    upto = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tests = F.count(p).over(Window.partitionBy())
    ranked = df.withColumn("_q", F.try_divide(F.col(p) * tests, F.count(p).over(upto)))
    least = F.min("_q").over(ordered.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return ranked.withColumn("q_value", F.when(F.col(p).isNotNull(), least)).drop("_q")


def diagnosis_discontinuity_scan(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Sharp discontinuity at the cut-off in the rate of every diagnosis category.

    Rates are per 100,000 persons of a birth month, 0 where nobody has the category. All
    fits share the bandwidth that is best for the dysplasia rate, and use
    nearest-neighbour errors. ``q_value`` allows for the number of categories.
    """
    months = cells(spark, data_dir, comparison)
    dysplasia = long_cells(months, ["dysplasia_diagnosis_rate"], MONTH).withColumn("cutoff", F.lit(float(cutoff)))
    best = mse_bandwidths(dysplasia, ["outcome", "cutoff"]).select("h").first()
    counts = materialise(persons_by_category(spark, data_dir, comparison))

    # One entry per birth month of the study, so the list stays short.
    population = F.array(*[
        F.struct(F.lit(row[MONTH]).alias("x"), F.lit(row["total_population"]).cast("double").alias("w"))
        for row in months.select(MONTH, "total_population").collect()
    ])
    categories = counts.groupBy("category").agg(
        F.sum("persons").alias("persons"),
        F.map_from_entries(F.collect_list(F.when(F.col(MONTH).isNotNull(), F.struct(MONTH, "persons")))).alias("had"),
    )
    rates = categories.select("category", "had", F.explode(population).alias("month")).select(
        "category", F.col("month.x").alias("x"), F.col("month.w").alias("w"),
        (F.coalesce(F.col("had")[F.col("month.x")], F.lit(0)) / F.col("month.w") * RATE_SCALE).alias("y"),
        F.lit(float(cutoff)).alias("cutoff"), F.lit(best.h if best else None).cast("double").alias("h"),
    )
    fits = local_linear_rd(rates, ["category"], variance="nn")
    table = categories.select("category", "persons").join(fits, "category", "left")
    return with_false_discovery_rate(table).select(
        "category", "persons", "estimate", "se", "ci_lower", "ci_upper", "p_value", "q_value"
    )
