"""Rate jobs: outcome rates per birth interval and per population group.

All of them reduce the person table (one row per person) by one grouped
aggregation to a handful of rows per group; rates are computed on the
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import COMPARISONS, OUTCOMES, RATE_SCALE
from ..functions.dates import age_in_years
from ..functions.numeric import rate_per
from ..operators.cohort import ethnicity_group, vax_group, with_cohort_and_running_variables
from ..operators.linkage import episodes_of_persons, in_follow_up
from ..operators.rates import rate_columns, rates_by
from ..session import output_path
from ..sinks import datasets
from . import common
from .persons import DEFAULT_COMPARISON

MONTH = "dob_month_hpv"
QUARTER = "dob_quarter_hpv"
ACADEMIC_YEAR = "dob_academic_year_hpv"


def interval_rates(
    spark: SparkSession, data_dir: str, interval: str, comparison: str = DEFAULT_COMPARISON, digits: int | None = None,
    persons: DataFrame | None = None,
) -> DataFrame:
    """Population, event totals and rates per birth interval of one comparison."""
    return rates_by(common.select_persons(spark, data_dir, comparison, persons), [interval], digits=digits)


def _save_rates(spark: SparkSession, df: DataFrame, name: str, interval: str) -> DataFrame:
    written = datasets.replace_dataset(df, output_path(spark, name))
    datasets.write_csv(written, output_path(spark, name + "_csv"), order_by=interval)
    return written


def monthly_outcome_rates(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, name: str | None = None,
    persons: DataFrame | None = None,
) -> DataFrame:
    """Rates per birth month (rounded half to even), saved as a table and a headed CSV."""
    df = interval_rates(spark, data_dir, MONTH, comparison, digits=2, persons=persons)
    return _save_rates(spark, df, name or f"rates_month_{comparison}", MONTH)


def quarterly_outcome_rates(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, name: str | None = None,
    persons: DataFrame | None = None,
) -> DataFrame:
    """Rates per birth quarter (rounded half to even), saved as a table and a headed CSV."""
    df = interval_rates(spark, data_dir, QUARTER, comparison, digits=2, persons=persons)
    return _save_rates(spark, df, name or f"rates_quarter_{comparison}", QUARTER)


def academic_year_outcome_rates(spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON) -> DataFrame:
    """Unrounded rates per birth academic year."""
    return interval_rates(spark, data_dir, ACADEMIC_YEAR, comparison)


PLOT_MEASURES = ["total_population", *rate_columns()]


def rates_long_for_plot(spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON) -> DataFrame:
    """Rates and population per month and quarter, one row per measure."""
    persons = common.analysis_persons(spark, data_dir, comparison)
    # One pass over persons: each person contributes to its month and its quarter.
    both = persons.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit("month").alias("interval_type"), F.col(MONTH).alias("interval")),
                F.struct(F.lit("quarter").alias("interval_type"), F.col(QUARTER).alias("interval")),
            )
        ).alias("iv"),
    ).select("*", "iv.interval_type", "iv.interval")
    wide = rates_by(both, ["interval_type", "interval"])
    return wide.select(
        "interval_type", "interval",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in PLOT_MEASURES
        ])).alias("m"),
    ).select("interval_type", "interval", "m.measure", "m.value")


def rates_by_quintile_month(spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON) -> DataFrame:
    """Unrounded rates per deprivation quintile and birth month."""
    return rates_by(common.analysis_persons(spark, data_dir, comparison), ["wimd_imd_quintile", MONTH])


def rates_by_region_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded rates per region and cohort, both comparisons."""
    return rates_by(common.analysis_persons(spark, data_dir), ["analysis", "region_code_census", "cohort"])


def rates_by_ethnicity_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded rates per vaccination group and ethnicity group, both comparisons."""
    p = common.analysis_persons(spark, data_dir).withColumns(
        {"vax_group": vax_group(F.col("cohort")), "ethnicity_group": ethnicity_group(F.col("ethpuk11_census"))}
    )
    return rates_by(p, ["analysis", "vax_group", "ethnicity_group"])


def all_cause_mortality_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths at a follow-up age per cohort, with rates, both comparisons."""
    p = common.analysis_persons(spark, data_dir)
    return p.groupBy("analysis", "cohort").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum(in_follow_up(F.col("age_at_death"))).cast("long").alias("deaths"),
    ).withColumn("rate", rate_per(F.col("deaths"), F.col("persons")))


def cause_of_death_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per cohort and cause class, with cervical and anal cancer mentions."""
    p = common.analysis_persons(spark, data_dir)
    return p.groupBy("analysis", "cohort", "cause_death").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("cerv_canc_death").cast("long").alias("cerv_mentions"),
        F.sum("anal_canc_death").cast("long").alias("anal_mentions"),
    )


def dysplasia_rates_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dysplasia rates per cohort counting inpatient only, outpatient only, or both."""
    population = with_cohort_and_running_variables(
        common.study_population(spark, data_dir), list(COMPARISONS)
    )
    # One row per (id, start date, setting) before the join, so a hot id
    # crosses the shuffle as a bounded number of rows.
    dysplasia = (
        common.flagged_episodes(spark, data_dir)
        .where(F.col("cervical_dysplasia_flag") == 1)
        .select("newnhsno", "start_date", "setting")
        .distinct()
    )
    hits = (
        episodes_of_persons(dysplasia, population, ["start_date", "setting"])
        .where(in_follow_up(F.col("age")) == 1)
        .groupBy(F.col("newnhsno").alias("final_nhs_number"))
        .agg(
            F.max((F.col("setting") == "APC").cast("int")).alias("APC"),
            F.max((F.col("setting") == "OP").cast("int")).alias("OP"),
            F.lit(1).alias("ANY"),
        )
    )
    label = common.analysis_label(list(COMPARISONS))
    long = (
        population.withColumn("analysis", label)
        .join(hits, "final_nhs_number", "left")
        .select(
            "analysis", "cohort",
            F.explode(F.array(*[
                F.struct(F.lit(s).alias("setting"), F.coalesce(F.col(s), F.lit(0)).alias("case"))
                for s in ("APC", "OP", "ANY")
            ])).alias("s"),
        )
    )
    return long.groupBy("analysis", "cohort", F.col("s.setting").alias("setting")).agg(
        F.count(F.lit(1)).alias("persons"), F.sum("s.case").cast("long").alias("cases")
    ).withColumn("rate", rate_per(F.col("cases"), F.col("persons")))


def cumulative_dysplasia_by_age(
    spark: SparkSession, data_dir: str, ages: tuple[int, int] = (15, 35)
) -> DataFrame:
    """Share of each cohort with a first dysplasia diagnosis by each completed year of age."""
    population = with_cohort_and_running_variables(
        common.study_population(spark, data_dir), list(COMPARISONS)
    ).withColumn("analysis", common.analysis_label(list(COMPARISONS)))
    first = (
        common.flagged_episodes(spark, data_dir)
        .where((F.col("cervical_dysplasia_flag") == 1) & F.col("start_date").isNotNull())
        .groupBy(F.col("newnhsno").alias("final_nhs_number"))
        .agg(F.min("start_date").alias("first_date"))
    )
    with_first = population.join(first, "final_nhs_number", "left").withColumn(
        "age_first", F.floor(age_in_years("first_date", "dob_census")).cast("int")
    )
    sizes = with_first.groupBy("analysis", "cohort").agg(F.count(F.lit(1)).alias("persons"))
    counts = (
        with_first.where(F.col("age_first").isNotNull())
        .groupBy("analysis", "cohort", "age_first")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = sizes.withColumn("age", F.explode(F.sequence(F.lit(ages[0]), F.lit(ages[1]))))
    cases = (
        common.join_on(grid, counts, ["analysis", "cohort"], "left")
        .groupBy("analysis", "cohort", "age", "persons")
        .agg(F.coalesce(F.sum(F.when(F.col("age_first") <= F.col("age"), F.col("n"))), F.lit(0)).cast("long").alias("cases"))
    )
    return cases.select(
        "analysis", "cohort", "age", "persons", "cases",
        (F.col("cases") / F.col("persons") * 100.0).alias("cumulative_pct"),
    )


def cohort_rate_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in outcome proportions between consecutive cohorts, with standard errors."""
    p = common.analysis_persons(spark, data_dir).where(F.col("cohort").isNotNull())
    flags = [flag for flag, _, _ in OUTCOMES]
    agg = p.groupBy("comparison", "cohort").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).cast("double").alias(f) for f in flags]
    )
    order = None
    for c in COMPARISONS.values():
        for i, band in enumerate(c.bands):
            cond = (F.col("comparison") == c.name) & (F.col("cohort") == band.label)
            order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    w = Window.partitionBy("comparison").orderBy("_order")
    paired = agg.withColumn("_order", order).select(
        "comparison",
        F.col("cohort").alias("cohort_from"),
        F.lead("cohort").over(w).alias("cohort_to"),
        F.col("n").alias("n1"),
        F.lead("n").over(w).alias("n2"),
        *[F.col(f).alias(f + "_1") for f in flags],
        *[F.lead(f).over(w).alias(f + "_2") for f in flags],
    ).where(F.col("cohort_to").isNotNull())
    long = paired.select(
        "comparison", "cohort_from", "cohort_to", "n1", "n2",
        F.explode(F.array(*[
            F.struct(
                F.lit(f).alias("outcome"),
                (F.col(f + "_1") / F.col("n1")).alias("p1"),
                (F.col(f + "_2") / F.col("n2")).alias("p2"),
            )
            for f in flags
        ])).alias("o"),
    )
    p1, p2 = F.col("o.p1"), F.col("o.p2")
    return long.select(
        "comparison", F.col("o.outcome").alias("outcome"), "cohort_from", "cohort_to",
        ((p2 - p1) * RATE_SCALE).alias("diff_per_100k"),
        (F.sqrt(p1 * (1 - p1) / F.col("n1") + p2 * (1 - p2) / F.col("n2")) * RATE_SCALE).alias("se_per_100k"),
    )


def setting_utilisation_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes and distinct patients per cohort, setting and financial year."""
    comps = list(COMPARISONS)
    population = with_cohort_and_running_variables(common.study_population(spark, data_dir), comps).withColumn(
        "analysis", common.analysis_label(comps)
    )
    sizes = population.groupBy("analysis", "cohort").agg(F.count(F.lit(1)).alias("cohort_persons"))
    episodes = common.flagged_episodes(spark, data_dir, settings=("APC", "OP", "AE"), extra=["fyear"])
    # The join brings each person's episodes together, so counting them moves no rows. A fixed number
    # of shares keeps small what a task counts; otherwise Spark would merge them by their compressed size.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    linked = episodes_of_persons(
        episodes, population.repartition(shares, "final_nhs_number"), ["setting", "fyear"], ["analysis", "cohort"]
    )
    per_person = linked.groupBy("newnhsno", "analysis", "cohort", "setting", "fyear").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_person.groupBy("analysis", "cohort", "setting", "fyear").agg(
        F.sum("_n").alias("episodes"), F.count(F.lit(1)).alias("persons")
    )
    return common.join_on(agg, sizes, ["analysis", "cohort"], "left").select(
        "analysis", "cohort", "setting", "fyear", "episodes", "persons",
        (F.col("episodes") / F.col("cohort_persons") * 1000.0).alias("per_1000"),
    )
