"""Jobs over persons: population selection, cohorts, outcome flags, the person table,
causes of death and death-record checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COMPARISONS, comparison
from ..functions.codes import normalise, stem3
from ..functions.dates import parse_date_text
from ..operators.cohort import cohort_band
from ..operators.linkage import (
    MENTION_COLUMNS,
    classify_cause,
    episodes_of_persons,
    follow_up_flags,
    in_follow_up,
)
from ..functions.codes import count_prefix
from ..session import output_path
from ..sinks import datasets
from ..sources.tables import CANCER_CODES, read_table
from . import common

DEFAULT_COMPARISON = "non_cohort_vs_catch_up"

PERSON_TABLE_COLUMNS = [
    "final_nhs_number", "dob_census", "dob_year_census", "dob_month_census",
    "region_code_census", "ethpuk11_census", "wimd_imd_decile", "wimd_imd_quintile",
    "dod_deaths", "age_at_death", "cerv_can", "cerv_dysp", "death", "underlying_code",
    "cause_death", "cerv_canc_death", "anal_canc_death", "any_other_noncanc_death",
]


def select_study_population(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON
) -> DataFrame:
    """Census persons meeting all population rules of one comparison."""
    return common.study_population(spark, data_dir, comparison).select(
        "final_nhs_number", "dob_census", "country", "dod_deaths", "ageinyrs_deaths"
    )


def assign_cohort_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth-cohort band of every census person under each comparison's bands."""
    census = common.census(spark, data_dir).select(
        "final_nhs_number", parse_date_text("dob_census").alias("dob")
    )
    return census.select(
        "final_nhs_number",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c.name).alias("comparison"), cohort_band(F.col("dob"), c).alias("cohort"))
                    for c in COMPARISONS.values()
                ]
            )
        ).alias("b"),
    ).select("final_nhs_number", "b.comparison", "b.cohort")


def birth_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows whose birth-date text is unreadable or disagrees with its parts."""
    census = common.census(spark, data_dir)
    parsed = parse_date_text("dob_census")
    agrees = (
        (F.year("parsed_dob") == F.col("dob_year_census"))
        & (F.month("parsed_dob") == F.col("dob_month_census"))
        & (F.dayofmonth("parsed_dob") == F.col("dob_day_census"))
    )
    return (
        census.select(
            "final_nhs_number", F.col("dob_census").alias("dob_text"), parsed.alias("parsed_dob"),
            "dob_year_census", "dob_month_census", "dob_day_census",
        )
        .withColumn(
            "reason",
            F.when(F.col("parsed_dob").isNull(), F.lit("unparseable")).when(
                ~F.coalesce(agrees, F.lit(False)), F.lit("parts_mismatch")
            ),
        )
        .where(F.col("reason").isNotNull())
        .select("final_nhs_number", "dob_text", "parsed_dob", "reason")
    )


def person_outcome_flags(spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON) -> DataFrame:
    """Per study person with an episode: follow-up cervical cancer and dysplasia flags."""
    return follow_up_flags(
        common.flagged_episodes(spark, data_dir), common.study_population(spark, data_dir, comparison)
    ).select("final_nhs_number", "cerv_can", "cerv_dysp")


def person_table_name(comp: str, run_date: dt.date | str | None = None) -> str:
    c = comparison(comp)
    lo, hi = c.follow_up
    return datasets.suffixed(f"analytical_hpv_{c.name}_age_{int(lo)}_{int(hi)}", run_date)


def person_dataset(
    spark: SparkSession,
    data_dir: str,
    comparison: str = DEFAULT_COMPARISON,
    name: str | None = None,
    match: str = "exact3",
    persons: DataFrame | None = None,
) -> DataFrame:
    """Build the person table of one comparison and save it under ``name`` (replaced whole).

    ``persons`` may carry already built analysis persons (exact-three matching)."""
    if persons is None:
        df = common.persons(spark, data_dir, comparison, match).select(*PERSON_TABLE_COLUMNS)
    else:
        df = common.select_persons(spark, data_dir, comparison, persons).select(*PERSON_TABLE_COLUMNS)
    path = output_path(spark, name or person_table_name(comparison))
    return datasets.replace_dataset(df, path)


ANALYSIS_COLUMNS = [
    "final_nhs_number", "cohort", "dob_month_hpv", "dob_quarter_hpv", "dob_academic_year_hpv",
    "cerv_can", "cerv_dysp", "cerv_canc_death", "anal_canc_death", "any_other_noncanc_death",
]


def analysis_person_table(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, name: str | None = None,
    persons: DataFrame | None = None,
) -> DataFrame:
    """Study persons with cohort band and running variables, saved under ``name``."""
    df = common.select_persons(spark, data_dir, comparison, persons).select(*ANALYSIS_COLUMNS)
    path = output_path(spark, name or datasets.suffixed(f"analysis_persons_{comparison}"))
    return datasets.replace_dataset(df, path)


def episodes_with_age(spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON) -> DataFrame:
    """Episodes of study persons with birth date, age at start and follow-up flag."""
    linked = episodes_of_persons(
        common.flagged_episodes(spark, data_dir),
        common.study_population(spark, data_dir, comparison),
        ["episode_identifier", "setting", "start_date", "cervical_cancer_flag", "cervical_dysplasia_flag"],
    )
    return linked.select(
        "newnhsno", "episode_identifier", "setting", "start_date", "dob_census", "age",
        in_follow_up(F.col("age")).alias("in_follow_up"),
        "cervical_cancer_flag", "cervical_dysplasia_flag",
    )


def diagnosis_age_range(spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON) -> DataFrame:
    """Youngest and oldest age at a flagged dysplasia or cancer episode of study persons."""
    # Flagged episodes are counted per (id, start date) before the join, so
    # a hot id crosses the shuffle as at most one row per day.
    per_day = (
        common.flagged_episodes(spark, data_dir)
        .where(F.col("start_date").isNotNull())
        .groupBy("newnhsno", "start_date")
        .agg(
            F.sum((F.col("cervical_dysplasia_flag") == 1).cast("long")).alias("n_dysplasia"),
            F.sum((F.col("cervical_cancer_flag") == 1).cast("long")).alias("n_cancer"),
        )
    )
    linked = episodes_of_persons(
        per_day, common.study_population(spark, data_dir, comparison), ["start_date", "n_dysplasia", "n_cancer"]
    )
    long = linked.select(
        "age",
        in_follow_up(F.col("age")).alias("in_fu"),
        F.explode(
            F.array(
                F.struct(F.lit("cervical_dysplasia").alias("condition"), F.col("n_dysplasia").alias("n")),
                F.struct(F.lit("cervical_cancer").alias("condition"), F.col("n_cancer").alias("n")),
            )
        ).alias("c"),
    ).where(F.col("c.n") > 0)
    return long.groupBy(F.col("c.condition").alias("condition")).agg(
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.sum("c.n").cast("long").alias("episodes"),
        F.sum(F.col("c.n") * F.col("in_fu")).cast("long").alias("in_window"),
    )


def first_diagnosis_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and condition, the first flagged episode: date, setting, identifier."""
    episodes = common.flagged_episodes(spark, data_dir).where(F.col("start_date").isNotNull())
    long = episodes.select(
        "newnhsno", "start_date", "setting", "episode_identifier",
        F.explode(
            F.array(*[
                F.struct(F.lit(cond).alias("condition"), (F.col(flag) == 1).alias("hit"))
                for flag, cond in (
                    ("cervical_cancer_flag", "cervical_cancer"),
                    ("cervical_dysplasia_flag", "cervical_dysplasia"),
                    ("anal_cancer_flag", "anal_cancer"),
                    ("maternal_cervix_flag", "maternal_cervix"),
                )
            ])
        ).alias("c"),
    ).where("c.hit")
    # min over (date, setting, identifier): 'APC' sorts before 'OP', so ties on the
    # date go to the inpatient episode and then to the smallest identifier.
    return long.groupBy("newnhsno", F.col("c.condition").alias("condition")).agg(
        F.min(F.struct("start_date", "setting", "episode_identifier")).alias("first"),
        F.count(F.lit(1)).alias("episodes"),
    ).select(
        "newnhsno", "condition",
        F.col("first.start_date").alias("first_date"),
        F.col("first.setting").alias("first_setting"),
        F.col("first.episode_identifier").alias("first_identifier"),
        "episodes",
    )


def cause_of_death_class(spark: SparkSession, data_dir: str, match: str = "exact3") -> DataFrame:
    """Each census row classified Alive / Death: Cancer / Death: Other by its underlying cause."""
    census = common.census(spark, data_dir).select("final_nhs_number", "dod_deaths", "fic10und_deaths")
    return classify_cause(census, read_table(spark, data_dir, CANCER_CODES), match).select(
        "final_nhs_number", "death", "underlying_code", "cause_death"
    )


def unmatched_cause_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underlying-cause stems of deaths with no exact entry in the cancer list."""
    codes = read_table(spark, data_dir, CANCER_CODES).select(normalise("code").alias("code"))
    exact = codes.select(F.col("code").alias("underlying_code")).distinct()
    # A cause may be recorded with fewer than three characters, so shorter beginnings count too.
    stems = codes.select(F.explode(F.array(*[F.substring("code", 1, n) for n in (0, 1, 2, 3)])).alias("underlying_code")).distinct().withColumn(
        "prefix_matches", F.lit(True)
    )
    deaths = (
        common.census(spark, data_dir)
        .where(F.col("dod_deaths").isNotNull())
        .select(stem3("fic10und_deaths").alias("underlying_code"))
    )
    # Null stems never equal a code, so they stay unmatched and form their own row.
    unmatched = deaths.join(exact, "underlying_code", "left_anti")
    return (
        unmatched.groupBy("underlying_code").agg(F.count(F.lit(1)).alias("deaths"))
        .join(stems, "underlying_code", "left")
        .select("underlying_code", "deaths", F.coalesce("prefix_matches", F.lit(False)).alias("prefix_matches"))
    )


def mention_code_flags(
    spark: SparkSession, data_dir: str, prefixes: tuple[str, ...] = ("C53", "C21")
) -> DataFrame:
    """Per death and code stem: whether any of the 16 cause fields starts with it, and how many."""
    deaths = common.census(spark, data_dir).where(F.col("dod_deaths").isNotNull())
    per_prefix = F.array(*[
        F.struct(F.lit(p).alias("prefix"), count_prefix(MENTION_COLUMNS, p).alias("positions"))
        for p in prefixes
    ])
    return deaths.select("final_nhs_number", F.explode(per_prefix).alias("m")).select(
        "final_nhs_number",
        F.col("m.prefix").alias("prefix"),
        (F.col("m.positions") > 0).cast("int").alias("flag"),
        F.col("m.positions").cast("int").alias("positions"),
    )


def death_date_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the death records: date ranges and counts."""
    c = common.census(spark, data_dir)
    return c.agg(
        F.min("dor_deaths").alias("min_dor"),
        F.min("dod_deaths").alias("min_dod"),
        F.max("dor_deaths").alias("max_dor"),
        F.max("dod_deaths").alias("max_dod"),
        F.count("dod_deaths").alias("deaths"),
        F.count(F.when(F.col("dor_deaths") < F.col("dod_deaths"), 1)).alias("registered_before_death"),
    )


def registration_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from death to registration per year of death: median (lower middle), max, over a year."""
    d = (
        common.census(spark, data_dir)
        .where(F.col("dod_deaths").isNotNull() & F.col("dor_deaths").isNotNull())
        .select(F.year("dod_deaths").alias("death_year"), F.datediff("dor_deaths", "dod_deaths").alias("delay"))
    )
    # percentile_disc(0.5) is the lower middle value for even counts; it is an
    # exact aggregate, so one hot year is still handled by its own task.
    return d.groupBy("death_year").agg(
        F.count(F.lit(1)).alias("deaths"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("int").alias("median_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        F.count(F.when(F.col("delay") > 365, 1)).alias("over_365"),
    )
