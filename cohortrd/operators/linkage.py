"""Link episodes to persons: follow-up diagnosis flags, causes of death, the person table.

Join strategy. Persons and episodes are both large and keyed by the person
id, so they meet in a shuffle join on that id, which holds the persons and streams the episodes. Only the columns the flags need
cross the shuffle, episodes are narrowed to flagged rows first when only
flags matter and pre-aggregated to one row per (id, start date), and the
roll-up to one row per person reuses the join's hash partitioning. The inner join lets adaptive execution
split a hot id (such as a placeholder id carried by a large share of
episodes), and Spark's runtime Bloom filter drops episodes of ids outside the
filtered population before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import count_prefix, normalise, stem3
from ..functions.dates import age_in_years

MENTION_COLUMNS = ["fic10und_deaths", *[f"fic10men{i}_deaths" for i in range(1, 16)]]

FOLLOW_UP_FLAGS = {"cerv_can": "cervical_cancer_flag", "cerv_dysp": "cervical_dysplasia_flag"}


def shared_out(persons: DataFrame) -> DataFrame:
    """``persons`` for a join by id in which each task holds its share of them, never all.

    Parquet files are far smaller than their rows in memory, so Spark would send a few
    columns of millions of persons to every task. The other side streams past and may
    have any number of rows of one id.
    """
    return persons.hint("shuffle_hash")


def episodes_of_persons(
    episodes: DataFrame, persons: DataFrame, columns: list[str], person_columns: list[str] = ()
) -> DataFrame:
    """Episodes whose id equals (exact text) a person's id, with the person's birth date
    as ``dob_census``, the episode age ``age`` in years and the person's follow-up
    bounds ``fu_lo``/``fu_hi``."""
    p = persons.select(
        F.col("final_nhs_number").alias("newnhsno"), "dob_census", "fu_lo", "fu_hi", *person_columns
    )
    linked = episodes.select("newnhsno", *columns).join(shared_out(p), "newnhsno")
    if "start_date" in columns:
        linked = linked.withColumn("age", age_in_years("start_date", "dob_census"))
    return linked


def in_follow_up(age: Column) -> Column:
    """0/1: ``age`` inside the row's follow-up window ``[fu_lo, fu_hi)``; null age gives 0."""
    return F.when((age >= F.col("fu_lo")) & (age < F.col("fu_hi")), 1).otherwise(0)


def follow_up_flags(
    episodes: DataFrame,
    persons: DataFrame,
    flags: dict[str, str] = FOLLOW_UP_FLAGS,
) -> DataFrame:
    """Per person with at least one episode: 1 when an episode carrying the flag
    started inside the person's follow-up age window, else 0 (null start dates
    never count).

    Episodes are first reduced to one row per (id, start date) by a
    partial-then-final aggregation, so an id carried by a large share of
    episodes (a placeholder, say) reaches the join as at most one row per
    calendar day instead of one per episode; the roll-up to persons then
    reuses the join's partitioning."""
    per_day = episodes.groupBy("newnhsno", "start_date").agg(
        *[F.max((F.col(src) == 1).cast("int")).alias(src) for src in flags.values()]
    )
    linked = episodes_of_persons(per_day, persons, ["start_date", *flags.values()])
    return linked.groupBy(F.col("newnhsno").alias("final_nhs_number")).agg(
        *[
            F.max(F.when(F.col(src) == 1, in_follow_up(F.col("age"))).otherwise(0))
            .cast("int")
            .alias(out)
            for out, src in flags.items()
        ]
    )


def cancer_match_list(cancer_codes: DataFrame, match: str = "exact3") -> DataFrame:
    """Distinct codes an underlying cause is compared with.

    ``exact3``: the list's codes as they are (normalised); a three-character
    cause matches only three-character entries. ``prefix``: the first three
    characters of every entry, so any code of the stem matches. Distinct, so
    the join never multiplies persons.
    """
    if match == "exact3":
        code = normalise("code")
    elif match == "prefix":
        code = F.substring(normalise("code"), 1, 3)
    else:
        raise ValueError("match must be 'exact3' or 'prefix'")
    return cancer_codes.select(code.alias("_cancer_code")).where(F.col("_cancer_code").isNotNull()).distinct()


def classify_cause(df: DataFrame, cancer_codes: DataFrame, match: str = "exact3") -> DataFrame:
    """Add ``death``, ``underlying_code`` and ``cause_death`` (Alive / Death: Cancer / Death: Other)."""
    lookup = cancer_match_list(cancer_codes, match)
    dead = F.col("dod_deaths").isNotNull()
    return (
        df.withColumn("underlying_code", stem3("fic10und_deaths"))
        .join(lookup, F.col("underlying_code") == F.col("_cancer_code"), "left")
        .withColumn("death", dead.cast("int"))
        .withColumn(
            "cause_death",
            F.when(~dead, F.lit("Alive"))
            .when(F.col("_cancer_code").isNotNull(), F.lit("Death: Cancer"))
            .otherwise(F.lit("Death: Other")),
        )
        .drop("_cancer_code")
    )


def mentions_prefix(prefix: str) -> Column:
    """True when the underlying cause or any contributing cause starts with ``prefix``."""
    return count_prefix(MENTION_COLUMNS, prefix) > 0


def person_dataset(
    persons: DataFrame,
    episodes: DataFrame,
    cancer_codes: DataFrame,
    match: str = "exact3",
    keep: list[str] = (),
) -> DataFrame:
    """One row per study person with follow-up diagnosis flags and death outcomes.

    ``persons`` is the selected study population (with follow-up bounds);
    ``episodes`` the flagged episode extract. Diagnosis flags only depend on
    flagged episodes, so the episode side is narrowed to those before the
    join; persons without one get 0. ``keep`` names extra person columns to
    carry through.
    """
    flagged = episodes.where(
        (F.col("cervical_cancer_flag") == 1) | (F.col("cervical_dysplasia_flag") == 1)
    )
    flags = follow_up_flags(flagged, persons)
    age_at_death = age_in_years("dod_deaths", "dob_census")
    out = (
        persons.join(flags, "final_nhs_number", "left")
        .fillna(0, subset=list(FOLLOW_UP_FLAGS))
        .withColumn("age_at_death", age_at_death)
        .transform(lambda d: classify_cause(d, cancer_codes, match))
        .withColumn(
            "cerv_canc_death",
            F.when(mentions_prefix("C53"), in_follow_up(F.col("age_at_death"))).otherwise(0),
        )
        .withColumn("anal_canc_death", mentions_prefix("C21").cast("int"))
        .withColumn(
            "any_other_noncanc_death",
            F.when(F.col("cause_death") == "Death: Other", in_follow_up(F.col("age_at_death"))).otherwise(0),
        )
    )
    return out.select(
        "final_nhs_number", "dob_census", "dob_year_census", "dob_month_census",
        "region_code_census", "ethpuk11_census", "wimd_imd_decile", "wimd_imd_quintile",
        "dod_deaths", "age_at_death",
        F.col("cerv_can").cast("int").alias("cerv_can"),
        F.col("cerv_dysp").cast("int").alias("cerv_dysp"),
        "death", "underlying_code", "cause_death",
        F.col("cerv_canc_death").cast("int").alias("cerv_canc_death"),
        F.col("anal_canc_death").cast("int").alias("anal_canc_death"),
        F.col("any_other_noncanc_death").cast("int").alias("any_other_noncanc_death"),
        *keep,
    )
